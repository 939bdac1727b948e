"""Infer a draft manifest from an accepted release, as baseline rules for the next release."""

from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    inline,
    substring_index,
    when,
)

from tablegate.checks.dataset import Dataset
from tablegate.functions.columns import typed_literal
from tablegate.functions.numbers import is_finite, is_floating
from tablegate.functions.text import trimmed
from tablegate.operators.cells import unpivot_columns
from tablegate.operators.quantiles import exact_fences
from tablegate.plans.suite import Suite
from tablegate.rulebook import Rulebook
from tablegate.session import single_row_df

# A value is common if it repeats and accounts for at least 1/N of a column's non-missing values.
# This also caps the number of common values per column at N.
_COMMON_VALUE_DIVISOR = 500
# Common values form a vocabulary if they cover at least this percentage of non-missing values.
_MIN_VOCABULARY_COVERAGE_PERCENT = 95

_MANIFEST_TYPES = {
    "double": "float",
    "float": "float",
    "bigint": "int",
    "int": "int",
    "boolean": "bool",
}
_DRAFT_RULES_TYPE = (
    "array<struct<column_name: string, expected_type: string, max_null_percent: int,"
    " allowed: array<string>, lower_bound: double, upper_bound: double>>"
)


def draft(dataset: Dataset) -> dict[str, Any]:
    """Infer a manifest with column types, missing rates, vocabularies and numeric ranges.

    Missing rates are rounded up to a whole percent. Each range is bounded by the outlier fences of
    the column's finite values.
    """
    missing_aggs = (count_if(dataset.is_missing(name)) for name in dataset.fields)
    n_rows, *missing_counts = dataset.rows.agg(count("*"), *missing_aggs).first()
    n_missing = dict(zip(dataset.fields, missing_counts))
    missing_percents = {
        name: -(-100 * n // n_rows) if n_rows else 100 for name, n in n_missing.items()
    }
    column_types = {
        name: field.dataType.simpleString() for name, field in dataset.fields.items()
    }
    column_types = {
        name: _MANIFEST_TYPES.get(dtype, dtype) for name, dtype in column_types.items()
    }
    non_missing_counts = {
        name: n_rows - n_missing[name] for name in dataset.text_columns
    }
    vocabularies = _infer_vocabularies(dataset, non_missing_counts)
    return {
        "column_specs": [
            {"column_name": name, "expected_type": dtype}
            for name, dtype in column_types.items()
        ],
        "vocabularies": [
            {"column_name": name, "allowed": allowed, "allow_null": True}
            for name, allowed in vocabularies.items()
        ],
        "settings": {
            "max_missing": {
                name: percent / 100 for name, percent in missing_percents.items()
            },
            "ranges": _infer_ranges(dataset),
        },
    }


def evaluate_draft(rulebook: Rulebook, dataset: Dataset) -> DataFrame:
    """Return each column's draft rules, violation count ``n_outside`` and ``too_many_nulls``."""
    settings = rulebook.settings
    allowed_by_column = {
        vocabulary.column_name: vocabulary.allowed
        for vocabulary in rulebook.vocabularies
    }
    draft_rules = [
        {
            "column_name": spec.column_name,
            "expected_type": spec.expected_type,
            "max_null_percent": round(100 * settings.max_missing[spec.column_name]),
            "allowed": allowed_by_column.get(spec.column_name),
            **dict(
                zip(
                    ("lower_bound", "upper_bound"),
                    settings.ranges.get(spec.column_name, ()),
                )
            ),
        }
        for spec in rulebook.column_specs
    ]
    rule_type = substring_index("rule_name", "_", 1)
    violations_df = (
        Suite(rulebook)
        .only("constraints", "vocab")
        .findings(dataset, samples=False)
        .groupBy("column_name")
        .agg(
            F.sum(when(rule_type.isin("vocab", "range"), col("n"))).alias("n_outside"),
            bool_or(rule_type == "missing").alias("too_many_nulls"),
        )
    )
    rules_df = single_row_df(dataset.rows.sparkSession).select(
        inline(typed_literal(draft_rules, _DRAFT_RULES_TYPE))
    )
    results_df = rules_df.join(violations_df, "column_name", "left")
    return results_df.fillna({"n_outside": 0, "too_many_nulls": False})


def _infer_vocabularies(
    dataset: Dataset, non_missing_counts: dict[str, int]
) -> dict[str, list[str]]:
    if not non_missing_counts:
        return {}
    n_cells = typed_literal(non_missing_counts, "map<string, bigint>")[
        col("column_name")
    ]
    cells_df = unpivot_columns(
        dataset.rows, {name: trimmed(name) for name in non_missing_counts}
    ).dropna()
    counts_df = cells_df.groupBy("column_name", "value").count().filter("count > 1")
    common_values = defaultdict(dict)
    for name, value, n in counts_df.filter(
        col("count") * _COMMON_VALUE_DIVISOR >= n_cells
    ).collect():
        common_values[name][value] = n
    return {
        name: sorted(value_counts)
        for name, value_counts in sorted(common_values.items())
        if 100 * sum(value_counts.values())
        >= _MIN_VOCABULARY_COVERAGE_PERCENT * non_missing_counts[name]
    }


def _infer_ranges(dataset: Dataset) -> dict[str, list[float]]:
    if not (
        float_columns := [
            name for name, field in dataset.fields.items() if is_floating(field)
        ]
    ):
        return {}
    fences_df = exact_fences(
        unpivot_columns(dataset.rows, float_columns).filter(is_finite("value"))
    )
    return {
        row.column_name: [row.lower_fence, row.upper_fence]
        for row in sorted(fences_df.collect())
    }
