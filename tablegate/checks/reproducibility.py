"""Check that the table's content, row count and columns match the pinned baseline."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    count,
    count_if,
    lit,
    map_filter,
    map_keys,
    map_zip_with,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import (
    ALWAYS_INFO_GRADE,
    Grade,
    HeaderCountRule,
    Rule,
    TableRule,
)
from tablegate.functions.columns import typed_literal
from tablegate.functions.headers import field_names
from tablegate.operators.fingerprints import (
    content_digest,
    keyed_column_digests,
    row_digest,
)
from tablegate.rulebook import Pin, Rulebook
from tablegate.sources.splits import repartition_if_needed


def compute_pin(data: Dataset, stable_columns: Sequence[str] | None = None) -> Pin:
    """Compute the baseline that later releases must match to pass this check."""
    inputs, digest, column_digests = _build_digest_exprs(data, stable_columns)
    hashed_df = repartition_if_needed(data.rows, *data.row_key).withColumns(inputs)
    metrics = hashed_df.agg(digest, count("*"), column_digests).first()
    return Pin(metrics[0], metrics[1], list(data.fields), metrics[2])


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    pin, n_rows = rulebook.settings.pin, count("*")
    inputs, digest, column_digests = _build_digest_exprs(
        data, rulebook.settings.stable_columns
    )
    yield TableRule(
        name="fingerprint",
        grades=[ALWAYS_INFO_GRADE],
        message="{n} rows were fingerprinted",
        inputs=inputs,
        aggregate=n_rows,
        details=struct(digest.alias("digest"), column_digests.alias("column_digests")),
    )
    n_absent_cells = n_rows * data.n_lacking
    n_missing = sum(
        (count_if(data.is_missing(name)) for name in data.fields), -n_absent_cells
    )
    types = {name: field.dataType.simpleString() for name, field in data.fields.items()}
    n_cells = n_rows * len(types) - n_absent_cells
    yield TableRule(
        name="profile",
        grades=[ALWAYS_INFO_GRADE],
        message="{n} cells are missing",
        aggregate=n_missing,
        details=struct(
            n_cells.alias("n_cells"),
            try_divide(n_missing * 100, n_cells).alias("missing_percent"),
            typed_literal(types, "map<string, string>").alias("column_types"),
        ),
    )
    if pin.digest is not None:
        yield TableRule(
            name="hash_differs",
            grades=[Grade("error", "BLOCKER")],
            message="the content differs from the pinned fingerprint",
            inputs=inputs,
            aggregate=when(digest != pin.digest, 1),
            details=struct(
                lit(pin.digest).alias("expected"),
                digest.alias("actual"),
                _changed_columns(column_digests, pin.column_digests).alias(
                    "changed_columns"
                ),
            ),
        )
    if pin.n_rows is not None:
        yield TableRule(
            name="row_count_differs",
            grades=[Grade("error", "MAJOR", above=10), Grade("error", "MINOR")],
            message="the number of rows differs by {n} from the pinned one",
            aggregate=F.abs(n_rows - pin.n_rows),
            details=struct(lit(pin.n_rows).alias("expected"), n_rows.alias("actual")),
        )
    if pin.columns is not None:
        pinned_cols, actual_cols = (
            typed_literal(list(cols), "array<string>")
            for cols in (pin.columns, data.fields)
        )
        actual_cols = field_names("header_fields") if data.lacking else actual_cols
        yield _column_list_rule(
            data,
            array_except(pinned_cols, actual_cols),
            name="columns_missing",
            grades=[Grade("error", "MAJOR")],
            message="{n} pinned columns are absent",
        )
        yield _column_list_rule(
            data,
            array_except(actual_cols, pinned_cols),
            name="columns_extra",
            grades=[Grade("warning", "MINOR")],
            message="{n} columns are not among the pinned ones",
        )


def _build_digest_exprs(
    data: Dataset, stable_columns: Sequence[str] | None
) -> tuple[dict, Column, Column]:
    """Return the per-row input expressions and the aggregates for the table and column digests."""
    column_names = stable_columns or list(data.fields)
    inputs, column_digests = keyed_column_digests(data.fields.values(), data.row_id)
    inputs["_row_digest"] = row_digest(data.fields[name] for name in column_names)
    return inputs, content_digest("_row_digest", column_names), column_digests


def _changed_columns(
    digests: Column, pinned_digests: Mapping[str, str] | None
) -> Column:
    """Return the added, removed and modified columns, or null if no column digests were pinned."""
    baseline = typed_literal(pinned_digests, "map<string, string>")
    matches = map_zip_with(
        digests, baseline, lambda _, actual, expected: actual.eqNullSafe(expected)
    )
    return map_keys(map_filter(matches, lambda _, is_match: ~is_match))


def _column_list_rule(data: Dataset, column_names: Column, **rule_kwargs) -> Rule:
    details = struct(sort_array(column_names).alias("column_names"))
    if data.lacking:
        return HeaderCountRule(count=size(column_names), details=details, **rule_kwargs)
    return TableRule(aggregate=size(column_names), details=details, **rule_kwargs)
