"""Check that the columns within a row are consistent with each other.

Built-in rules cover the state code, state name and region, and the two parallel list columns. A
manifest can declare any number of additional rules under ``cross_fields``.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tablegate.checks.cross_fields import compile_rule
from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import Rule, prepare_rows
from tablegate.operators.ranking import first_rows
from tablegate.rulebook import CrossFieldRule, Rulebook
from tablegate.sources.workspace import materialize


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    settings = rulebook.settings
    builtin_rules = list(_state_rules(data, rulebook))
    if settings.list_columns:
        list_length_rule = CrossFieldRule(
            name="list_lengths",
            kind="list_lengths",
            columns=settings.list_columns,
            severity="MINOR",
            message="{n} rows have parallel lists of different lengths",
            separator=settings.list_separator,
            tolerance=settings.list_tolerance,
        )
        builtin_rules.append(list_length_rule)
    for rule in [*builtin_rules, *settings.cross_fields]:
        if data.has(*rule.columns):
            yield compile_rule(data, rule)


def get_top_mismatches(data: Dataset, rulebook: Rulebook, limit: int) -> DataFrame:
    """Return the most frequent mismatched pairs per state code rule, with the expected value."""
    state_code = data.text(rulebook.settings.state_code_column)
    mappings = {
        compile_rule(data, rule): rule.mapping for rule in _state_rules(data, rulebook)
    }
    mismatch_type = "struct<rule_name: string, state_code: string, found_value: string>"
    mismatches = (
        when(
            rule.broken, struct(lit(rule.name), state_code, data.text(rule.column))
        ).cast(mismatch_type)
        for rule in mappings
    )
    pair_counts_df = (
        prepare_rows(data, mappings)
        .select(*data.row_key, inline(array(*mismatches)))
        .filter("rule_name IS NOT NULL")
        .groupBy(*data.by, "rule_name", "state_code", "found_value")
        .agg(count("*").alias("n"), F.min(data.id_column).alias("first_id"))
    )
    group_keys = [*data.by, "rule_name"]
    ranked_df = materialize(
        first_rows(pair_counts_df, [-col("n"), "first_id"], limit, group_keys)
    )
    enriched_dfs = (
        mapping.with_value(
            ranked_df.filter(col("rule_name") == rule.name), "state_code", "expected"
        )
        for rule, mapping in mappings.items()
    )
    return reduce(DataFrame.union, enriched_dfs).selectExpr(
        *group_keys,
        "place",
        "state_code",
        "found_value",
        "expected AS expected_value",
        "n"
    )


def _state_rules(data: Dataset, rulebook: Rulebook) -> Iterator[CrossFieldRule]:
    """Yield the state name and region rules. An unknown state code fails only the name rule."""
    settings = rulebook.settings
    if data.has(settings.state_code_column, settings.state_name_column):
        yield CrossFieldRule(
            name="state_name_mismatch",
            kind="mapping",
            columns=(settings.state_code_column, settings.state_name_column),
            message="{n} state names do not belong to their state code",
            mapping=rulebook.state_names,
        )
    if data.has(settings.state_code_column, settings.region_column):
        yield CrossFieldRule(
            name="region_mismatch",
            kind="mapping",
            columns=(settings.state_code_column, settings.region_column),
            message="{n} regions are not that of their state code",
            mapping=rulebook.state_regions,
            unknown_keys_pass=True,
        )
