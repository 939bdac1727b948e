"""Declarative regex and length rules that are applied at runtime."""

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, btrim, inline, length, lit, struct, when

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import Grade, RowRule
from tablegate.functions.columns import as_column, prevent_codegen
from tablegate.functions.text import matches_at_start
from tablegate.rulebook import FieldRule

_VIOLATION_TYPE = (
    "struct<column_name: string, reason: string, raw_value: string, severity: string>"
)


def regex_error(spark: SparkSession, pattern: str | None) -> str | None:
    """Return an error message if Spark cannot compile the pattern, otherwise None."""
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern or "")
    except PySparkException as error:
        return f"invalid pattern {pattern!r}: {str(error).splitlines()[0]}"
    return None


def violation_reason(rule: FieldRule) -> Column:
    """Return a value's first violation (missing, too_short, too_long, pattern), or null if valid."""
    raw_value = as_column(rule.column_name)
    value = btrim(raw_value, lit(rule.strip_chars)) if rule.strip_chars else raw_value
    reason = when(raw_value.isNull(), None if rule.allow_empty else "missing")
    if special_values := list(rule.special_values):
        reason = reason.when(
            raw_value.isin(special_values) | value.isin(special_values), None
        )
    if rule.min_length is not None:
        reason = reason.when(length(value) < rule.min_length, "too_short")
    if rule.max_length is not None:
        reason = reason.when(length(value) > rule.max_length, "too_long")
    if rule.regex is not None:
        reason = reason.when(~matches_at_start(value, rule.regex), "pattern")
    return reason.cast("string")


def format_rule(data: Dataset, rule: FieldRule) -> RowRule:
    """Build a row rule from a declared format. Raises ValueError if the pattern is invalid."""
    if error := regex_error(data.rows.sparkSession, rule.regex):
        raise ValueError(error)
    return RowRule(
        name=f"format_{rule.column_name}",
        grades=[Grade.of(rule.severity)],
        message="{n} values do not have the declared format",
        column=rule.column_name,
        broken=violation_reason(rule).isNotNull(),
        value=as_column(rule.column_name),
        samples=50,
        expected=[rule.regex] if rule.regex else [],
    )


def format_violations(data: Dataset, rules: Sequence[FieldRule]) -> DataFrame:
    """Return every value that violates its declared format, along with the reason.

    Rules with an invalid pattern or a missing or non-text column are skipped.
    """

    def build_result(rule: FieldRule) -> Column:
        name = rule.column_name
        fields = lit(name), violation_reason(rule), as_column(name), lit(rule.severity)
        return struct(*fields).cast(_VIOLATION_TYPE)

    applicable_rules = (rule for rule in rules if rule.column_name in data.text_columns)
    valid_rules = (
        rule
        for rule in applicable_rules
        if not regex_error(data.rows.sparkSession, rule.regex)
    )
    results = array(*map(build_result, valid_rules)).cast(f"array<{_VIOLATION_TYPE}>")
    return data.rows.select(*data.row_key, inline(prevent_codegen(results))).filter(
        "reason IS NOT NULL"
    )
