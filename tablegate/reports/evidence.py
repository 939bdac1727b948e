"""Extract the expected and actual values of report findings as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, from_json, inline, when

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import Grade
from tablegate.functions.columns import typed_literal
from tablegate.reports.stored import flatten_findings, parse_reports
from tablegate.rulebook import CrossFieldRule
from tablegate.session import single_row_df

_DETAILS_SCHEMA = """
    first_values array<string>, changed_columns array<string>,
    top_values array<struct<value: string, n: bigint>>,
    top_keys array<struct<key: array<string>, n: bigint>>,
    n_lat_outside bigint, first_lats array<double>, n_lon_outside bigint, first_lons array<double>
"""
_COORDINATE_DETAILS_SCHEMA = """
    n_without_lat bigint, n_without_lon bigint, missing_percent double,
    n_repeated_keys bigint, first_keys array<struct<key: array<string>, n: bigint>>
"""
_DECLARED_RULES_SCHEMA = (
    "array<struct<rule_name: string, channel: string, severity: string, ran: boolean>>"
)
_ARRAY_ELEMENT_TYPES = dict(
    expected="string", found="string", found_counts="bigint", found_numbers="double"
)
_MAX_PAIRS_SHOWN = 10


def extract_evidence(reports_df: DataFrame) -> DataFrame:
    """Return one row per finding and affected column, for findings traceable to specific values.

    Each row has rule_name, column_name, n and the ``expected`` pattern, entries or bounds.
    ``found`` holds the first invalid values, or the most frequent ones with their ``found_counts``.
    ``found_numbers`` holds the first out-of-bounds coordinates. A fingerprint mismatch produces
    one row per changed column.
    """
    fields = ["rule", "count", "column", "expected", "details"]
    findings_df = flatten_findings(parse_reports(reports_df, fields), []).select(
        col("rule").alias("rule_name"),
        col("column").alias("subject"),
        col("count").cast("bigint").alias("n_rows"),
        from_json("expected", "array<string>").alias("wanted"),
        from_json("details", _DETAILS_SCHEMA).alias("d"),
    )
    top_pairs_sql = f"slice(d.top_values, 1, {_MAX_PAIRS_SHOWN})"
    sql_by_condition = {
        "rule_name IN ('code_format', 'phone_format')": _rows(found="d.first_values"),
        "startswith(rule_name, 'vocab_')": _rows(
            found="d.top_values.value", found_counts="d.top_values.n"
        ),
        "rule_name IN ('state_name_mismatch', 'region_mismatch')": _rows(
            found=f"transform({top_pairs_sql}, pair -> array_join(split(pair.value, ' -> ', 2), ':'))",
            found_counts=f"{top_pairs_sql}.n",
        ),
        "rule_name = 'key_repeated'": _rows(
            found="flatten(d.top_keys.key)", found_counts="d.top_keys.n"
        ),
        "rule_name = 'out_of_bounds'": f"concat({_axis_evidence_sql('lat', 1)}, {_axis_evidence_sql('lon', 3)})",
        "rule_name = 'hash_differs'": (
            f"flatten(transform(d.changed_columns, name -> {_rows('name', expected='NULL')}))"
        ),
    }
    evidence = coalesce(
        *(
            when(expr(condition), expr(sql))
            for condition, sql in sql_by_condition.items()
        )
    )
    return findings_df.select("rule_name", inline(evidence)).filter("n > 0")


def extract_coordinate_evidence(reports_df: DataFrame) -> DataFrame:
    """Return one row per geospatial finding, with its n and sample_ids.

    Missing coordinates are counted per axis. For duplicate points, the result has the number of
    locations and the first few, ordered south to north, with their row counts.
    """
    findings_df = _get_check_findings(reports_df, "geospatial").filter("n > 0")
    return findings_df.withColumn(
        "d", from_json("details", _COORDINATE_DETAILS_SCHEMA)
    ).selectExpr(
        "rule_name",
        "n",
        "sample_ids",
        "d.n_without_lat AS n_missing_lat",
        "d.n_without_lon AS n_missing_lon",
        "d.missing_percent",
        "d.n_repeated_keys AS n_locations",
        "transform(d.first_keys, point -> double(point.key[0])) AS point_lats",
        "transform(d.first_keys, point -> double(point.key[1])) AS point_lons",
        "d.first_keys.n AS point_counts",
    )


def extract_cross_field_results(
    report_df: DataFrame, rules: Sequence[CrossFieldRule], dataset: Dataset
) -> DataFrame:
    """Return the result of each declared rule, including rules absent from the dataset's report.

    The ``status`` is fired, clean, or skipped if the dataset lacks one of the rule's columns.
    """
    declared_rules = [
        {
            "rule_name": rule.name,
            "channel": Grade.of(rule.severity).channel,
            "severity": rule.severity,
            "ran": dataset.has(*rule.columns),
        }
        for rule in rules
    ]
    rules_df = single_row_df(report_df.sparkSession).select(
        inline(typed_literal(declared_rules, _DECLARED_RULES_SCHEMA))
    )
    return rules_df.join(
        _get_check_findings(report_df, "coherence"), "rule_name", "left"
    ).selectExpr(
        "rule_name",
        "CASE WHEN NOT ran THEN 'skipped' WHEN n > 0 THEN 'fired' ELSE 'clean' END AS status",
        "channel",
        "severity",
        "zeroifnull(n) AS n",
        "coalesce(sample_ids, array()) AS sample_ids",
    )


def _get_check_findings(reports_df: DataFrame, check_name: str) -> DataFrame:
    fields = ["rule", "count", "row_indices", "details"]
    findings_df = flatten_findings(parse_reports(reports_df, fields), [])
    return findings_df.filter(col("check_name") == check_name).selectExpr(
        "rule AS rule_name",
        "bigint(count) AS n",
        "cast(row_indices AS array<bigint>) AS sample_ids",
        "details",
    )


def _rows(
    column_sql: str = "subject", count_sql: str = "n_rows", **array_exprs: str
) -> str:
    """Build SQL for an array containing one evidence struct.

    ``expected`` defaults to the finding's expected values; other omitted arrays are empty.
    """
    array_exprs = {"expected": "wanted"} | array_exprs
    array_fields = (
        f"cast(coalesce({array_exprs.get(name, 'NULL')}, array()) AS array<{element_type}>) AS {name}"
        for name, element_type in _ARRAY_ELEMENT_TYPES.items()
    )
    return f"array(struct({column_sql} AS column_name, {count_sql} AS n, {', '.join(array_fields)}))"


def _axis_evidence_sql(axis: str, bounds_start: int) -> str:
    bounds_sql = f"slice(wanted, {bounds_start}, 2)"
    count_sql = f"d.n_{axis}_outside"
    values_sql = f"d.first_{axis}s"
    return _rows(f"'{axis}'", count_sql, expected=bounds_sql, found_numbers=values_sql)
