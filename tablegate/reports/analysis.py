"""Summaries, quality gates and trends computed from parsed reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    flatten,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tablegate.functions.columns import map_lookup
from tablegate.operators.ordering import (
    lowest,
    with_window_aggregates,
    with_range_bucket,
)
from tablegate.reports.stored import (
    concat_findings,
    aggregate_check_outcomes,
    explode_check_results,
)
from tablegate.rulebook import SEVERITIES
from tablegate.sources.workspace import materialize


@dataclass(frozen=True)
class SeverityPolicy:
    """A quality gate based on severity rather than channel.

    ``overrides`` maps a check name to a mapping from reported severity to effective severity.
    """

    failing: Sequence[str] = ("BLOCKER", "MAJOR")
    overrides: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    disabled_checks: Sequence[str] = ()


def summarize_reports(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return check counts, pass rate, severity counts and worst severity per readable report."""
    severities = flatten(
        transform("results", lambda result: concat_findings(result)["severity"])
    )
    n_checks = col("n_checks")
    n_passed = col("n_passed")
    worst_severity = get(array_intersect(lit(list(SEVERITIES)), "severities"), 0)

    def count_findings(severity: str) -> Column:
        return _count_matching("severities", lambda s: s == severity).alias(
            f"n_{severity.lower()}"
        )

    return (
        parsed_df.filter("readable")
        .withColumns(
            {
                "severities": severities,
                "n_checks": size("results").cast("bigint"),
                "n_passed": _count_matching(
                    "results", lambda result: size(result["errors"]) == 0
                ),
            }
        )
        .select(
            *keep,
            n_checks,
            n_passed,
            zeroifnull(try_divide(n_passed, n_checks)).alias("pass_rate"),
            (n_passed == n_checks).alias("passed"),
            *map(count_findings, SEVERITIES),
            worst_severity.alias("worst_severity"),
        )
    )


def evaluate_severity_policy(
    parsed_df: DataFrame, keep: Sequence[str], policy: SeverityPolicy
) -> DataFrame:
    """Return whether each readable report passes by channel, by severity and by the full policy."""

    def resolve_severities(result: Column) -> Column:
        is_enabled = (
            ~result["category"].isin(list(policy.disabled_checks)).eqNullSafe(True)
        )
        overrides = map_lookup(
            policy.overrides, result["category"], "map<string, string>"
        )

        def apply_override(reported: Column) -> Column:
            effective = when(
                is_enabled, coalesce(try_element_at(overrides, reported), reported)
            )
            return struct(reported.alias("stated"), effective.alias("final"))

        return transform(concat_findings(result)["severity"], apply_override)

    def has_no_failures(severities_col: str) -> Column:
        return (
            _count_matching(
                severities_col, lambda severity: severity.isin(list(policy.failing))
            )
            == 0
        )

    return (
        parsed_df.filter("readable")
        .withColumn("ratings", flatten(transform("results", resolve_severities)))
        .select(
            *keep,
            (size(flatten("results.errors")) == 0).alias("passes_by_channel"),
            has_no_failures("ratings.stated").alias("passes_by_severity"),
            _count_matching("ratings", lambda r: r["stated"] != r["final"]).alias(
                "n_overridden"
            ),
            has_no_failures("ratings.final").alias("passes_with_overrides"),
        )
    )


def get_first_errors(
    parsed_df: DataFrame, keep: Sequence[str], limit: int = 3
) -> DataFrame:
    """Return each failed check's first ``limit`` error messages and the number omitted."""
    messages = transform(
        F.slice("errors.message", 1, limit), lambda m: coalesce(m, lit(""))
    )
    return (
        explode_check_results(parsed_df, keep)
        .filter("size(errors) > 0")
        .select(
            *keep,
            "result_no",
            "check_name",
            messages.alias("messages"),
            greatest(size("errors") - limit, lit(0)).alias("n_more"),
        )
    )


def find_failure_streaks(parsed_df: DataFrame) -> DataFrame:
    """Return streaks of consecutive failed runs per dataset and check, with their recovery time.

    Requires the dataset, run_at and report_id columns. Failures belong to the same streak if they
    share the same next passing run.
    """
    partition_cols = ["dataset", "check_name"]
    order_cols = ["run_at", "report_id"]
    outcomes_df = aggregate_check_outcomes(parsed_df, ["dataset", *order_cols])
    runs_df = materialize(
        outcomes_df.select(
            *partition_cols, *order_cols, (col("n_errors") > 0).alias("failed")
        )
    )
    passing_run = when(~col("failed"), struct(*order_cols))
    first_run = F.min(struct(*order_cols))
    return (
        with_window_aggregates(
            with_range_bucket(runs_df, order_cols),
            partition_cols,
            order_cols,
            after={"recovery": lowest(passing_run)},
        )
        .filter("failed")
        .groupBy(*partition_cols, "recovery")
        .agg(
            first_run["report_id"].alias("first_report_id"),
            first_run["run_at"].alias("started_at"),
            count("*").alias("n_runs"),
        )
        .withColumn("recovered_at", col("recovery.run_at"))
        .drop("recovery")
    )


def _count_matching(array_col: str, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(array_col, predicate)).cast("bigint")
