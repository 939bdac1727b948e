"""Monitor admission rule violations by area, between releases and by day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    to_date,
    when,
)

from tablegate import register
from tablegate.functions.columns import typed_literal, names_where
from tablegate.functions.text import trimmed
from tablegate.rulebook import Rulebook
from tablegate.sources.store import AppendOnlyTable
from tablegate.sources.workspace import materialize


def scorecard(release: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Compute failure counts per admission rule and the pass rate by state, region and overall.

    The region is looked up from the row's state; the row's own region value is ignored.
    """
    state = when(col("bad_state"), "unknown").otherwise(trimmed("state_code"))
    state_counts = (
        release.select("state_code", *register.failure_flags(rulebook))
        .groupBy(state.alias("state"))
        .agg(
            *register.failure_count_aggregates(),
            count_if(~register.has_any_failure()).alias("n_clean"),
        )
    )
    areas = expr(
        "explode(map('state', state, 'region', region, 'all', 'all')) AS (scope, area)"
    )
    count_columns = [
        name for name in state_counts.columns if name not in ("state", "n_clean")
    ]
    return (
        rulebook.state_regions.with_value(state_counts, "state", "region")
        .fillna({"region": "unknown"})
        .select("*", areas)
        .groupBy("scope", "area")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            (F.sum("n_clean") / F.sum("n_rows")).alias("clean_rate"),
        )
    )


def violation_trends(
    prior: DataFrame, current: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Return the ``trend`` for each row and admission rule that fails in either release."""
    failed_rules = names_where(register.admission_failures(rulebook))
    trend = """CASE
        WHEN before IS NULL THEN 'arrived'
        WHEN now IS NULL THEN 'left'
        WHEN NOT array_contains(before, rule_name) THEN 'regressed'
        WHEN NOT array_contains(now, rule_name) THEN 'fixed'
        ELSE 'open'
    END AS trend"""
    all_failed_rules = array_union(
        coalesce("before", array()), coalesce("now", array())
    )
    return (
        prior.select("row_id", failed_rules.alias("before"))
        .join(current.select("row_id", failed_rules.alias("now")), "row_id", "full")
        .withColumn("rule_name", explode(all_failed_rules))
        .selectExpr("row_id", "rule_name", trend)
    )


class DailyHistory:
    """Incremental validation results, one per delivery day. A stored result marks a day as done.

    Each run processes its days in a single pass without rereading earlier days, whose codes are
    tracked in a separate table. Only pass in data for days that have ended.
    """

    _SCHEMA = (
        "received_on date, n_rows bigint, n_bad_code bigint, n_bad_state bigint,"
        " n_bad_location bigint, n_new_codes bigint"
    )

    def __init__(self, spark: SparkSession, path: str, rulebook: Rulebook):
        self.rulebook = rulebook
        self._results = AppendOnlyTable(spark, f"{path}/results")
        self._codes = AppendOnlyTable(spark, f"{path}/codes")

    def read(self) -> DataFrame:
        if self._results.exists():
            return self._results.read()
        return self._results.spark.createDataFrame([], self._SCHEMA)

    def done_days(self) -> list[date]:
        return _days(self.read(), col("received_on")) if self._results.exists() else []

    def pending_days(self, lines: DataFrame) -> list[date]:
        processed_days = set(self.done_days())
        return [
            day
            for day in _days(lines, to_date("received_at"))
            if day not in processed_days
        ]

    def catch_up(self, lines: DataFrame, max_days: int | None = None) -> list[date]:
        """Validate pending days, oldest first, and return the days processed."""
        days = self.pending_days(lines)[:max_days]
        if not days:
            return days
        date_filter = (
            f"received_at >= '{days[0]}' AND received_at < date_add('{days[-1]}', 1)"
        )
        dated_lines = lines.filter(date_filter).withColumn(
            "received_on", to_date("received_at")
        )
        validated_lines = register.deduplicate_lines(
            register.with_parsed_coordinates(dated_lines.filter(_is_received_on(days))),
            "received_on",
            register.valid_code().alias("code_key"),
            *register.failure_flags(self.rulebook),
        )
        validated_lines = materialize(validated_lines)
        new_code_counts = (
            self._store_new_codes(validated_lines).groupBy("received_on").count()
        )
        self._results.append(
            validated_lines.groupBy("received_on")
            .agg(*register.failure_count_aggregates())
            .join(
                new_code_counts.withColumnRenamed("count", "n_new_codes"),
                "received_on",
                "left",
            )
            .fillna(0, ["n_new_codes"])
        )
        return days

    def _store_new_codes(self, validated_lines: DataFrame) -> DataFrame:
        coded_lines = validated_lines.filter("code_key IS NOT NULL")
        codes = coded_lines.groupBy("code_key").agg(
            F.min("received_on").alias("received_on")
        )
        if processed_days := self.done_days():
            # Ignore codes written by a run that was interrupted before it stored its results.
            seen_codes = (
                self._codes.read()
                .filter(_is_received_on(processed_days))
                .toDF("seen_key", "seen_on")
            )
            seen_earlier = expr("code_key = seen_key AND seen_on < received_on")
            codes = codes.join(seen_codes, seen_earlier, "left_anti")
        batch_id = self._codes.next_number()
        self._codes.append(codes, batch_id)
        return self._codes.read_batch(batch_id)


def _days(rows: DataFrame, date_column: Column) -> list[date]:
    return sorted(row[0] for row in rows.select(date_column).distinct().collect())


def _is_received_on(days: list[date]) -> Column:
    days_array = typed_literal([day.isoformat() for day in days], "array<date>")
    return array_contains(days_array, col("received_on"))
