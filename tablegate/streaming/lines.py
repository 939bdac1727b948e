"""Monitors for the stream of uploaded lines. Duplicates are dropped however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, get, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from tablegate import register
from tablegate.functions.columns import names_where
from tablegate.functions.numbers import parse_number
from tablegate.functions.text import without_white_space
from tablegate.operators.ordering import max_aggregate, total, with_window_aggregates
from tablegate.operators.ranking import collect_smallest
from tablegate.rulebook import Rulebook
from tablegate.sources.store import AppendOnlyTable, UpsertTable
from tablegate.streaming.monitor import Monitor, make_append_sink, make_upsert_sink

_LINE_KEY = list(register.LINE_KEY)


class RowQuarantine(Monitor):
    """Sends each line, unchanged and with its ``reasons``, to outcome=accepted or =quarantined."""

    def __init__(self, spark: SparkSession, path: str, rulebook: Rulebook):
        super().__init__(spark, path)
        self.rulebook = rulebook
        self._lines = AppendOnlyTable(spark, f"{path}/lines", partition_by=["outcome"])

    def result(self) -> DataFrame:
        return self._lines.read()

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        coordinates = parse_number("lat"), parse_number("lon")
        failures = register.admission_failures(self.rulebook, *coordinates)
        validated_df = (
            lines_df.dropDuplicates(_LINE_KEY)
            .withColumn("reasons", names_where(failures))
            .withColumn(
                "outcome", expr("if(size(reasons) = 0, 'accepted', 'quarantined')")
            )
        )
        return validated_df.writeStream.foreachBatch(make_append_sink(self._lines))


class DailyViolations(Monitor):
    """Counts violations of each admission rule per edit date, counting late lines separately.

    Lateness comes from the line's own timestamps instead of a watermark, so no late data is dropped.
    """

    LINE_COLUMNS = (
        *_LINE_KEY,
        "received_at",
        "edited_at",
        "unit_code",
        "state_code",
        "lat",
        "lon",
    )

    def __init__(
        self, spark: SparkSession, path: str, rulebook: Rulebook, late_hours: int = 168
    ):
        super().__init__(spark, path)
        self.rulebook = rulebook
        self.late_hours = late_hours
        self._days = UpsertTable(spark, f"{path}/days", ["edited_on"])

    def result(self) -> DataFrame:
        return self._days.read()

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        is_late = expr(
            f"received_at > edited_at + INTERVAL {self.late_hours} HOURS"
        ).alias("late")
        edit_date = to_date("edited_at").alias("edited_on")
        row_count, *failure_counts = register.failure_count_aggregates(
            among=~col("late")
        )
        counts_df = (
            register.with_parsed_coordinates(lines_df.filter("edited_at IS NOT NULL"))
            .select(
                *_LINE_KEY, edit_date, is_late, *register.failure_flags(self.rulebook)
            )
            .dropDuplicates(_LINE_KEY)
            .groupBy("edited_on")
            .agg(row_count, count_if("late").alias("n_late"), *failure_counts)
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            make_upsert_sink(self._days)
        )


class DuplicateCodes(Monitor):
    """Tracks duplicate codes with their line count, upload count and first two arrival times.

    All counts are kept in streaming state, so the cost of a batch does not grow with history.
    """

    LINE_COLUMNS = (*_LINE_KEY, "received_at", "unit_code")

    # A placeholder code can fill a huge upload, so deduplicate in chunks first to limit skew.
    _STRETCH_LINES = 100_000

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._codes = UpsertTable(spark, f"{path}/codes", ["code_key"])

    def result(self) -> DataFrame:
        return self._codes.read()

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        code_key = without_white_space("unit_code").alias("code_key")
        codes_df = lines_df.filter("unit_code IS NOT NULL").select(
            *_LINE_KEY, code_key, "received_at"
        )
        distinct_lines_df = codes_df.dropDuplicates(_LINE_KEY).drop("upload_id")
        # Streaming does not support count distinct, so count deduplicated (code, upload) pairs.
        distinct_uploads_df = (
            codes_df.selectExpr(
                "code_key", "upload_id", f"line_no DIV {self._STRETCH_LINES}"
            )
            .dropDuplicates()
            .select("code_key", "upload_id")
            .dropDuplicates()
        )
        earliest_arrivals = collect_smallest("received_at", 2)
        duplicates_df = (
            distinct_lines_df.unionByName(distinct_uploads_df, allowMissingColumns=True)
            .groupBy("code_key")
            .agg(
                count("line_no").alias("n_lines"),
                count("upload_id").alias("n_uploads"),
                get(earliest_arrivals, 0).alias("first_seen_at"),
                get(earliest_arrivals, 1).alias("repeated_at"),
            )
            .filter("n_lines > 1")
        )
        return duplicates_df.writeStream.outputMode("update").foreachBatch(
            make_upsert_sink(self._codes)
        )


class UploadCompleteness(Monitor):
    """Tracks upload status by reconciling declared and received line counts, in any arrival order.

    The two streams are unioned instead of joined, because a stream-stream join would need a
    watermark limiting how late either side may arrive.
    """

    LINE_COLUMNS = (*_LINE_KEY, "received_at")

    # The event history has _PARTS partitions, and ranges of _IDS_PER_RANGE upload IDs are assigned
    # to them round-robin. A batch rereads only the partitions it affects.
    _PARTS, _IDS_PER_RANGE = 1024, 4096

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        keys = ["part", "upload_id", "received_at", "batch"]
        self._events = UpsertTable(spark, f"{path}/events", keys, partition_by=["part"])
        self._statuses = UpsertTable(spark, f"{path}/statuses", ["upload_id"])

    def result(self) -> DataFrame:
        return self._statuses.read()

    def _writer(self, uploads_df: DataFrame, lines_df: DataFrame) -> DataStreamWriter:
        distinct_lines_df = lines_df.select(*self.LINE_COLUMNS).dropDuplicates(
            _LINE_KEY
        )
        # An upload record is an event with no lines; a null or negative expected count becomes 0.
        upload_events_df = uploads_df.selectExpr(
            "upload_id",
            "received_at",
            "0L AS n",
            "greatest(expected_rows, 0L) AS declared",
        )
        events_df = upload_events_df.union(
            distinct_lines_df.selectExpr("upload_id", "received_at", "1L", "NULL")
        )
        return events_df.writeStream.foreachBatch(
            make_upsert_sink(self._statuses, self._updated)
        )

    def _updated(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's events and recompute affected uploads' statuses from full history."""
        partition = expr(f"pmod(upload_id DIV {self._IDS_PER_RANGE}, {self._PARTS})")
        batch_df = _aggregate_by_arrival_time(events_df).withColumns(
            {"part": partition, "batch": lit(batch_id)}
        )
        self._events.upsert(batch_df, batch_id)
        history_df = _aggregate_by_arrival_time(self._history(batch_id))
        epoch_minute = expr(
            "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', received_at)"
        )
        running_totals_df = with_window_aggregates(
            history_df.withColumn("slab", epoch_minute),
            ["upload_id"],
            ["received_at"],
            before={"n_before": total(col("n"))},
            overall={"expected": max_aggregate(col("declared"))},
        )
        status_sql = """CASE
            WHEN expected IS NULL THEN 'unlisted'
            WHEN expected = 0 THEN 'undeclared'
            WHEN sum(n) < expected THEN 'short'
            WHEN sum(n) > expected THEN 'over'
            ELSE 'complete'
        END"""
        reached_expected = expr("expected > 0 AND n_before + n >= expected")
        return (
            running_totals_df.groupBy("upload_id", "expected")
            .agg(
                F.sum("n").alias("n_rows"),
                expr(status_sql).alias("status"),
                F.min(when(reached_expected, col("received_at"))).alias("reached_at"),
            )
            .drop("expected")
        )

    def _history(self, batch_id: int) -> DataFrame:
        """Return all stored events for the uploads that appear in a batch."""
        batch_df = self._events.read_batch(batch_id)
        partitions = [row.part for row in batch_df.select("part").distinct().collect()]
        events_df = self._events.read(only_keys=batch_df.select("upload_id").distinct())
        return events_df.filter(col("part").isin(partitions))


def _aggregate_by_arrival_time(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("upload_id", "received_at").agg(
        F.sum("n").alias("n"), F.max("declared").alias("declared")
    )
