"""Jobs that replay stored tables through the streaming monitors, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from tablegate.queries.tables import Tables
from tablegate.sources.workspace import get_output_dir
from tablegate.streaming import lines, verdicts
from tablegate.streaming.replay import replay


def stream_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each uploaded row on arrival, with exactly-once semantics."""
    tables = Tables(spark, data_dir, light=True)
    monitor = lines.RowQuarantine(
        spark, get_output_dir(spark, "row_quarantine"), tables.rulebook
    )
    df = replay(monitor, (tables.lines, "received_at"))
    return df.selectExpr(
        "upload_id", "line_no", "outcome = 'accepted' AS accepted", "reasons"
    )


def stream_daily_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running violation counts per edit date, counting late rows separately."""
    tables = Tables(spark, data_dir, light=True)
    output = get_output_dir(spark, "daily_violations")
    monitor = lines.DailyViolations(spark, output, tables.rulebook)
    return replay(monitor, (tables.lines.select(*monitor.LINE_COLUMNS), "received_at"))


def stream_repeated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate codes within and across uploads."""
    tables = Tables(spark, data_dir, light=True)
    monitor = lines.DuplicateCodes(spark, get_output_dir(spark, "repeated_codes"))
    return replay(monitor, (tables.lines.select(*monitor.LINE_COLUMNS), "received_at"))


def stream_upload_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether and when all rows of each declared upload have arrived."""
    tables = Tables(spark, data_dir, light=True)
    monitor = lines.UploadCompleteness(
        spark, get_output_dir(spark, "upload_completeness")
    )
    lines_df = tables.lines.select(*monitor.LINE_COLUMNS)
    return replay(monitor, (tables.uploads, "received_at"), (lines_df, "received_at"))


def stream_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest outcome per dataset and check as reports arrive."""
    monitor = verdicts.LatestCheckOutcomes(
        spark, get_output_dir(spark, "latest_verdicts")
    )
    return replay(monitor, (Tables(spark, data_dir).reports, "report_id"))
