"""Tests for the streaming monitors with out-of-order data, late duplicates and a lost commit."""

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tablegate.queries import sql
from tablegate.streaming.lines import (
    DailyViolations,
    DuplicateCodes,
    RowQuarantine,
    UploadCompleteness,
)
from tablegate.streaming.replay import read_inbox_stream
from tablegate.streaming.verdicts import LatestCheckOutcomes
from tests import odd_tables
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb


def deliver_with_crash_and_replay(monitor, base_dir, *sources):
    """Deliver a pseudorandom half, simulate a crash before its commit, then deliver the rest.

    Each source is a ``(df, allow_duplicates)`` pair. Sources that allow duplicates are
    redelivered in full on the second run.
    """

    def run_phase(phase):
        streams = []
        for index, (df, allow_duplicates) in enumerate(sources):
            in_first_half = xxhash64(*df.columns[:2]) % 2 == 0
            batch_df = df.filter(
                in_first_half
                if phase == "half"
                else ~in_first_half | lit(allow_duplicates)
            )
            batch_df.write.parquet(f"{base_dir}/inbox{index}/{phase}")
            streams.append(
                read_inbox_stream(monitor.spark, f"{base_dir}/inbox{index}", df.schema)
            )
        monitor.start(*streams).awaitTermination()

    run_phase("half")
    for file_name in ("0", ".0.crc"):
        (base_dir / "checkpoint" / "commits" / file_name).unlink()
    run_phase("rest")
    return monitor.result()


def assert_matches_batch_result(result_df, data_dir, query_name):
    connection = connect_duckdb(data_dir)
    assert_matches_sql(
        result_df.select(connection.sql(sql.build_statement(query_name)).columns),
        connection,
        query_name,
    )


def test_row_quarantine(spark, odd, odd_dir, tmp_path):
    monitor = RowQuarantine(spark, str(tmp_path), odd.rulebook)
    lines_df = deliver_with_crash_and_replay(monitor, tmp_path, (odd.upload_rows, True))
    assert_same_rows(
        lines_df.select(odd.upload_rows.columns), odd.upload_rows.distinct().collect()
    )
    flagged_df = lines_df.withColumn("accepted", col("outcome") == "accepted")
    assert_matches_batch_result(flagged_df, odd_dir, "stream_row_quarantine")


def test_daily_violations(spark, odd, odd_dir, tmp_path):
    monitor = DailyViolations(spark, str(tmp_path), odd.rulebook)
    violations_df = deliver_with_crash_and_replay(
        monitor, tmp_path, (odd.upload_rows, True)
    )
    assert_matches_batch_result(violations_df, odd_dir, "stream_daily_violations")
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_duplicate_codes(spark, odd, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(DuplicateCodes, "_STRETCH_LINES", 7)
    codes_df = deliver_with_crash_and_replay(
        DuplicateCodes(spark, str(tmp_path)), tmp_path, (odd.upload_rows, True)
    )
    assert_matches_batch_result(codes_df, odd_dir, "stream_repeated_codes")


def test_upload_completeness(spark, odd, odd_dir, tmp_path):
    monitor = UploadCompleteness(spark, str(tmp_path))
    statuses_df = deliver_with_crash_and_replay(
        monitor, tmp_path, (odd.uploads, False), (odd.upload_rows, True)
    )
    assert_matches_batch_result(statuses_df, odd_dir, "stream_upload_completeness")


def test_late_line_rereads_only_its_history_partition(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(UploadCompleteness, "_IDS_PER_RANGE", 10)
    monitor = UploadCompleteness(spark, str(tmp_path))
    ids_df = spark.range(50).toDF("upload_id")
    odd.uploads.limit(0).write.parquet(f"{tmp_path}/uploads")
    for line_no, batch_df in enumerate((ids_df, ids_df.filter("upload_id IN (3, 48)"))):
        received_at_expr = "TIMESTAMP_NTZ '2025-01-01' AS received_at"
        lines_df = batch_df.selectExpr(
            "upload_id", f"{line_no}L AS line_no", received_at_expr
        )
        lines_df.write.parquet(f"{tmp_path}/lines/{line_no}")
        uploads_stream = read_inbox_stream(
            spark, f"{tmp_path}/uploads", odd.uploads.schema
        )
        lines_stream = read_inbox_stream(spark, f"{tmp_path}/lines", lines_df.schema)
        monitor.start(
            uploads_stream, lines_stream, state_partitions=3
        ).awaitTermination()
        for unaffected_file in tmp_path.glob("events/*/*/part=2/*.parquet"):
            unaffected_file.write_text("made unreadable for the test")
    assert_same_rows(
        monitor.result().filter("n_rows = 2").select("upload_id"), [(3,), (48,)]
    )
    assert list(tmp_path.glob("events/*/*/part=2"))
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_latest_check_outcomes(spark, odd, odd_dir, tmp_path):
    monitor = LatestCheckOutcomes(spark, str(tmp_path))
    outcomes_df = deliver_with_crash_and_replay(
        monitor, tmp_path, (odd.run_reports, False)
    )
    assert_matches_batch_result(outcomes_df, odd_dir, "stream_latest_verdicts")
    assert monitor.quarantine.read().count() == len(odd_tables.BROKEN_REPORTS) + 1


def test_result_raises_before_first_batch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DuplicateCodes(spark, str(tmp_path)).result()
