"""Monitor for the stream of stored validation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tablegate.reports.stored import (
    aggregate_check_outcomes,
    parse_reports,
    get_unreadable_reports,
)
from tablegate.sources.store import AppendOnlyTable, UpsertTable
from tablegate.streaming.monitor import Monitor, make_upsert_sink

_RECENCY_COLUMNS = ["run_at", "report_id"]


class LatestCheckOutcomes(Monitor):
    """Maintains the latest outcome of each check for each dataset.

    Recency is based on event time (when the check ran), not on when the report arrived. Reports
    that cannot be parsed are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine")
        self._verdicts = UpsertTable(
            spark, f"{path}/verdicts", ["dataset", "check_name"], _RECENCY_COLUMNS
        )

    def result(self) -> DataFrame:
        return self._verdicts.read()

    def _writer(self, reports_df: DataFrame) -> DataStreamWriter:
        sink = make_upsert_sink(self._verdicts, self._outcomes)
        return parse_reports(reports_df).writeStream.foreachBatch(sink)

    def _outcomes(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        self.quarantine.append(get_unreadable_reports(parsed_df), batch_id)
        outcomes_df = aggregate_check_outcomes(
            parsed_df, ["dataset", "report_id", "run_at"]
        )
        return outcomes_df.withColumn("passed", col("n_errors") == 0)
