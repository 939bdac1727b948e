"""Access to the Parquet tables in a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablegate.register import LINE_KEY
from tablegate.rulebook import Rulebook
from tablegate.sources.splits import repartition_if_needed


@dataclass(frozen=True)
class Tables:
    """Input tables, each loaded lazily on first access.

    A table with too few input splits is repartitioned across all cores unless ``light`` is set.
    Set it for jobs that do too little work per row to justify the shuffle, or that leave
    repartitioning to the suite.
    """

    spark: SparkSession
    data_dir: str
    light: bool = False

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @cached_property
    def release(self) -> DataFrame:
        return self._read("facilities", "row_id")

    @cached_property
    def prior_release(self) -> DataFrame:
        return self._read("facilities_prior", "row_id")

    @cached_property
    def uploads(self) -> DataFrame:
        return self._read("uploads", "upload_id")

    @cached_property
    def lines(self) -> DataFrame:
        return self._read("upload_rows", *LINE_KEY)

    @cached_property
    def csv_files(self) -> DataFrame:
        return self._read("csv_files", "file_id")

    @cached_property
    def workbooks(self) -> DataFrame:
        return self._read("workbooks", "file_id")

    @cached_property
    def reports(self) -> DataFrame:
        return self._read("run_reports", "report_id")

    @cached_property
    def rulebook(self) -> Rulebook:
        return Rulebook.from_tables(self.spark, self.data_dir)

    def _read(self, name: str, *key: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df if self.light else repartition_if_needed(df, *key)
