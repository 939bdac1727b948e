"""Load an archive of stored reports into tables, quarantining reports that cannot be parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count_if,
    expr,
    flatten,
    lit,
    regexp_replace,
    substring,
    when,
    zeroifnull,
)

from tablegate.functions.columns import list_size
from tablegate.reports.stored import (
    flatten_findings,
    parse_reports,
    get_unreadable_reports,
)
from tablegate.sources.store import OverwriteTable
from tablegate.sources.workspace import stage


def load_findings(reports_df: DataFrame, output_path: str) -> DataFrame:
    """Write all findings from the readable reports to ``findings``, partitioned by check."""
    spark = reports_df.sparkSession
    parsed_df = parse_reports(
        reports_df, ["severity", "message", "column", "row_indices"]
    )
    unreadable_json = when(~col("readable"), col("report_json"))
    parsed_df = stage(parsed_df.withColumn("report_json", unreadable_json))
    OverwriteTable(spark, f"{output_path}/quarantine").replace(
        get_unreadable_reports(parsed_df)
    )
    findings_df = flatten_findings(parsed_df, ["report_id"]).select(
        "report_id",
        "result_no",
        "channel",
        "finding_no",
        "check_name",
        "severity",
        "message",
        col("column").alias("column_name"),
        list_size(array_compact("row_indices")).alias("n_sample_rows"),
        # Not every check name is a valid directory name, so partition by a sanitized copy and keep
        # check_name in the data files.
        regexp_replace(substring("check_name", 1, 200), r"\W", "_").alias("check"),
    )
    table = OverwriteTable(spark, f"{output_path}/findings", partition_by=["check"])
    return table.replace(findings_df).drop("check")


def merge_reports(reports_df: DataFrame, output_path: str) -> DataFrame:
    """Write all reports as JSON Lines, then write and return their ``summary``.

    In the ``reports`` output, readable reports go to the outcome=merged partition and the rest to
    outcome=quarantined. The summary has one row per dataset and a total row with scope ``all``.
    """
    spark = reports_df.sparkSession
    report_counts_df = parse_reports(reports_df).select(
        *reports_df.columns,
        list_size(flatten("results.errors")).alias("n_errors"),
        list_size(flatten("results.warnings")).alias("n_warnings"),
        expr("if(readable, 'merged', 'quarantined') AS outcome"),
    )
    merged_df = OverwriteTable(
        spark, f"{output_path}/reports", "json", ["outcome"]
    ).replace(report_counts_df)

    aggregations = {
        "n_reports": count_if(col("outcome") == "merged"),
        "n_unreadable": count_if(col("outcome") == "quarantined"),
        "total_errors": F.sum("n_errors"),
        "total_warnings": F.sum("n_warnings"),
    }
    per_dataset_df = (
        merged_df.groupBy("dataset")
        .agg(*aggregations.values())
        .toDF("dataset", *aggregations)
    )
    totals = (zeroifnull(F.sum(name)) for name in aggregations)
    summary_df = (
        per_dataset_df.select(lit("dataset").alias("scope"), "*")
        .union(per_dataset_df.agg(lit("all"), lit(""), *totals))
        .withColumn("all_passed", when(col("n_reports") > 0, col("total_errors") == 0))
    )
    return OverwriteTable(spark, f"{output_path}/summary", "json").replace(summary_df)
