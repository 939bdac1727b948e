"""Data profiling jobs: column statistics, sketches, probe queries and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from tablegate.operators import profile
from tablegate.operators.ranking import first_rows, deterministic_sample
from tablegate.queries.tables import Tables
from tablegate.register import COLUMNS, TEXT_COLUMNS


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both releases: type, missing and distinct counts, lengths, bytes."""

    def build_profile(table_name: str, df: DataFrame) -> DataFrame:
        profile_df = profile.profile_columns(df, df.drop("row_id").columns)
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    tables = Tables(spark, data_dir)
    current_profile_df = build_profile("facilities", tables.release)
    return current_profile_df.union(
        build_profile("facilities_prior", tables.prior_release)
    )


def text_hygiene_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count padded, blank, unnormalised and special-character values in each text column."""
    return profile.profile_text_quality(Tables(spark, data_dir).release, TEXT_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each uploaded column, per month and overall."""
    month = expr("left(string(to_date(received_at)), 7)")
    df = Tables(spark, data_dir).lines.withColumn("time_span", month)
    return profile.approximate_cardinality(df, COLUMNS, "time_span").fillna(
        "all", "time_span"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in at least 1% of a text column's rows, such as placeholders and defaults."""
    frequent_df = profile.frequent_values(
        Tables(spark, data_dir).release, TEXT_COLUMNS, share=0.01
    )
    return frequent_df.withColumnRenamed("value", "frequent_value")


def probe_filter_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per state, both in total and within the region of the release's first row."""
    df = Tables(spark, data_dir, light=True).release
    probe_region = df.orderBy("row_id").limit(1).select("region_name").scalar()
    return (
        df.filter("state_code IS NOT NULL")
        .withColumn("in_region", col("region_name") == probe_region)
        .groupBy("state_code")
        .agg(count("*").alias("n_rows"), count_if("in_region").alias("n_in_region"))
    )


def probe_sorted_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the release sorted by region, nulls last."""
    columns = ["row_id", "region_name", "unit_code", "unit_name"]
    df = Tables(spark, data_dir, light=True).release.select(columns)
    head_df = first_rows(df, [isnull("region_name"), "region_name", "row_id"], 100)
    return head_df.select("place", *columns)


def smoke_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 10,000 rows for smoke testing new rules."""
    sample_df = deterministic_sample(
        Tables(spark, data_dir, light=True).release, "row_id", 10_000
    )
    return sample_df.select("row_id", "state_code", "unit_code", "lat", "lon")
