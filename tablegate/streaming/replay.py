"""Replay stored tables through a monitor to backfill its state and outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablegate.operators.ordering import with_range_bucket
from tablegate.sources import files
from tablegate.streaming.monitor import Monitor


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a directory, recursively, in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema)
    return reader.options(recursiveFileLookup=True, maxBytesPerTrigger=2**36).parquet(
        inbox_dir
    )


def replay(
    monitor: Monitor, *tables: tuple[DataFrame, str], n_batches: int = 3
) -> DataFrame:
    """Replay each (table, arrival column) pair in arrival order and return the monitor's result.

    The monitor stops after each batch and resumes from its checkpoint for the next, as it would
    when run on a schedule. Rows already ingested by an earlier replay are skipped.
    """
    spark = monitor.spark
    run_id = files.generate_unique_name("run")
    table_dirs = [f"{monitor.path}/replay/{index}" for index in range(len(tables))]
    for table_dir, (df, arrival_column) in zip(table_dirs, tables):
        if files.exists(spark, f"{table_dir}/inbox"):
            ingested_df = spark.read.parquet(
                f"{table_dir}/inbox", recursiveFileLookup=True
            )
            df = df.subtract(ingested_df.select(df.columns))
        batched_df = with_range_bucket(df, [arrival_column], n_batches, name="batch")
        batched_df.write.partitionBy("batch").parquet(f"{table_dir}/{run_id}")

    for batch in range(n_batches):
        streams = []
        for table_dir, (df, _) in zip(table_dirs, tables):
            staged_path = f"{table_dir}/{run_id}/batch={batch}"
            inbox_path = f"{table_dir}/inbox/{run_id}-{batch}"
            if files.exists(spark, staged_path):
                files.move(spark, staged_path, inbox_path)
            else:
                df.limit(0).write.parquet(inbox_path)
            streams.append(read_inbox_stream(spark, f"{table_dir}/inbox", df.schema))
        monitor.start(*streams).awaitTermination()
    return monitor.result()
