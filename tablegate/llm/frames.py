"""DataFrame helpers for avoiding column name collisions and batching text for vectorized code."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tablegate.llm import workers
from tablegate.operators.ordering import total, with_window_aggregates

# Approximate chunk size. Vectorized code needs tens of bytes of memory per byte of input text.
CHUNK_BYTES = 2**20

_N_BATCH_BUCKETS = 2**16


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    input_cols = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def create_lookup_table(
    spark: SparkSession, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Create a broadcast table from rows of integers. The caller must keep the row count small."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(column_names, columns)))))


def with_rank(
    rows: DataFrame, group_col: str, key_cols: Sequence[str], n_buckets: Column
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, in an order determined by ``key_cols``.

    Each group is hashed into its own ``n_buckets`` buckets and ranked across many tasks, so groups
    can be arbitrarily large. The input is scanned twice. Rows with equal keys get consecutive ranks.
    """
    bucketed_df = rows.withColumn("slab", pmod(xxhash64(*key_cols), n_buckets))
    ranked_df = with_window_aggregates(
        bucketed_df, [group_col], key_cols, before={"rank": total(lit(1))}
    )
    return ranked_df.select(*rows.columns, "rank")


def split_by_size(
    rows: DataFrame, row_hash: Column, row_size: Column, max_size: int
) -> Iterator[DataFrame]:
    """Split a materialized DataFrame into one or more batches of bounded size.

    Each batch fits within ``max_size``, excluding its largest row. Rows are assigned to a fixed
    number of buckets by ``row_hash``, and each batch is a contiguous range of buckets.
    """
    bucket = pmod(row_hash, lit(_N_BATCH_BUCKETS))
    first_bucket = 0
    batch_size = 0
    bucket_sizes_df = rows.groupBy(bucket).agg(F.sum(row_size), F.max(row_size))
    for bucket_id, bucket_size, max_row_size in sorted(bucket_sizes_df.collect()):
        if bucket_size - max_row_size > max_size:
            raise ValueError(
                f"the rows do not fit in {_N_BATCH_BUCKETS} parts of size {max_size}"
            )
        if batch_size and batch_size + bucket_size > max_size:
            yield rows.where(bucket.between(first_bucket, bucket_id - 1))
            first_bucket, batch_size = bucket_id, 0
        batch_size += bucket_size
    yield rows.where(bucket >= first_bucket)


def iter_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each at most ``n_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // n_bytes)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def map_batches(rows: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Apply ``func`` to each Arrow record batch. It must yield batches that match ``schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
            workers.end_batch()

    workers.prepare(rows.sparkSession)
    return rows.mapInArrow(process_batches, from_arrow_schema(schema))


def make_text_udf(
    func: Callable[[list[bytes]], list], data_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a chunk of UTF-8 texts to one value per text.

    Texts are converted with ``as_bytes``. The UDF is marked non-deterministic only to stop Spark
    from duplicating it into a filter.
    """
    workers.prepare(SparkSession.active())
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunk_results = (
            func(as_bytes(texts[chunk]))
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        )
        result = pa.concat_arrays(
            [pa.array(chunk, arrow_type) for chunk in chunk_results]
        )
        workers.end_batch()
        return result

    return arrow_udf(apply_in_chunks, spark_type).asNondeterministic()
