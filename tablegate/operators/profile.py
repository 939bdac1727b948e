"""Column profiling: sizes, missing values, cardinality, frequent values and special characters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    octet_length,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StructField

from tablegate.functions.columns import as_column, map_lookup
from tablegate.functions.text import SPECIAL_CHARACTERS, nfc, trimmed
from tablegate.operators.cells import unpivot_columns, with_every_column
from tablegate.sources.splits import for_sketching

# Bytes per value for each fixed-width type.
_TYPE_BYTE_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def column_bytes(field: StructField) -> Column:
    """Return an aggregate of a column's size in bytes, counting text as UTF-8 and nulls as zero."""
    value = as_column(field.name)
    if width := _TYPE_BYTE_WIDTHS.get(field.dataType.simpleString()):
        return count(value) * width
    if not isinstance(field.dataType, BinaryType):
        value = value.cast("string")
    return zeroifnull(F.sum(octet_length(value)))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's type, missing count, exact distinct count, string lengths and size."""
    types = {name: df.schema[name].dataType.simpleString() for name in columns}
    float_cols = [
        name for name, data_type in types.items() if data_type in ("float", "double")
    ]
    string_exprs = {
        name: (as_column(name) + 0.0 if name in float_cols else as_column(name)).cast(
            "string"
        )
        for name in columns
    }
    value_counts = (
        unpivot_columns(df, string_exprs)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
        .transform(with_every_column, columns)
        .withColumn("data_type", map_lookup(types, "column_name"))
    )

    value, n = col("value"), zeroifnull("n")
    is_missing = value.isNull() | (
        col("column_name").isin(float_cols) & (value == "NaN")
    )
    length = when(col("data_type") == "string", F.length(value))
    width = coalesce(
        map_lookup(_TYPE_BYTE_WIDTHS, "data_type", "int"), octet_length(value)
    )
    n_missing = F.sum(when(is_missing, n).otherwise(0))
    return value_counts.groupBy("column_name", "data_type").agg(
        F.sum(n).alias("n_rows"),
        n_missing.alias("n_missing"),
        zeroifnull(try_divide(n_missing * 100, F.sum(n))).alias("missing_percent"),
        count_if(~is_missing).alias("n_distinct"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.sum(when(value.isNotNull(), n * width).otherwise(0)).alias("n_bytes"),
    )


def profile_text_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values per column that are padded, blank, not NFC or contain special characters."""
    value = col("value")
    trimmed_value = col("bare")
    checks = {
        "padded": value != trimmed_value,
        "blank": trimmed_value == "",
        **{
            name: value.contains(character)
            for name, character in SPECIAL_CHARACTERS.items()
        },
        "line_break": value.contains("\n") | value.contains("\r"),
        "not_nfc": value != col("composed"),
    }
    cells = with_every_column(unpivot_columns(df, columns), columns)
    return (
        cells.withColumns({"bare": trimmed(value), "composed": nfc(value)})
        .groupBy("column_name")
        .agg(
            count(value).alias("n_values"),
            *(
                count_if(condition).alias(f"n_{name}")
                for name, condition in checks.items()
            ),
        )
    )


def approximate_cardinality(
    df: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Return ``approx_distinct`` per column and period, plus a total row with a null period.

    The total is computed by merging the per-period HLL sketches, so the input is scanned once.
    """
    # Hash the values first, because the sketch ignores empty strings.
    value_hash = when(isnotnull("value"), xxhash64("value"))
    sketches = (
        unpivot_columns(for_sketching(df), columns, [period])
        .groupBy("column_name", period)
        .agg(hll_sketch_agg(value_hash, _HLL_LOG_REGISTERS).alias("sketch"))
    )
    # Each sketch feeds its period and the total. Every column gets a total, even on empty input.
    rollup_df = sketches.withColumn(period, explode(array(period, lit(None))))
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct")
    return (
        with_every_column(rollup_df, columns)
        .groupBy("column_name", period)
        .agg(estimate)
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return the frequent trimmed values of each column, with their ``approx_rows`` counts.

    Every value that occurs in at least ``share`` of the rows is returned, and none that occurs in
    less than half that share. Each column uses one fixed-size sketch, whose error stays below a
    tenth of ``share``.
    """
    k = int(2 / share) + 1
    max_tracked = int(80 / share)
    top_k = call_function("approx_top_k", trimmed("value"), lit(k), lit(max_tracked))
    sketches = (
        unpivot_columns(for_sketching(df), columns)
        .groupBy("column_name")
        .agg(count("*").alias("n_rows"), top_k.alias("top"))
    )
    return (
        sketches.select(
            "column_name", "n_rows", inline("top").alias("value", "approx_rows")
        )
        .filter(
            isnotnull("value") & (col("approx_rows") >= col("n_rows") * (0.75 * share))
        )
        .drop("n_rows")
    )
