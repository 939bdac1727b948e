"""Duplicate key detection, conflict reporting and survivor selection for deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tablegate.functions.columns import as_column, names_where
from tablegate.functions.numbers import normalize_floats
from tablegate.functions.text import without_white_space
from tablegate.operators.cells import unpivot_columns, with_every_column
from tablegate.operators.ordering import (
    lowest,
    total,
    with_window_aggregates,
    with_range_bucket,
)
from tablegate.operators.ranking import collect_smallest
from tablegate.operators.skew import adaptive_join


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return duplicate keys with n_rows, first_id and last_id. Nulls are treated as equal."""
    key_counts_df = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.min(id_column).alias("first_id"),
        F.max(id_column).alias("last_id"),
    )
    return key_counts_df.filter("n_rows > 1")


def find_duplicate_key_rows(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return rows with a duplicate non-null key, adding n_holders, first_id and occurrence.

    ``n_holders`` is the key's row count, and ``occurrence`` is the 1-based row number in id order.
    """
    numbered_df = with_window_aggregates(
        with_range_bucket(df, [id_column]).filter(isnotnull(key)),
        [key],
        [id_column],
        before={"occurrence": total(lit(1))},
        overall={"n_holders": total(lit(1)), "first_id": lowest(col(id_column))},
    )
    return numbered_df.filter("n_holders > 1").withColumn(
        "occurrence", col("occurrence") + 1
    )


def key_statistics(
    df: DataFrame, columns: Sequence[str], id_column: str, limit: int = 10
) -> DataFrame:
    """Profile each string column as a candidate key, ignoring whitespace.

    Returns one row per column_name with n_rows, n_values, n_keys, n_repeated_rows, and the most
    frequent duplicates in ``top_keys`` with their ``top_counts``.
    """
    key_counts_df = (
        unpivot_columns(df, columns, [id_column])
        .groupBy("column_name", without_white_space("value").alias("key"))
        .agg(count("*").alias("n"), F.min(id_column).alias("first_id"))
    )
    n, has_key = zeroifnull("n"), isnotnull("key")
    is_duplicate = has_key & (n > 1)
    top_duplicates = collect_smallest(
        when(is_duplicate, struct(-n, "first_id", "key", "n")), limit
    )
    return (
        with_every_column(key_counts_df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(has_key, n).otherwise(0)).alias("n_values"),
            count("key").alias("n_keys"),
            F.sum(when(is_duplicate, n).otherwise(0)).alias("n_repeated_rows"),
            top_duplicates["key"].alias("top_keys"),
            top_duplicates["n"].alias("top_counts"),
        )
    )


def find_key_conflicts(
    df: DataFrame, key: str, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return each duplicate non-null key with n_rows, n_versions and differing_columns."""
    normalized_columns = (
        normalize_floats(df.schema[name]).alias(name) for name in columns
    )
    duplicate_keys_df = (
        df.groupBy(key).agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    duplicate_rows_df = adaptive_join(
        df.select(key, id_column, *normalized_columns),
        duplicate_keys_df,
        [key],
        "n_rows",
    )
    versions_df = duplicate_rows_df.drop(id_column).distinct()

    def has_conflict(name: str) -> Column:
        value = as_column(name)
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    return versions_df.groupBy(key, "n_rows").agg(
        count("*").alias("n_versions"),
        names_where({name: has_conflict(name) for name in columns}).alias(
            "differing_columns"
        ),
    )


def with_survivor(
    df: DataFrame, key: str, id_column: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``survivor_id``, the row to keep for each key, and ``n_holders``, the key's row count.

    The survivor is the first row in ascending ``order_by`` order, with ties broken by id. A row with
    a null key is its own survivor.
    """
    preferred_id = min_by(id_column, struct(*order_by, id_column))
    survivor_id = preferred_id if order_by else F.min(id_column)
    survivors_df = df.groupBy(key).agg(
        survivor_id.alias("survivor_id"), count("*").alias("n_holders")
    )
    duplicate_keys_df = survivors_df.filter("n_holders > 1")
    joined_df = adaptive_join(
        df, duplicate_keys_df, [key], "n_holders", keep_unmatched=True
    )
    return joined_df.withColumns(
        {
            "survivor_id": coalesce("survivor_id", id_column),
            "n_holders": coalesce("n_holders", lit(1)),
        }
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise a ValueError if the key column contains duplicate non-null values."""
    duplicate_keys_df = (
        df.filter(isnotnull(key)).groupBy(key).count().filter("count > 1")
    )
    if example := duplicate_keys_df.first():
        raise ValueError(
            f"{key} is not unique: {example[key]!r} occurs {example['count']} times"
        )
