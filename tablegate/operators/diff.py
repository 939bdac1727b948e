"""Differences between two tables: by key, by position, and as multisets of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tablegate.functions.columns import as_column, typed_literal, names_where
from tablegate.functions.numbers import normalize_floats
from tablegate.operators.ordering import join_by_position
from tablegate.operators.skew import skew_join, look_up, add_column_suffix, tiled_join
from tablegate.sources.workspace import materialize


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that were added, removed or changed, with their ``changed_columns``.

    The key must be unique in each table. Only shared columns are compared, using null-safe equality
    with NaN treated as null.
    """
    columns = _shared_columns(old_df, new_df, key)
    joined_df = _prepare_diff_side(old_df, key, columns, "_old").join(
        _prepare_diff_side(new_df, key, columns, "_new"), key, "full"
    )
    is_matched = col("_present_old") & col("_present_new")
    differing_columns = names_where(
        {name: ~a.eqNullSafe(b) for name, (a, b) in _cell_pairs(columns).items()}
    )
    change_kind = (
        when(is_matched, "changed")
        .when(col("_present_new"), "added")
        .otherwise("removed")
    )
    changed_columns = when(is_matched, differing_columns).otherwise(array())
    return joined_df.select(
        key, change_kind.alias("change_kind"), changed_columns.alias("changed_columns")
    ).filter("change_kind != 'changed' OR size(changed_columns) > 0")


def count_cell_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Count filled, emptied and altered cells per shared column, for keys in both tables."""
    columns = _shared_columns(old_df, new_df, key)
    joined_df = _prepare_diff_side(old_df, key, columns, "_old").join(
        _prepare_diff_side(new_df, key, columns, "_new"), key
    )

    def build_counts(name: str, a: Column, b: Column) -> Column:
        fields = (lit(name), count(a), count(b), count(a == b), count_if(a != b))
        return struct(*fields)

    column_counts = array(
        *(build_counts(name, *pair) for name, pair in _cell_pairs(columns).items())
    )
    field_names = ("column_name", "n_old", "n_new", "n_both", "n_altered")
    return (
        joined_df.agg(count("*").alias("n_compared"), column_counts.alias("columns"))
        .select("n_compared", inline("columns").alias(*field_names))
        .selectExpr(
            "column_name",
            "n_compared",
            "n_new - n_both AS n_filled",
            "n_old - n_both AS n_emptied",
            "n_compared - n_old - n_new + n_both AS n_both_missing",
            "n_altered",
        )
        .selectExpr(
            "*",
            "try_divide(100 * (n_compared - n_filled - n_emptied - n_altered), n_compared)"
            " AS match_percent",
        )
    )


def compare_by_position(
    old_df: DataFrame, new_df: DataFrame, order_column: str
) -> DataFrame:
    """Return a one-row diff summary, pairing rows by position in the unique ``order_column``.

    Intended for files without a key. A missing value never matches, not even another missing value;
    ``n_both_missing`` counts the ``cell_differences`` where both values are missing.
    """
    columns = _shared_columns(old_df, new_df, order_column)
    old_columns, new_columns = (
        [c for c in df.columns if c != order_column] for df in (old_df, new_df)
    )
    sides = _prepare_diff_side(
        old_df, order_column, columns, "_old"
    ), _prepare_diff_side(new_df, order_column, columns, "_new")
    joined_df = join_by_position(*sides, order_column, how="full")

    is_matched = expr("_present_old AND _present_new")
    cell_pairs = _cell_pairs(columns).values()
    n_equal = sum((count_if(a == b) for a, b in cell_pairs), lit(0))
    n_either_non_null = sum(
        (count(when(is_matched, coalesce(a, b))) for a, b in cell_pairs), lit(0)
    )
    n_cells = count_if(is_matched) * len(columns)
    return joined_df.agg(
        expr("count(_present_new) - count(_present_old) AS rows_added"),
        lit(old_columns == new_columns).alias("columns_match"),
        typed_literal(
            sorted(set(new_columns) - set(old_columns)), "array<string>"
        ).alias("columns_added"),
        typed_literal(
            sorted(set(old_columns) - set(new_columns)), "array<string>"
        ).alias("columns_removed"),
        n_cells.alias("n_cells"),
        (n_cells - n_equal).alias("cell_differences"),
        (n_cells - n_either_non_null).alias("n_both_missing"),
    ).selectExpr(
        "*", "100 * (1 - try_divide(cell_differences, n_cells)) AS match_percent"
    )


def multiset_differences(members_df: DataFrame, comparisons_df: DataFrame) -> DataFrame:
    """Return the size of the multiset difference in both directions for each (id, other_id) pair.

    ``members_df`` has one (id, item) row per occurrence of an item, and each id appears at most
    once in the ``id`` column of ``comparisons_df``. Adds n_only_own and n_only_other. Only the
    intersection is joined, so a large multiset is not replicated for every comparison against it.
    """
    item_counts_df = materialize(
        members_df.groupBy("id", "item").agg(count("*").alias("n"))
    )
    sizes_df = item_counts_df.groupBy("id").agg(F.sum("n").alias("size"))
    sized_comparisons_df = materialize(comparisons_df.join(sizes_df, "id", "left"))

    left_df = materialize(
        skew_join(item_counts_df, sized_comparisons_df, ["id"], "size").drop("size")
    )
    right_df = add_column_suffix(item_counts_df, "_b")
    overlaps_df = (
        tiled_join(
            left_df.withColumn("bucket", xxhash64("other_id", "item")),
            right_df.withColumn("bucket", xxhash64("id_b", "item_b")),
            "bucket",
            expr("other_id = id_b AND item = item_b"),
        )
        .groupBy("id")
        .agg(F.sum(least("n", "n_b")).alias("overlap"))
    )
    return (
        look_up(
            sized_comparisons_df, sizes_df.toDF("other_id", "other_size"), ["other_id"]
        )
        .join(overlaps_df, "id", "left")
        .selectExpr(
            "id",
            "other_id",
            "zeroifnull(size) - zeroifnull(overlap) AS n_only_own",
            "zeroifnull(other_size) - zeroifnull(overlap) AS n_only_other",
        )
    )


def _shared_columns(old_df: DataFrame, new_df: DataFrame, key: str) -> list[str]:
    old_columns = set(old_df.columns)
    return [name for name in new_df.columns if name in old_columns and name != key]


def _prepare_diff_side(
    df: DataFrame, key: str, columns: Sequence[str], suffix: str
) -> DataFrame:
    values = (normalize_floats(df.schema[name]) for name in columns)
    names = (name + suffix for name in ("_present", *columns))
    return df.select(key, lit(True), *values).toDF(key, *names)


def _cell_pairs(columns: Sequence[str]) -> dict[str, tuple[Column, Column]]:
    return {
        name: (as_column(f"{name}_old"), as_column(f"{name}_new")) for name in columns
    }
