"""Operators for multi-valued columns: parallel lists and phone numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    min_by,
    posexplode,
    struct,
)

from tablegate.functions.columns import once
from tablegate.functions.phones import format_phone, split_phone_numbers
from tablegate.functions.text import list_items, list_length, nfc
from tablegate.operators.skew import skew_join
from tablegate.sources.workspace import materialize


def find_list_length_mismatches(
    df: DataFrame, first_column: str, second_column: str, keep: Sequence[str]
) -> DataFrame:
    """Return rows whose two comma-separated lists differ in length, with n_first and n_second."""
    lengths = array(struct(list_length(first_column), list_length(second_column)))
    lengths_df = df.select(*keep, inline(lengths).alias("n_first", "n_second"))
    return lengths_df.filter("n_first != n_second")


def count_item_pairings(
    df: DataFrame, first_column: str, second_column: str
) -> DataFrame:
    """Zip two list columns and count the occurrences (``n``) of each (item, partner) pair.

    Adds the item's most frequent partner as ``usual_partner`` and this pair's ``share`` of the
    item's pairings. Lists of unequal length cannot be aligned and are skipped.
    """
    # These lists are highly repetitive, so aggregate first to split each distinct pair only once.
    pair_counts_df = materialize(
        df.groupBy(first_column, second_column)
        .count()
        .select(
            list_items(first_column).alias("item"),
            list_items(second_column).alias("partner"),
            "count",
        )
        .filter("array_size(item) = array_size(partner)")
        .select(inline(arrays_zip("item", "partner")), "count")
        .withColumns({"item": nfc("item"), "partner": nfc("partner")})
        .groupBy("item", "partner")
        .agg(F.sum("count").alias("n"))
    )
    item_stats_df = pair_counts_df.groupBy("item").agg(
        min_by("partner", struct(-col("n"), "partner")).alias("usual_partner"),
        F.sum("n").alias("n_pairings"),
        count("*").alias("n_partners"),
    )
    return skew_join(pair_counts_df, item_stats_df, ["item"], "n_partners").selectExpr(
        "item", "partner", "n", "usual_partner", "n / n_pairings AS share"
    )


def explode_phone_numbers(
    df: DataFrame, phone_column: str, keep: Sequence[str]
) -> DataFrame:
    """Return one row per phone number, with ``piece_no`` (1-based), ``digits`` and ``formatted``."""
    preceding_numbers = F.slice("pieces", 1, col("pos"))
    return (
        df.select(*keep, once(split_phone_numbers(phone_column)).alias("pieces"))
        .select("*", posexplode("pieces").alias("pos", "digits"))
        .select(
            *keep,
            (col("pos") + 1).alias("piece_no"),
            "digits",
            format_phone(col("digits"), preceding_numbers).alias("formatted"),
        )
    )
