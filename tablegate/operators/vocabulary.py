"""Validate values against controlled vocabularies and suggest corrections for invalid ones."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from tablegate.functions.columns import as_column, typed_literal
from tablegate.functions.text import folded, matches_at_start, trimmed
from tablegate.operators.mappings import MappingTable
from tablegate.operators.similarity import (
    SimilarityMeasure,
    SequenceRatio,
    find_best_matches,
)
from tablegate.operators.skew import adaptive_join
from tablegate.rulebook import Vocabulary
from tablegate.session import single_row_df

_CELL_ARRAY_TYPE = "array<struct<column_name: string, value: string>>"


def looked_up(rows: DataFrame, value: Column, vocabulary: Vocabulary) -> DataFrame:
    """Add the membership flag that ``is_listed`` reads. A no-op for small, inline vocabularies.

    For a large vocabulary, the distinct values are anti-joined with its entries. Only the unlisted
    values are joined back to the rows, which are not shuffled if there are few such values.
    """
    if vocabulary.entries is None:
        return rows
    normalize = as_column if vocabulary.case_sensitive else lower
    rows = rows.withColumn("_form", normalize(value))
    entries_df = vocabulary.entries.select(normalize("entry"))
    counts_df = rows.groupBy("_form").agg(count("*").alias("_n"))
    unlisted_df = counts_df.join(entries_df.toDF("_form"), "_form", "left_anti")
    joined_df = adaptive_join(rows, unlisted_df, ["_form"], "_n", keep_unmatched=True)
    return joined_df.withColumn(_listed_flag_name(vocabulary), isnull("_n")).drop(
        "_form", "_n"
    )


def is_listed(value: Column, vocabulary: Vocabulary) -> Column:
    """True if a non-null value, as is, is a vocabulary entry. Requires rows from ``looked_up``."""
    if vocabulary.entries is not None:
        return as_column(_listed_flag_name(vocabulary))
    if vocabulary.case_sensitive:
        return value.isin(list(vocabulary.allowed))
    return lower(value).isin([entry.lower() for entry in vocabulary.allowed])


def matches_pattern(value: Column, vocabulary: Vocabulary) -> Column:
    """True if the value matches one of the vocabulary's patterns."""
    if not vocabulary.patterns:
        return lit(False)
    return matches_at_start(value, "|".join(vocabulary.patterns))


def is_invalid(value: Column, vocabulary: Vocabulary) -> Column:
    """True if the vocabulary does not allow the value. Accepts nulls and never returns null."""
    is_allowed = is_listed(value, vocabulary) | matches_pattern(value, vocabulary)
    return when(value.isNull(), not vocabulary.allow_null).otherwise(~is_allowed)


def find_unlisted_cells(
    rows: DataFrame,
    vocabularies: Sequence[Vocabulary],
    trim: bool,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``column_name`` and ``value`` of each non-null cell its vocabulary disallows."""
    cells = []
    for vocabulary in vocabularies:
        value = (
            trimmed(vocabulary.column_name)
            if trim
            else as_column(vocabulary.column_name)
        )
        rows = looked_up(rows, value, vocabulary)
        column_name = lit(vocabulary.column_name)
        invalid_value = when(is_invalid(value, vocabulary), value)
        cells.append(
            struct(column_name.alias("column_name"), invalid_value.alias("value"))
        )
    return rows.select(*keep, inline(array(*cells).cast(_CELL_ARRAY_TYPE))).filter(
        "value IS NOT NULL"
    )


def suggest_corrections(
    rows: DataFrame,
    vocabularies: Sequence[Vocabulary],
    measure: SimilarityMeasure | None = None,
) -> DataFrame:
    """Return each distinct invalid ``value`` with its closest entry and their ``similarity``.

    Both are null if no entry matches. Scoring ignores case and accents, and ties go to the earlier
    entry. Only distinct values are scored, and only against entries that pass a fast distance
    prefilter.
    """
    spark = rows.sparkSession
    entry_dfs = (
        _entries(spark, vocabulary) for vocabulary in [Vocabulary(""), *vocabularies]
    )
    entries_df = reduce(DataFrame.union, entry_dfs).toDF(
        "column_name", "id", "suggestion"
    )
    invalid_df = find_unlisted_cells(rows, vocabularies, trim=True).distinct()
    matches_df = find_best_matches(
        invalid_df.withColumn("text", folded("value")),
        entries_df.withColumn("text", folded("suggestion")),
        measure or SequenceRatio(0.8),
        block=["column_name"],
    )
    matches_df = matches_df.withColumnRenamed("matched_id", "id")
    suggestions_df = matches_df.join(entries_df, ["column_name", "id"], "left")
    return suggestions_df.select("column_name", "value", "suggestion", "similarity")


def with_canonical_value(
    rows: DataFrame, vocabulary: Vocabulary, aliases: MappingTable
) -> DataFrame:
    """Resolve aliases and add the ``canonical``, ``aliased`` and ``verdict`` columns.

    ``canonical`` is the trimmed value, or the alias target if its lowercase form is an alias.
    ``verdict`` classifies the canonical value as missing, listed, pattern or invalid.
    """
    value = trimmed(vocabulary.column_name)
    canonical = col("canonical")
    verdict = (
        when(canonical.isNull(), "missing")
        .when(is_listed(canonical, vocabulary), "listed")
        .when(matches_pattern(canonical, vocabulary), "pattern")
        .otherwise("invalid")
    )
    rows = aliases.with_value(rows, lower(value), "_meant")
    alias_target = col("_meant")
    rows = rows.withColumns(
        {
            "canonical": coalesce(alias_target, value),
            "aliased": alias_target.isNotNull(),
        }
    )
    classified_df = looked_up(rows, canonical, vocabulary).withColumn(
        "verdict", verdict
    )
    return classified_df.drop("_meant", _listed_flag_name(vocabulary))


def _listed_flag_name(vocabulary: Vocabulary) -> str:
    return f"_listed_{vocabulary.column_name}"


def _entries(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    entries_df = vocabulary.entries
    if entries_df is None:
        exploded = posexplode(typed_literal(list(vocabulary.allowed), "array<string>"))
        entries_df = single_row_df(spark).select(exploded.alias("entry_no", "entry"))
    return entries_df.select(lit(vocabulary.column_name), "entry_no", "entry")
