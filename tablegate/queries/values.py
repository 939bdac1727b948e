"""Jobs that normalize values and check them against vocabularies, mappings and parallel lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tablegate import register
from tablegate.checks.coherence import get_top_mismatches
from tablegate.checks.dataset import Dataset
from tablegate.functions.text import (
    clean_code,
    digits_only,
    folded,
    without_white_space,
)
from tablegate.operators import lists, vocabulary
from tablegate.plans.cleaning import with_consistent_state
from tablegate.plans.suite import Suite
from tablegate.queries.tables import Tables
from tablegate.rulebook import Vocabulary

# Matches one serum code, or two separated by a slash.
_SERUM_PATTERN = r"SA[A-Z]{1,3}(/SA[A-Z]{1,3})?\z"


def derive_comparison_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive normalized join keys: cleaned codes, phone digits and accent-free names."""
    return Tables(spark, data_dir).release.select(
        "row_id",
        clean_code("unit_code").alias("clean_code"),
        without_white_space("unit_code").alias("code_key"),
        digits_only("phone").alias("phone_digits"),
        folded("unit_name").alias("name_key"),
        folded("town").alias("town_key"),
    )


def standardize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the phone column into one row per number, as digits and in a standard format."""
    return lists.explode_phone_numbers(
        Tables(spark, data_dir).release, "phone", keep=["row_id"]
    )


def service_list_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose two service lists differ in length, flagging those off by only one."""
    release_df = Tables(spark, data_dir).release
    return lists.find_list_length_mismatches(
        release_df, "services", "service_abbrs", keep=["row_id"]
    ).selectExpr(
        "row_id",
        "n_first AS n_services",
        "n_second AS n_abbrs",
        "abs(n_first - n_second) = 1 AS within_tolerance",
    )


def service_abbreviation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service-abbreviation pairs and identify each service's most common abbreviation."""
    release_df = Tables(spark, data_dir, light=True).release
    pair_counts_df = lists.count_item_pairings(release_df, "services", "service_abbrs")
    return pair_counts_df.toDF("service", "abbr", "n", "usual_abbr", "pair_share")


def invalid_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent out-of-vocabulary values per column."""
    tables = Tables(spark, data_dir, light=True)
    offenders_df = (
        Suite(tables.rulebook)
        .only("vocab")
        .offenders(Dataset(tables.release), limit=20)
    )
    return offenders_df.select("column_name", posexplode("top_values")).selectExpr(
        "column_name",
        "pos + 1 AS place",
        "col.value AS invalid_value",
        "col.n",
        "col.first_id AS first_row_id",
    )


def distinct_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw out-of-vocabulary value in the uploads and when it was first received."""
    tables = Tables(spark, data_dir, light=True)
    vocabularies = _get_text_vocabularies(tables)
    return (
        vocabulary.find_unlisted_cells(
            tables.lines, vocabularies, trim=False, keep=["received_at"]
        )
        .groupBy("column_name", col("value").alias("raw_value"))
        .agg(F.min("received_at").alias("first_received_at"))
    )


def vocabulary_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest allowed entry for each misspelled value, if one is similar enough."""
    tables = Tables(spark, data_dir)
    suggestions_df = vocabulary.suggest_corrections(
        tables.release, _get_text_vocabularies(tables)
    )
    return suggestions_df.withColumnRenamed("value", "invalid_value")


def canonical_serum_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map serum type aliases to canonical codes and validate them by allowed list and pattern."""
    tables = Tables(spark, data_dir)
    vocabs_by_column = {
        vocab.column_name: vocab for vocab in tables.rulebook.vocabularies
    }
    base_vocab = vocabs_by_column.get("serum_type", Vocabulary("serum_type"))
    serum_vocab = Vocabulary(
        "serum_type",
        base_vocab.allowed,
        patterns=[_SERUM_PATTERN],
        entries=base_vocab.entries,
    )
    canonical_df = vocabulary.with_canonical_value(
        tables.release, serum_vocab, tables.rulebook.serum_aliases
    )
    return canonical_df.select("row_id", "canonical", "aliased", "verdict")


def mismatch_pairs_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent mismatches of state code with state name and with region."""
    tables = Tables(spark, data_dir, light=True)
    return get_top_mismatches(Dataset(tables.release), tables.rulebook, limit=10)


def repair_state_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile state code, state name and region with the mappings and flag the changes."""
    tables = Tables(spark, data_dir)
    return with_consistent_state(tables.release, tables.rulebook).select(
        "row_id", "found_by", "state_code", "state_name", "region_name", "changed"
    )


def _get_text_vocabularies(tables: Tables) -> list[Vocabulary]:
    return [
        v
        for v in tables.rulebook.vocabularies
        if v.column_name in register.TEXT_COLUMNS
    ]
