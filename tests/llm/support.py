"""Small synthetic corpora and shared helpers for the LLM tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = """row _ __ id key name ref rank slab cell point place count size group node tile variant
start state marks content weight digest tokens score KEPT spans matches shard slot length offset
n_words rule verdict host path licenses license_sentences component_id a.b `tick`""".split()


def random_text(n_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_words(text: str, n_changes: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_changes):
        tokens[position] = f"changed{seed}x{position}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "12 34 -- ?!"),
    (6, "naïve\u00a0café \u2028 漢字 😀 e\u0301 \x00 \x1f \x85 İ"),
    (7, "x" * 300_000),
    (8, "ab " * 5_000),
    (9, random_text(200_000, seed=9)),
    (-10, random_text(60, seed=10)),
    (11, random_text(60, seed=10)),
    (12, random_text(60, seed=12)),
    (12, random_text(60, seed=12)),
    (13, random_text(60, seed=13)),
    (13, random_text(60, seed=14)),
    (None, random_text(60, seed=15)),
    (None, None),
]


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and only `replaced_columns` were overwritten."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.first()
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced_columns
    )
    assert all(row[name] != "mine" for name in replaced_columns)
