import random
from itertools import product

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm import queries, repeats, sql
from tablegate.llm.recompression import find_anchors, root_symbols
from tablegate.llm.repeats import remove_repeated_passages
from tablegate.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_conflicting_columns,
    documents,
    random_text,
    mutate_words,
    words,
)
from tests.support import assert_same_rows


def brute_force_repeats(rows, window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        doc_words, removed = words(text), set()
        for start in range(len(doc_words) - window + 1):
            if (passage := " ".join(doc_words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for index, word in enumerate(doc_words) if index not in removed
        ]
        results[doc_id, text] = (
            doc_id,
            len(doc_words),
            len(removed),
            sorted(removed),
            remaining_words,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(docs_df, rows, window: int) -> None:
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            [n for s in r.removed for n in range(*s)],
            words(r.text),
        )
        for r in remove_repeated_passages(docs_df, window).collect()
    ]
    assert_same_rows(actual, brute_force_repeats(rows, window))


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.sampled_from("aaabbcd"), max_size=40)] * 4, st.integers(1, 25))
def test_equal_windows_have_equal_anchors_regardless_of_context(
    prefix, passage, gap, suffix, size
):
    sequence = prefix + passage + gap + passage + suffix
    anchor_by_window = {}
    for doc_words in (sequence, passage):
        anchors = find_anchors(Words([" ".join(doc_words).encode()]).names, size)
        for start in range(len(doc_words) - size + 1):
            window = tuple(doc_words[start : start + size])
            assert anchor_by_window.setdefault(window, anchors[start]) == anchors[start]


def test_adjacent_windows_usually_share_an_anchor():
    anchors = find_anchors(Words([random_text(20_000, 1).encode()]).names, 20)
    assert np.count_nonzero(np.diff(anchors)) < len(anchors) / 6


def test_job_matches_reference_sql(spark, usual_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{usual_dir}/documents.parquet").create("documents")
    expected = connection.sql(sql.REPEATED_PASSAGES)
    result_df = queries.repeated_passages(spark, usual_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("window", "one_in"), [(3, 256), (20, 256), (3, 2), (20, 3), (8, 1)]
)
def test_handles_periodic_texts_duplicates_and_passages_near_window_size(
    spark, monkeypatch, window, one_in, shuffles_only
):
    monkeypatch.setattr(repeats, "SAMPLE_ONE_IN", one_in)
    rng = random.Random(window)
    source_words = words(random_text(300, 0))
    texts = [
        " ".join(rng.choices("ab", [9, 1], k=rng.randrange(120))) for _ in range(40)
    ]
    texts += ["p q r " * n for n in (6, 7, 8, 50)] + [random_text(100, 1)] * 30
    texts += [mutate_words(random_text(200, 2), n, seed=n) for n in range(12)]
    for seed in range(10, 90):
        start = rng.randrange(270)
        length = window + rng.randint(-1, 2)
        passage = " ".join(source_words[start : start + length])
        texts.append(
            f"{random_text(seed % 9, seed)} {passage}\n{random_text(seed % 7, 1000 + seed)}"
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows, n_partitions=7), rows, window)


@pytest.mark.parametrize("name", ["7L", "id"])
def test_hot_anchor_is_split_into_small_groups(spark, name):
    columns = [
        "5L AS key",
        f"{name} AS name",
        "id",
        "0 AS variant",
        "0 AS start",
        "0Y AS state",
    ]
    occurrences_df = spark.range(100_000).selectExpr(*columns)
    resolved_df = repeats.resolve_by_witnesses(
        occurrences_df, occurrences_df.filter("id % 100 = 99"), "key"
    )
    group_stats_df = (
        resolved_df.groupBy("key").count().selectExpr("max(count) <= 100", "sum(count)")
    )
    assert group_stats_df.first() == (True, 100_000)


def test_preserves_whitespace_and_null_text(spark):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b\nc z\n"), (3, None), (4, "a b c")]
    actual = dict(
        remove_repeated_passages(documents(spark, rows), 3)
        .select("doc_id", "text")
        .collect()
    )
    assert actual == {1: "a b c", 2: " x\ty\n\nz\n", 3: None, 4: ""}


@pytest.mark.parametrize("n_partitions", [1, 9])
def test_handles_edge_case_rows(spark, n_partitions):
    rows = [*EDGE_CASE_DOCS, (None, random_text(60, seed=13))]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows, n_partitions)), rows, 20
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_tables_without_words(spark, rows):
    assert_matches_brute_force(documents(spark, rows), rows, 20)


def test_passages_share_root_symbol_iff_equal():
    passages = [
        " ".join(letters)
        for size in range(1, 9)
        for letters in product("abc", repeat=size)
    ] * 2
    parsed = Words([passage.encode() for passage in passages])
    roots = root_symbols(parsed.names, parsed.first, parsed.counts).tolist()
    assert len(set(roots)) == len(set(passages)) == len(set(zip(roots, passages)))
