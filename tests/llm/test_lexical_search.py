import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tablegate.llm import lexical_search, queries, sql
from tablegate.llm.lexical_search import Bm25, search
from tablegate.llm.norm_buckets import TopKSearcher, Query
from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_conflicting_columns,
    documents,
    random_text,
)
from tests.plain import group_by
from tests.support import assert_same_rows, create_df
from tests.test_lost_executors import simulate_executor_loss


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, items, k: int, k1: int = 20, b: int = 50) -> list[tuple]:
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    rows = []
    length_norms = [
        100 - b + b * counts.total() * n_docs // total_terms
        for _, counts in term_counts
    ]
    for item_id, item_rows in group_by(items, lambda item: item[0]).items():
        query_terms, scores = {
            term for _, text in item_rows for term in terms(text)
        }, []
        for (doc_id, counts), length_norm in zip(term_counts, length_norms):
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
                for term in query_terms & counts.keys()
            )
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        rows += [
            (item_id, rank, hit[2], -hit[0])
            for rank, hit in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def make_items_df(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string")


def test_job_matches_reference_sql(spark, usual_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{usual_dir}/{table}.parquet").create(table)
    expected = connection.sql(sql.BEST_DOCUMENTS)
    result_df = queries.best_documents(spark, usual_dir)
    assert result_df.dtypes == list(
        zip(expected.columns, ["bigint", "int", "bigint", "bigint"])
    )
    assert_same_rows(result_df, expected.fetchall())


def test_score_matches_hand_computed_value(spark):
    docs_df = documents(spark, [(1, "Red, RED-fish"), (2, "blue"), (3, "...")])
    # The IDF weight is floor(1000 ln 2). Three terms against a mean of two give a length norm of 125%.
    assert_same_rows(
        search(docs_df, make_items_df(spark, [(7, "red red")])),
        [(7, 1, 1, 693 * 444_444)],
    )


def test_matches_brute_force_with_ties_small_buckets_and_multiple_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "BUCKET_VECTORS", 16)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 16_000)
    rng = random.Random(1)
    vocabulary = random_text(300, 1).split()

    def make_zipf_text(n_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / n for n in range(1, 301)], k=n_words)
        )

    docs = [(n, make_zipf_text(rng.choice([1, 2, 5, 30, 300]))) for n in range(1_000)]
    docs += [(-n, docs[3][1]) for n in range(1, 500)]
    items = [(n, make_zipf_text(1 + n)) for n in range(20)] + [(20, docs[3][1])]
    result_df = search(
        documents(spark, docs), make_items_df(spark, items), 5, Bm25(12, 75)
    )
    simulate_executor_loss(spark)
    assert_same_rows(result_df, brute_force_bm25(docs, items, 5, 12, 75))


def test_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ONE ab"),
        (4, "34"),
        (None, random_text(60, seed=15)),
    ]
    items += [
        (5, "unheard"),
        (6, "naïve café İ 😀"),
        (7, "x" * 300_000),
        (8, random_text(9_000, 9)),
    ]
    items += [(9, random_text(60, seed=12))] * 2
    result_df = search(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)),
        with_conflicting_columns(make_items_df(spark, items)),
    )
    assert_same_rows(result_df, brute_force_bm25(EDGE_CASE_DOCS, items, 50))


def test_empty_tables_and_zero_idf_terms(spark):
    stopword_docs_df = documents(spark, [(n, "the") for n in range(600)])
    assert search(stopword_docs_df, make_items_df(spark, [(1, "the")])).collect() == []
    assert search(stopword_docs_df, make_items_df(spark, [])).collect() == []
    assert (
        search(documents(spark, []), make_items_df(spark, [(1, "the")])).collect() == []
    )
    with pytest.raises(ValueError):
        search(stopword_docs_df, make_items_df(spark, []), k=0)


def test_norm_and_coordinate_bounds_each_prune_most_candidates():
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 100, (4_000, 30)) * (rng.random((4_000, 30)) < 0.3)
    matrix = (matrix + np.eye(1, 30, dtype=int)) * rng.integers(1, 10, (4_000, 1)) ** 3
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    vectors = pa.table(
        {
            "doc_id": np.arange(len(matrix)),
            "norm": np.linalg.norm(matrix, axis=1),
            "coordinates": [np.flatnonzero(row) for row in matrix],
            "values": [row[row > 0] for row in matrix],
        }
    )
    query_vectors = [
        Query(rng.permutation(30)[:8], rng.integers(1, 1000, 8)) for _ in range(20)
    ]
    searcher = TopKSearcher(query_vectors, 30, k=10)
    for bucket in vectors.to_batches(200):
        searcher.offer(bucket)
    expected_scores = [
        np.sort(matrix[:, query.coordinates] @ query.weights)[:-11:-1]
        for query in query_vectors
    ]
    assert (
        searcher.result()["score"].to_pylist()
        == np.concatenate(expected_scores).tolist()
    )
    stats = searcher.tally
    assert stats["too_short"] > stats["bounded"] > 5 * stats["scored"]
