import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from tablegate.llm import near_duplicates, queries, rare_tokens, sql
from tablegate.llm.chosen_path import ChosenPathForest
from tablegate.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    with_conflicting_columns,
    documents,
    random_text,
    mutate_words,
    words,
)
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


def shingles(text: str | None) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_duplicates(rows) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (i, a), (j, b) in combinations(
        [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
    ):
        overlap = len(a & b)
        if (
            4 * overlap >= 3 * (len(a) + len(b) - overlap)
            and clusters[i] is not clusters[j]
        ):
            merged = clusters[i] | clusters[j]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingle_set), min(clusters[i]), i == min(clusters[i]))
        for i, shingle_set in doc_shingles
    ]


def test_job_matches_reference_sql(spark, usual_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{usual_dir}/documents.parquet").create("documents")
    expected = connection.sql(sql.NEAR_DUPLICATE_DOCUMENTS)
    result_df = queries.near_duplicate_documents(spark, usual_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_links_pairs_at_jaccard_threshold_but_not_below(spark):
    rows = []
    for n in range(150):
        tokens = words(random_text(104, n))
        rows += [
            (2 * n, " ".join(tokens)),
            (2 * n + 1, " ".join(tokens[: 79 - n % 2]).upper()),
        ]
    result_rows = find_duplicate_clusters(documents(spark, rows)).collect()
    assert {row.doc_id for row in result_rows if not row.kept} == set(range(1, 300, 4))


def test_oversized_nodes_and_multi_block_groups_match_brute_force(
    spark, monkeypatch, shuffles_only
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    variants = [mutate_words(random_text(150, 1), n % 7, seed=n) for n in range(150)]
    sliding_windows = [
        " ".join(words(random_text(600, 2))[n : n + 100]) for n in range(0, 400, 10)
    ]
    boilerplate = [
        f"{random_text(20, 3)} {random_text(15, 100 + n // 2)}" for n in range(60)
    ]
    rows = list(
        enumerate(
            [*sliding_windows, *boilerplate, *variants, *[random_text(30, 4)] * 100]
        )
    )[::-1]
    result_df = find_duplicate_clusters(
        documents(spark, rows), ChosenPathForest(leaf_size=6, max_depth=3)
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows))
    simulate_executor_loss(spark)
    assert_same_rows(result_df, brute_force_near_duplicates(rows))


def test_rare_shingle_grouping_preserves_all_similar_pairs(spark):
    rng = random.Random(1)
    vocabulary = words(random_text(14, 1))
    token_sets = [
        set(rng.choices(vocabulary, range(1, 15), k=rng.randint(1, 12)))
        for _ in range(300)
    ]
    texts_df = documents(spark, enumerate(map(" ".join, token_sets))).withColumnRenamed(
        "doc_id", "ref"
    )
    groups_by_doc = [set() for _ in token_sets]
    for group, ref in rare_tokens.regroup_by_rare_shingles(
        texts_df, Fraction(3, 4), shingle_words=1
    ).collect():
        groups_by_doc[ref].add(group)
    pairs = combinations(enumerate(token_sets), 2)
    similar_pairs = [
        (i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert len(similar_pairs) > 300 and all(
        groups_by_doc[i] & groups_by_doc[j] for i, j in similar_pairs
    )


def test_templated_pages_are_compared_only_with_near_duplicates(spark, monkeypatch):
    def record_tile_sizes(threshold, shingle_words, tiles, texts):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("group", "tile").count().collect()
        )
        return link_within_tiles(threshold, shingle_words, tiles, texts)

    tile_sizes = []
    link_within_tiles = near_duplicates._link_within_tiles
    monkeypatch.setattr(near_duplicates, "_link_within_tiles", record_tile_sizes)
    pages = [f"{random_text(75, 0)} {random_text(25, n)}" for n in range(1, 1_201)]
    rows = list(
        enumerate(pages + [mutate_words(pages[n], 1 + n % 3, n) for n in range(100)])
    )
    assert_same_rows(
        find_duplicate_clusters(documents(spark, rows)),
        brute_force_near_duplicates(rows),
    )
    assert sum(tile_sizes) <= 2 * 100 and max(tile_sizes) == 2


def test_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (42, "ONE"),
        (21, random_text(60, seed=14)),
        (None, random_text(60, seed=12)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        find_duplicate_clusters(docs_df), brute_force_near_duplicates(rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in rows if row[0] not in (11, 21, 42)},
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathForest(recall=0.9).n_trees
        < ChosenPathForest().n_trees
        < ChosenPathForest(max_depth=9).n_trees
    )
    assert ChosenPathForest(threshold=1).n_trees == 1
    with pytest.raises(ValueError):
        ChosenPathForest(recall=1)
