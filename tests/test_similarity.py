"""The similarity joins miss no pair. The misspelt names are made up for the tests."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.kernels import mates, strings
from tablegate.operators import buckets, similarity, skew, text_index
from tablegate.operators.similarity import Levenshtein, SequenceRatio
from tests import plain
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    records,
    count_shuffled_rows,
)

LETTERS = "aaeeiosrnltbcdmã \U0001f691"


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def edit_similarity(a: str, b: str) -> Fraction:
    return 1 - Fraction(plain.levenshtein(a, b), max(len(a), len(b), 1))


@pytest.fixture
def names():
    rng = random.Random(5)
    stems = [
        "".join(rng.choices(LETTERS, k=n))
        for n in (1, 5, 9, 10, 11, 19, 20, 30, 45, 170)
    ]
    variants = {
        add_typos(rng, s, rng.randrange(len(s) // 5 + 2))
        for s in stems
        for _ in range(12)
    }
    return ["", *sorted(variants - {""})]


@pytest.fixture(params=[None, 2, 4])
def sharpness(request, monkeypatch, spark):
    """Run without signatures and with each signature type, on small buckets, tiles and batches."""
    if request.param:
        monkeypatch.setattr(similarity, "SHARPNESS", ((0, request.param),))
        monkeypatch.setattr(buckets, "CROWDED_ROWS", 3)
        monkeypatch.setattr(buckets, "TOLERATED_PAIRS", 0)
    monkeypatch.setattr(skew, "TILE_ROWS", 4 if request.param else 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_finds_all_pairs_by_sequence_ratio(spark, sharpness, names):
    scored = [
        (i, j, plain.sequence_ratio(a, b))
        for (i, a), (j, b) in combinations(enumerate(names), 2)
    ]
    pairs_df = similarity.find_similar_pairs(
        create_df(spark, enumerate(names), "id long, text string"), SequenceRatio(0.9)
    )
    assert_same_rows(
        pairs_df.drop("text_a", "text_b"), [pair for pair in scored if pair[2] >= 0.9]
    )


@pytest.fixture
def splits(monkeypatch):
    """Capture the signature rows per depth and the final bucket sizes of ``find_similar_pairs``."""
    captured = SimpleNamespace(signed=[], buckets=None)

    def refine_spy(members_df, signature_fn):
        def signature_spy(df, depth):
            captured.signed.append(signature_fn(df, depth))
            return captured.signed[-1]

        captured.signed.clear()
        result = buckets.refined(members_df, signature_spy)
        captured.buckets = result.members.groupBy("bucket").count()
        return result

    monkeypatch.setattr(similarity, "refined", refine_spy)
    return captured


def count_pairs(bucket_sizes_df) -> int:
    return bucket_sizes_df.selectExpr("sum(count * (count - 1) DIV 2)").first()[0]


def test_repeated_bucket_splitting_preserves_all_pairs(spark, monkeypatch, splits):
    # These names differ in so few characters that many of their signatures collide.
    rng = random.Random(3)
    stems = [
        "Hospital Distrital " + "".join(rng.choices("bcefgmnu", k=12))
        for _ in range(250)
    ]
    texts = sorted({add_typos(rng, stem, edits) for stem in stems for edits in (0, 3)})
    monkeypatch.setattr(buckets, "CROWDED_ROWS", 3)
    monkeypatch.setattr(buckets, "TOLERATED_PAIRS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(similarity, "SHARPNESS", ((200, 4), (0, 2)))
    pairs_df = similarity.find_similar_pairs(
        create_df(spark, enumerate(texts), "id long, text string"), SequenceRatio(0.9)
    )
    assert_same_rows(pairs_df.drop("text_a", "text_b"), brute_force_pairs(texts))
    assert len(splits.signed) > 1


@pytest.mark.parametrize("substitutes", [False, True])
def test_in_task_filtering_preserves_all_pairs(spark, monkeypatch, names, substitutes):
    monkeypatch.setattr(similarity, "JOINED_TEXTS", 5)
    monkeypatch.setattr(similarity, "SIFTED_TEXTS", 6)
    rng = random.Random(6)
    over_64_chars = "".join(rng.choices(LETTERS, k=72))
    texts = [
        *names,
        *sorted({add_typos(rng, over_64_chars, edits) for edits in range(16)}),
    ]
    rows = [(i, i % 5 == 0, text) for i, text in enumerate(texts)]
    score_fn = edit_similarity if substitutes else plain.sequence_ratio
    scored = [
        (i, j, float(score_fn(a, b)))
        for (i, block_a, a), (j, block_b, b) in combinations(rows, 2)
        if block_a == block_b
    ]
    pairs_df = similarity.find_similar_pairs(
        create_df(spark, rows, "id long, block boolean, text string"),
        (Levenshtein if substitutes else SequenceRatio)(0.9),
        ["block"],
    )
    assert_same_rows(
        pairs_df.drop("text_a", "text_b"), [pair for pair in scored if pair[2] >= 0.9]
    )


@pytest.mark.parametrize("compared_rows", [10, 1_000])
def test_task_finds_bucket_pairs_with_or_without_signatures(monkeypatch, compared_rows):
    monkeypatch.setattr(mates, "COMPARED_ROWS", compared_rows)
    rng = random.Random(7)
    budget = SequenceRatio(0.9).budget
    stems = [
        "Hospital Distrital " + "".join(rng.choices(LETTERS, k=16)) for _ in range(100)
    ]
    texts = sorted(
        {add_typos(rng, stem, edits) for stem in stems for edits in (0, 2, 4)}
    )
    low, high, _ = strings.level_signatures(pa.array(texts), budget).flatten()
    columns = {"text": texts, "sketch": low.to_numpy() ^ high.to_numpy()}
    table = pa.table(columns | {"level": [3] * len(texts), "bucket": [1] * len(texts)})
    pair_batches = mates.within_budget(table, strings.SignatureGenerator(budget, texts))
    actual = {tuple(sorted(pair)) for a, b in pair_batches for pair in zip(a, b)}
    expected = {pair[:2] for pair in brute_force_pairs(texts)}
    assert expected and expected <= actual and len(actual) < 1.1 * len(expected)


def test_shuffled_rows_per_name_are_bounded_on_large_input(spark, many_names):
    triples = zip(many_names, many_names[1:], many_names[2:])
    texts = sorted(
        {a[:-6] + other[-6:] for a, *others in triples for other in (a, *others)}
    )
    texts_df = spark.createDataFrame(pa.table({"id": range(len(texts)), "text": texts}))
    pairs_df = similarity.find_similar_pairs(
        texts_df.localCheckpoint(), SequenceRatio(0.9)
    )
    assert count_shuffled_rows(pairs_df) < 30 * len(texts)


def test_long_names_are_bucketed_by_signature(spark, splits, usual_dir):
    rng = random.Random(4)
    rows = records(usual_dir, "facilities")
    words = sorted({word for row in rows for word in (row["unit_name"] or "").split()})
    stems = [" ".join(rng.choices(words, k=rng.choice([11, 20]))) for _ in range(700)]
    texts = stems + [
        add_typos(rng, stem, len(stem) // rng.randrange(7, 12)) for stem in stems[:40]
    ]
    pairs_df = similarity.find_similar_pairs(
        create_df(spark, enumerate(texts), "id long, text string"), SequenceRatio(0.9)
    )
    expected = brute_force_pairs(texts)
    assert len(expected) > 20
    assert_same_rows(pairs_df.drop("text_a", "text_b"), expected)
    assert splits.buckets.selectExpr("max(count)").first()[0] < len(texts) / 10


def brute_force_pairs(texts: list[str]) -> list[tuple]:
    """Return all pairs with a sequence ratio of at least 0.9, prefiltered by character overlap."""
    char_counts = list(map(Counter, texts))
    scored = (
        (i, j, plain.sequence_ratio(a, b))
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if 20 * (char_counts[i] & char_counts[j]).total() >= 9 * (len(a) + len(b))
    )
    return [pair for pair in scored if pair[2] >= 0.9]


def test_cost_per_name_less_than_doubles_when_input_quadruples(
    spark, splits, many_names
):
    costs = []
    for n in (2_500, 10_000, 40_000):
        texts_df = create_df(spark, enumerate(many_names[:n]), "id long, text string")
        similarity.find_similar_pairs(texts_df, SequenceRatio(0.9))
        signature_counts = (
            df.selectExpr("sum(size(signatures))").first()[0] for df in splits.signed
        )
        costs.append((sum(signature_counts) + 2 * count_pairs(splits.buckets)) / n)
    assert costs[1] < 2 * costs[0] and costs[2] < 2 * costs[1], costs


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(2, 5)])
def test_best_matches_by_levenshtein(spark, names, threshold):
    assert_finds_best_matches(spark, names, threshold)


def test_best_matches_are_unchanged_without_narrow_searches(spark, monkeypatch, names):
    monkeypatch.setattr(similarity, "NARROW_SEARCHES", ())
    assert_finds_best_matches(spark, names, Fraction(4, 5))


def test_best_matches_by_sequence_ratio_without_blocking(spark, names):
    entries = list(enumerate(names))[::2]
    expected = []
    for name in names[1::2]:
        scores = [(i, plain.sequence_ratio(name, text)) for i, text in entries]
        best = max(scores, key=lambda pair: pair[1])
        expected.append((name, *(best if best[1] >= 0.8 else (None, None))))
    matches_df = similarity.find_best_matches(
        create_df(spark, zip(names[1::2]), "text string"),
        create_df(spark, entries, "id int, text string"),
        SequenceRatio(0.8),
    )
    assert_same_rows(matches_df, expected)


def test_best_matches_are_unchanged_when_block_spans_index_pages(
    spark, monkeypatch, names
):
    monkeypatch.setattr(text_index, "PAGE_ROWS", 12)
    monkeypatch.setattr(text_index, "MIN_SEARCHES", 5)
    assert_finds_best_matches(spark, names, Fraction(4, 5))


def test_large_input_indexes_only_large_blocks_with_many_probes(spark, monkeypatch):
    indexed_counts = []
    build_index = text_index.TextIndex.of

    def build_index_spy(entries_df):
        indexed_counts.append(entries_df.count())
        return build_index(entries_df)

    monkeypatch.setattr(text_index.TextIndex, "of", build_index_spy)
    block_expr = "if(id < 1000, 0, id DIV 50) AS block"
    entries_df = spark.range(60_000).selectExpr(
        "id", block_expr, "md5(string(id)) AS text"
    )
    targets_df = entries_df.filter("id % 20 = 0 AND id < 5000")
    probes_df = targets_df.selectExpr(
        "id AS true_id", "block", "substr(text, 2) AS text"
    )
    matches_df = similarity.find_best_matches(
        probes_df, entries_df, Levenshtein(0.8), ["block"]
    )
    assert_same_rows(
        matches_df.drop("block", "text"), [(i, i, 31 / 32) for i in range(0, 5_000, 20)]
    )
    assert indexed_counts == [1_000]


def test_best_matches_are_unchanged_for_unindexed_small_blocks(
    spark, monkeypatch, names
):
    monkeypatch.setattr(similarity, "INDEXED_TEXTS", 0)
    monkeypatch.setattr(similarity, "FEW_TEXTS", len(names))
    assert_finds_best_matches(spark, names, Fraction(4, 5))


def test_candidate_generation_uses_equi_join_with_sketch_filter(spark, names):
    texts_df = create_df(spark, enumerate(names), "id long, text string")
    plan = get_physical_plan(similarity.find_similar_pairs(texts_df, Levenshtein(0.9)))
    assert re.search("SortMergeJoin.*bit_count", plan)
    assert not re.search("Arrow|Python|NestedLoop|Cartesian", plan)


def assert_finds_best_matches(spark, names, threshold: Fraction):
    entries = [(i, i % 2, name) for i, name in enumerate(names) if i % 3]
    probes = [(block, name) for name in [*names, None] for block in (0, 5, None)]
    expected = []
    for block, name in probes:
        scores = [
            (i, edit_similarity(name, text))
            for i, entry_block, text in entries
            if entry_block == block and name is not None
        ]
        matches = [(i, float(score)) for i, score in scores if score >= threshold]
        expected.append(
            (block, name, *max(matches, key=lambda pair: pair[1], default=(None, None)))
        )
    matches_df = similarity.find_best_matches(
        create_df(spark, probes, "block long, text string"),
        create_df(spark, entries, "id long, block long, text string"),
        Levenshtein(float(threshold)),
        ["block"],
    )
    assert_same_rows(matches_df, expected)


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(
    text=st.text(LETTERS, min_size=8, max_size=80)
    | st.text(LETTERS, min_size=90, max_size=400),
    edits=st.integers(0, 8) | st.integers(9, 40),
    slack=st.sampled_from([Fraction(0), Fraction(1, 10), Fraction(3, 10)]),
    substitutes=st.booleans(),
    sharp=st.integers(1, 6),
    seed=st.integers(),
)
def test_similar_texts_always_share_a_signature(
    text, edits, slack, substitutes, sharp, seed
):
    variant = add_typos(random.Random(seed), text, edits)
    score_fn = edit_similarity if substitutes else plain.sequence_ratio
    if float(score_fn(text, variant)) < float(1 - slack):
        return
    budget = strings.EditBudget(slack, substitutes)
    text_pair = pa.array([text, variant])
    a, b = strings.level_signatures(text_pair, budget).to_pylist()
    generator = strings.SignatureGenerator(budget, [text[:30]])
    selectivity = np.full(2, sharp)
    signatures_by_level = (
        generator.signatures(
            text_pair, np.full(2, level), selectivity, seed % 4
        ).to_pylist()
        for level in set(a["signatures"]) & set(b["signatures"])
    )
    assert any(set(left) & set(right) for left, right in signatures_by_level)
    hamming_distance = sum(
        ((a[key] ^ b[key]) % 2**64).bit_count() for key in ("sketch_low", "sketch_high")
    )
    min_len, max_len = sorted(map(len, (text, variant)))
    max_distance = (
        2 * int(slack * max_len) - (max_len - min_len)
        if substitutes
        else slack * (min_len + max_len)
    )
    assert hamming_distance <= max_distance


def test_unrelated_texts_do_not_change_approximate_pairs(spark, names):
    texts_df = create_df(spark, enumerate(names), "id long, text string")
    unrelated_df = spark.range(1_000, 41_000).selectExpr("id", "upper(md5(string(id)))")
    baseline_pairs, pairs_with_noise = (
        similarity.find_similar_trigram_pairs(df, threshold=0.6, recall=0.3).collect()
        for df in (texts_df, texts_df.union(unrelated_df))
    )
    assert baseline_pairs
    assert_same_rows(pairs_with_noise, baseline_pairs)


def test_common_words_do_not_inflate_band_shuffle(spark):
    text_expr = "'hospital distrital de santa maria, avenida central ' || left(md5(string(id)), 20)"
    texts_df = spark.range(30_000).selectExpr("id", f"{text_expr} AS text")
    pairs_df = similarity.find_similar_trigram_pairs(texts_df, threshold=0.95)
    # The limit allows for four bands, the two joins that fetch the texts, and a few candidates.
    assert count_shuffled_rows(pairs_df) < 7 * 30_000


def test_bucket_tiling_does_not_change_approximate_pairs(spark, monkeypatch, names):
    texts_df = create_df(spark, enumerate(names), "id long, text string")
    untiled_pairs = similarity.find_similar_trigram_pairs(
        texts_df, threshold=0.6
    ).collect()
    monkeypatch.setattr(similarity, "SIFTED_SKETCHES", 2)
    assert untiled_pairs
    assert_same_rows(
        similarity.find_similar_trigram_pairs(texts_df, threshold=0.6), untiled_pairs
    )


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError):
        SequenceRatio(threshold)
