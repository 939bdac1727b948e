import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablegate.llm import packing, packing_plan, queries, tokens
from tests.llm.support import EDGE_CASE_DOCS, with_conflicting_columns, documents
from tests.support import assert_same_rows, create_df, records

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
EDGE_CASE_TEXTS = ["a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ it 's ́x y​"]
EDGE_CASE_TEXTS += [" ", " a\r\nb ", "Ça' ÉTÉ!? x_ it'S ß.̸ a≮"]


def reference_pieces(rows, tokenizer_file: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def count_contiguous_sequences(rows, capacity: int) -> int:
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return len(lengths)


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    for shape in [(8, 30), (30, 8), (20, 20)] * 10:
        matrix = rng.normal(0.3, 1, shape)
        target = rng.normal(size=shape[0])
        x = packing_plan.non_negative_least_squares(matrix, target)
        neg_gradient = (target - matrix @ x) @ matrix
        assert (
            x.min() >= 0 and neg_gradient.max() < 1e-7 and abs(neg_gradient @ x) < 1e-7
        )


@settings(max_examples=150, deadline=None)
@given(st.sampled_from([1, 7, 100, 4096]), st.data())
def test_plan_assigns_each_piece_once_within_capacity(capacity, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**11))
    )
    assigned_counts = Counter()
    for pieces, repeats in packing_plan.plan_layouts(histogram, capacity):
        assert 0 < sum(pieces.elements()) <= capacity
        assigned_counts.update({length: n * repeats for length, n in pieces.items()})
    assert assigned_counts == histogram


def test_pattern_packing_is_optimal_where_longest_first_is_not():
    histogram = {2112: 6_000, 1152: 6_000, 1088: 6_000, 896: 12_000}
    assert (
        sum(layout.repeats for layout in packing_plan.plan_layouts(histogram, 4096))
        == 9_000
    )
    assert (
        sum(layout.repeats for layout in packing_plan.plan_layouts(histogram, 4096, 1))
        == 11_000
    )


def test_job_matches_tokenizer_ids_and_packs_near_optimally(spark, usual_dir):
    texts = [(row["doc_id"], row["text"]) for row in records(usual_dir, "documents")]
    expected = reference_pieces(texts, queries.tokenizer_file(), 4096)
    rows = queries.packed_sequences(spark, usual_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    assert (
        count_contiguous_sequences(rows, 4096)
        <= 1.005 * sum(r.length for r in rows) / 4096 + 1
    )


def test_job_computes_checksums_from_packed_ids(spark, tmp_path, monkeypatch):
    original_pack, packed_dfs = packing.pack, []

    def spy_pack(*args):
        packed_dfs.append(original_pack(*args))
        return packed_dfs[-1]

    monkeypatch.setattr(packing, "pack", spy_pack)
    documents(spark, EDGE_CASE_DOCS[:6]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.packed_sequences(spark, str(tmp_path))
    expected = [
        (p.sequence_id, p.offset, zlib.crc32(p["ids"])) for p in packed_dfs[0].collect()
    ]
    assert_same_rows(result_df.select("sequence_id", "offset", "ids_crc32"), expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_sequences(spark, name):
    rows = [*EDGE_CASE_DOCS, *enumerate(EDGE_CASE_TEXTS, 20)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    packed_df = packing.pack(
        tokens.tokenize(with_conflicting_columns(documents(spark, rows)), path, 500, 1),
        500,
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert count_contiguous_sequences(pieces, 500) == len(sequences)
    actual = [
        (*p[:4], sequences[p.sequence_id][4 * p.offset :][: 4 * p.length])
        for p in pieces
    ]
    assert_same_rows(actual, reference_pieces(rows, path, 500))


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, shuffles_only):
    rows = [(n // 2, 0, 1 + n % 97 if n % 3 else 30) for n in range(6_000)]
    pieces_df = create_df(spark, rows, PIECES_SCHEMA).selectExpr(
        "*", "7 AS rank", "7 AS slab", "7 AS offset"
    )
    first, second = (
        packing.pack(pieces_df.repartition(n), 100).collect() for n in (1, 5)
    )
    assert_same_rows(first, second)
    assert {(row.rank, row.slab) for row in first} == {(7, 7)}
    assert (
        count_contiguous_sequences(first, 100)
        <= 1.03 * sum(row[2] for row in rows) / 100
    )


def test_frequent_lengths_use_more_rank_buckets(spark, monkeypatch):
    assert 10**13 / packing.rank_bucket_count(10**13) < 2**26
    monkeypatch.setattr(packing, "FEWEST_SLABS", 1)
    rows = [(n, 0, 1 + n * 37 % 4096 if n % 3 else 4096) for n in range(1_500)]
    assert packing.rank_bucket_count(500 * 4096) > 20 * packing.rank_bucket_count(4096)
    packed_rows = packing.pack(create_df(spark, rows, PIECES_SCHEMA), 4096).collect()
    assert_same_rows([row[:3] for row in packed_rows], rows)
    assert (
        count_contiguous_sequences(packed_rows, 4096)
        <= 1.03 * sum(row[2] for row in rows) / 4096
    )


def test_pack_accepts_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = tokens.tokenize(documents(spark, []), queries.tokenizer_file(), 10, 1)
    assert packing.pack(empty_df, 10).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_df(
                spark, [(1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 10)], PIECES_SCHEMA
            ),
            10,
        )
