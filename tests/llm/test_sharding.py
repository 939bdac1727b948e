import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from tablegate.llm import queries
from tablegate.llm.sharding import assign_shards, write_shards
from tablegate.sources.workspace import OUTPUT_DIR_KEY
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_same_rows, get_physical_plan, records


def get_contiguous_shard_sizes(rows, n_shards: int) -> list[int]:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    return sorted(map(len, slots_by_shard))


def get_shard_assignments(
    spark, n_rows: int, n_shards: int, slack: float
) -> dict[int, int]:
    sharded_df = assign_shards(
        spark.range(n_rows).toDF("doc_id"), n_shards, slack=slack
    )
    return dict(sharded_df.select("doc_id", "shard").collect())


def test_job_balances_shards_and_colocates_duplicate_texts(spark, usual_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in records(usual_dir, "documents")
    }
    rows = queries.document_shards(spark, usual_dir).collect()
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    shard_sizes = get_contiguous_shard_sizes(rows, 8)
    assert shard_sizes[-1] - shard_sizes[0] <= 1
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert sum(len(shards) - 1 for shards in shards_by_text.values()) < 8


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_job_writes_texts_to_reported_shards_and_slots(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path / "outputs"))
    try:
        result_df = queries.document_shards(spark, str(tmp_path))
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)
    (output_dir,) = tmp_path.glob("outputs/document_shards/*")
    schema = "doc_id bigint, text string, slot bigint, shard int"
    written_rows = spark.read.schema(schema).parquet(str(output_dir)).collect()
    assert_same_rows([row[:2] for row in written_rows], rows)
    expected = [
        (r.doc_id, zlib.crc32((r.text or "").encode()), r.shard, r.slot)
        for r in written_rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "text_crc32", "shard", "slot"), expected
    )


@pytest.mark.parametrize("slack, most", [(0, 1_286), (0.1, 1_415)])
def test_hot_key_overflows_deterministically_within_shard_capacity(
    spark, slack, most, shuffles_only
):
    df = spark.range(9_001).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id) AS source"
    )
    repartitioned_dfs = df.repartition(1), df.repartition(5)
    first, second = (
        assign_shards(input_df, 7, "source", slack).collect()
        for input_df in repartitioned_dfs
    )
    assert_same_rows(first, second)
    assert get_contiguous_shard_sizes(first, 7)[-1] == most


def test_assignments_match_reference_hash_ring_traversal(spark):
    df = spark.range(3_001).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id % 700) AS source"
    )
    sharded_df = assign_shards(df, 5, "source", virtual_nodes=4)
    actual = sharded_df.selectExpr(
        "shiftrightunsigned(xxhash64(source), 48)", "shard"
    ).collect()
    assert get_physical_plan(sharded_df).count(" Exchange") == 1

    ring = sorted(
        (xxh64_intdigest(f"{n // 4}/{n % 4}".encode()), n // 4) for n in range(20)
    )
    buckets = sorted(
        (bucket for bucket, _ in actual),
        key=lambda bucket: xxh64_intdigest(str(bucket).encode()),
    )
    queue = [(bucket, bisect_left(ring, (bucket << 48,))) for bucket in buckets]
    remaining_capacity = [601, 600, 600, 600, 600]
    expected = Counter()
    # Assign one row at a time. If its shard is full, requeue it for the next node on the ring.
    for bucket, node in queue:
        if remaining_capacity[shard := ring[node % len(ring)][1]]:
            remaining_capacity[shard] -= 1
            expected[bucket, shard] += 1
        else:
            queue.append((bucket, node + 1))
    assert Counter(map(tuple, actual)) == expected


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    before = get_shard_assignments(spark, 20_000, 8, slack=0)
    with_new_shard = get_shard_assignments(spark, 20_000, 9, slack=0)
    with_new_rows = get_shard_assignments(spark, 21_000, 8, slack=0)
    assert (
        sum(with_new_shard[n] != shard for n, shard in before.items())
        < 20_000 * 1.3 / 9
    )
    assert sum(with_new_rows[n] != shard for n, shard in before.items()) < 20_000 * 0.02


def test_rows_move_only_to_new_shard_without_overflow(spark):
    before, after = (
        get_shard_assignments(spark, 5_000, n_shards, slack=1) for n_shards in (8, 9)
    )
    assert {after[n] for n, shard in before.items() if after[n] != shard} == {8}


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), 3, key="text"
    )
    assert_columns_preserved(sharded_df, "shard", "slot")
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(written_df.inputFiles()) == 6 and get_contiguous_shard_sizes(
        written_df.collect(), 3
    ) == [5, 6, 6]
    assert_same_rows(written_df.select("doc_id", "text"), EDGE_CASE_DOCS)


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_fewer_rows_than_shards(spark, n_rows):
    rows = assign_shards(documents(spark, EDGE_CASE_DOCS[:n_rows]), 5).collect()
    assert get_contiguous_shard_sizes(rows, 5) == [0] * (5 - n_rows) + [1] * n_rows
