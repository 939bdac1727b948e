"""Ranked lexical search: exact top-k BM25 retrieval for each item, with integer scores.

Documents are vectors of term impacts and items are vectors of term weights, so a score is an inner
product. Each task sorts its documents by vector norm so that ``norm_buckets`` can prune those that
cannot reach the top k. Neither texts nor vectors are shuffled.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    sqrt,
    transform,
    translate,
    xxhash64,
)

from tablegate.functions.columns import once
from tablegate.llm import workers
from tablegate.llm.frames import as_bytes, iter_chunk_slices, split_by_size, map_batches
from tablegate.llm.norm_buckets import TopKSearcher, Query
from tablegate.llm.words import Words
from tablegate.operators.ranking import first_rows
from tablegate.sources.workspace import materialize, stage

# Items are processed in blocks, each sized to fit within this per-task memory budget.
BLOCK_BYTES = 2**27
_TERM_BYTES, _HIT_BYTES = 120, 40

BUCKET_VECTORS = 2_048
# A 1-in-N sample of the documents is searched first to give all tasks initial score thresholds.
_SAMPLING_INTERVAL = 16

# Every non-alphanumeric ASCII character is a term delimiter, and only A-Z are lowercased.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TOKENIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_TERM_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_terms": pa.int64(),
        "coordinates": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25: k1 in tenths, b in hundredths, and scores in billionths, rounded down."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("need k1 of at least 0, and b from 0 to 100 percent")

    def weight(self, n_holders: int, n_docs: int) -> int:
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holders + 1)))

    def length_percent(self, n_terms: Column, n_docs: int, total_terms: int) -> Column:
        scaled_length = n_terms.cast("decimal(12, 0)") * (self.b_percent * n_docs)
        return 100 - self.b_percent + _int_div(scaled_length, lit(max(total_terms, 1)))

    def impact(self, count: Column, length_percent: Column) -> Column:
        count = count.cast("bigint")
        return _int_div(
            10**9 * count, 1000 * count + self.k1_tenths * length_percent
        ).cast("int")


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for the top ``k`` documents per item (item_id, text).

    Only positive scores are returned, and ties are broken by ascending doc_id, nulls last. Texts
    are never truncated, and corpus statistics cover every document with at least one term. Each
    item's terms are deduplicated. The documents are scanned once per block of items.

    Null or empty texts have no terms and never match. Either input may be empty. Every row of
    ``docs`` counts as a separate document, including duplicates. Rows of ``items`` that share an
    id, including null, are merged into one item. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("need k of at least 1")
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term = explode(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0)).alias("term")
    terms_by_item = items.select("item_id", term).groupBy("item_id")
    items = materialize(
        terms_by_item.agg(collect_set(col("term").cast("binary")).alias("terms"))
    )
    item_bytes = expr(
        f"aggregate(terms, {k * _HIT_BYTES}L, (n, t) -> n + length(t) + {_TERM_BYTES})"
    )
    blocks = split_by_size(items, xxhash64("item_id"), item_bytes, BLOCK_BYTES)
    return reduce(
        DataFrame.union, (_search_block(docs, block, k, scoring) for block in blocks)
    )


def _search_block(
    docs: DataFrame, block: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    spark, items = docs.sparkSession, block.toArrow()
    item_terms = items["terms"].to_pylist()
    vocab = {
        term: term_id
        for term_id, term in enumerate(dict.fromkeys(chain.from_iterable(item_terms)))
    }
    vocab_broadcast = spark.sparkContext.broadcast(vocab)
    texts_df = docs.select(col("doc_id").cast("bigint"), "text")
    term_counts_df = stage(
        map_batches(
            texts_df,
            lambda batch: _count_terms(batch, vocab_broadcast.value),
            _TERM_COUNTS_SCHEMA,
        )
    )
    vocab_broadcast.destroy()

    n_docs, total_terms = term_counts_df.selectExpr(
        "count_if(n_terms > 0)", "sum(n_terms)"
    ).first()
    weights = np.zeros(len(vocab), np.int64)
    doc_freq_df = term_counts_df.select(explode("coordinates")).groupBy("col").count()
    for term_id, doc_freq in doc_freq_df.collect():
        weights[term_id] = scoring.weight(doc_freq, n_docs)
    item_term_ids = (np.array([vocab[term] for term in terms]) for terms in item_terms)
    queries = [
        Query(ids[weights[ids] > 0], weights[ids][weights[ids] > 0])
        for ids in item_term_ids
    ]

    length_norm = scoring.length_percent(col("n_terms"), n_docs, total_terms or 0)
    term_counts_df = term_counts_df.filter("size(counts) > 0").withColumn(
        "length", once(length_norm)
    )
    is_sampled = pmod(xxhash64("doc_id"), lit(_SAMPLING_INTERVAL)) == 0
    sample_hits_df = _rank_hits(
        _top_k_per_partition(
            term_counts_df.filter(is_sampled), scoring, queries, len(vocab), k
        ),
        k,
    )
    for query_idx, score in (
        sample_hits_df.filter(col("rank") == k).select("query", "score").collect()
    ):
        queries[query_idx] = queries[query_idx]._replace(floor=score)
    remaining_hits_df = _top_k_per_partition(
        term_counts_df.filter(~is_sampled), scoring, queries, len(vocab), k
    )

    item_id_lookup = pa.table(
        {"query": np.arange(len(items)), "item_id": items["item_id"].combine_chunks()}
    )
    ranked_df = _rank_hits(sample_hits_df.drop("rank").union(remaining_hits_df), k)
    result_df = ranked_df.join(
        broadcast(spark.createDataFrame(item_id_lookup)), "query"
    )
    return result_df.select("item_id", "rank", "doc_id", "score")


def _count_terms(
    docs: pa.RecordBatch, vocab: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's total term count and its term frequencies for the terms in ``vocab``."""
    for chunk in (docs[row_slice] for row_slice in iter_chunk_slices(docs["text"])):
        words = Words(
            [text.translate(_TOKENIZE_TABLE) for text in as_bytes(chunk["text"])]
        )
        term_offsets = np.append(0, np.cumsum(words.stops - words.starts))
        buffers = [
            None,
            pa.py_buffer(term_offsets),
            pa.py_buffer(words.data[words.data != 32]),
        ]
        terms = pa.Array.from_buffers(
            pa.large_binary(), len(term_offsets) - 1, buffers
        ).dictionary_encode()
        vocab_ids = np.array(
            [vocab.get(term, -1) for term in terms.dictionary.to_pylist()], np.int64
        )
        term_ids = vocab_ids[terms.indices.to_numpy()]
        doc_idx = np.repeat(np.arange(len(chunk)), words.counts)
        doc_term_keys, counts = np.unique(
            (doc_idx << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        doc_offsets = np.searchsorted(
            doc_term_keys, np.arange(len(chunk) + 1) << 32
        ).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(doc_offsets, values.astype(np.int32))
            for values in (doc_term_keys, counts)
        )
        yield pa.record_batch(
            [chunk["doc_id"], words.counts, *list_arrays], schema=_TERM_COUNTS_SCHEMA
        )


def _top_k_per_partition(
    term_counts_df: DataFrame,
    scoring: Bm25,
    queries: Sequence[Query],
    vocab_size: int,
    k: int,
) -> DataFrame:
    """Return (query, doc_id, score) for each query's top ``k`` documents in each partition."""
    queries_broadcast = term_counts_df.sparkSession.sparkContext.broadcast(queries)
    bucket_size = BUCKET_VECTORS

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = TopKSearcher(queries_broadcast.value, vocab_size, k)
        for batch in batches:
            for offset in range(0, len(batch), bucket_size):
                searcher.offer(batch.slice(offset, bucket_size))
            workers.end_batch()
        yield searcher.result()

    impacts = transform("counts", lambda count: scoring.impact(count, col("length")))
    norm = sqrt(
        expr("aggregate(values, 0D, (sum, value) -> sum + double(value) * value)")
    )
    vectors_df = term_counts_df.select(
        "doc_id", "coordinates", once(impacts).alias("values")
    )
    sorted_df = vectors_df.withColumn("norm", norm).sortWithinPartitions(desc("norm"))
    hits_df = materialize(
        sorted_df.mapInArrow(search_partition, "query long, doc_id long, score long")
    )
    queries_broadcast.destroy()
    return hits_df


def _rank_hits(hits_df: DataFrame, k: int) -> DataFrame:
    sort_order = [desc("score"), asc_nulls_last("doc_id")]
    return first_rows(hits_df, sort_order, k, by=["query"]).withColumnRenamed(
        "place", "rank"
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
