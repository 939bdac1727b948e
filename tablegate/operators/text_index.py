"""An exact edit-distance index over texts, stored as tries split into pages searched in parallel.

Each block of entries has two tries: a forward trie of its texts and a reverse trie of the reversed
texts. All trie keys are range-partitioned into pages, so a page holds either many small blocks or a
narrow key range of a very large one. A directory stores the few prefixes (stems) that each page's
texts start with. A search traverses the directory trie first and is then routed only to the pages
that it can reach.

Edits near the root are expensive because they expand every branch. Each query text is therefore
split in two, so that one part contains at most half of the edits. Each trie is searched starting
from its own part, with that reduced edit limit (Mihov and Schulz, "Fast approximate search in large
dictionaries", 2004).
"""

import math
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    pmod,
    reverse,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablegate.functions.columns import typed_literal
from tablegate.kernels.strings import EditBudget
from tablegate.kernels.tries import TrieForest
from tablegate.operators.ordering import with_range_bucket
from tablegate.session import shuffle_width
from tablegate.sources.workspace import materialize, distribute_package

# Target number of texts per page. Also caps the searches run against a page in one slice.
PAGE_ROWS = 100_000

# Minimum number of searches per slice that justifies replicating a page.
MIN_SEARCHES = 1_000

_ROUTING_BATCH_SIZE = 1_000
_SAMPLE_TEXTS = 2_000
_SAMPLE_LENGTH = 256
_SEARCH_COLUMNS = ["tree", "key", "edits", "lead", "lead_edits"]


def sample_texts(texts: DataFrame) -> list[str]:
    """Collect a bounded sample of texts, truncating long ones to their prefix and suffix.

    The sample only affects join performance, never the result.
    """
    prefix_and_suffix = expr(
        f"left(text, {_SAMPLE_LENGTH // 2}) || right(text, {_SAMPLE_LENGTH // 2})"
    )
    truncated = when(length("text") > _SAMPLE_LENGTH, prefix_and_suffix).otherwise(
        col("text")
    )
    sample_df = texts.sample(min(1.0, _SAMPLE_TEXTS / max(texts.count(), 1)), seed=1)
    return [text for (text,) in sample_df.select(truncated).collect()]


@dataclass(frozen=True)
class TextIndex:
    """Index ``pages`` (page, tree, key, id), plus a ``directory`` if there are multiple pages."""

    pages: DataFrame
    n_pages: int
    directory: DataFrame | None
    sample: Sequence[str]

    @classmethod
    def of(cls, entries: DataFrame) -> "TextIndex":
        """Index materialized rows with an ``id`` and non-null ``block`` and ``text`` strings."""
        distribute_package(entries.sparkSession)
        n_pages = max(math.ceil(2 * entries.count() / PAGE_ROWS), 1)
        keys_df = entries.select("id", inline(array(_forward(), _reverse_key_struct())))
        if n_pages == 1:
            return cls(
                keys_df.withColumn("page", lit(0)), 1, None, sample_texts(entries)
            )

        def get_page_stems(group_key: tuple, page_table: pa.Table) -> pa.Table:
            stems = TrieForest(page_table).stems()
            return stems.append_column("page", pa.repeat(group_key[0], len(stems)))

        pages_df = with_range_bucket(keys_df, ["tree", "key"], n_pages, "page")
        directory_df = pages_df.groupBy("page").applyInArrow(
            get_page_stems, "tree string, key string, page int"
        )
        return cls(pages_df, n_pages, materialize(directory_df), sample_texts(entries))

    def candidates(self, probes_df: DataFrame, budget: EditBudget) -> DataFrame:
        """Return candidate pairs (block, text_a, id_b, text_b) for probes (block, text, edits).

        The result includes every entry in the probe's block that is within both the probe's
        ``edits`` (at least 1) and the budget. It may list an entry twice and may contain a few
        false positives.
        """
        routed_df = materialize(self.routed(self.searches(probes_df), budget))

        def search_page(queries: pa.Table, forest: TrieForest) -> Iterator[pa.Table]:
            for query_idx, entry_idx in forest.candidates(queries, budget):
                matches = forest.rows.select(["tree", "key", "id"]).take(entry_idx)
                yield matches.append_column("wanted", queries["key"].take(query_idx))

        schema = self.pages.selectExpr("tree", "key", "id", "key AS wanted").schema
        pairs_df = self._meet(routed_df, self.pages, "page", search_page, schema)
        return pairs_df.select(
            substr("tree", lit(2)).alias("block"),
            _key_to_text("wanted").alias("text_a"),
            col("id").alias("id_b"),
            _key_to_text("key").alias("text_b"),
        )

    def searches(self, probes_df: DataFrame) -> DataFrame:
        """Expand each probe into a search of one or both tries, with a prefix edit limit."""
        split_udf = arrow_udf(
            _Splitter(self.sample).split, "struct<cut: int, head_edits: int>"
        )
        edits = col("edits")
        split_pos = col("split.cut")
        head_edits = col("split.head_edits")
        directions = array(
            _forward(lead=split_pos, lead_edits=head_edits),
            _reverse_key_struct(
                lead=length("text") - split_pos, lead_edits=edits - 1 - head_edits
            ),
        )
        split_df = probes_df.withColumn(
            "split", split_udf.asNondeterministic()("text", "edits")
        )
        return (
            split_df.select("edits", inline(directions))
            .filter("lead_edits >= 0")
            .select(_SEARCH_COLUMNS)
        )

    def routed(self, searches_df: DataFrame, budget: EditBudget) -> DataFrame:
        """Return one row per search and ``page`` that has a stem the search can reach."""
        n_pages = self.n_pages
        single_page_df = searches_df.withColumn("page", lit(0))
        if self.directory is None:
            return single_page_df

        def route_queries(queries: pa.Table, forest: TrieForest) -> Iterator[pa.Table]:
            stem_pages = forest.rows["page"].to_numpy()
            for offset in range(0, len(queries), _ROUTING_BATCH_SIZE):
                batch = queries.select(_SEARCH_COLUMNS).slice(
                    offset, _ROUTING_BATCH_SIZE
                )
                route_chunks = (
                    query_idx * n_pages + stem_pages[stem_idx]
                    for query_idx, stem_idx in forest.reached(batch, budget)
                )
                routes = np.unique(
                    np.concatenate([np.arange(0), *map(np.unique, route_chunks)])
                )
                page_ids = pa.array(routes % n_pages, pa.int32())
                yield batch.take(routes // n_pages).append_column("page", page_ids)

        hash_bucket = pmod(xxhash64("tree"), lit(n_pages)).cast("int")
        bucketed_dfs = (
            df.withColumn("part", hash_bucket)
            for df in (materialize(searches_df), self.directory)
        )
        return self._meet(*bucketed_dfs, "part", route_queries, single_page_df.schema)

    def _meet(
        self,
        searches_df: DataFrame,
        texts: DataFrame,
        group_col: str,
        search_fn: Callable[[pa.Table, TrieForest], Iterator[pa.Table]],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup searches and texts by ``group_col`` and apply ``search_fn`` to each group.

        Groups with many searches are salted into slices, with the texts replicated to each slice.
        """

        def process_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches).combine_chunks()
            edits = table["edits"]
            queries = table.filter(edits.is_valid())
            entries = table.filter(edits.is_null())
            for result in filter(
                len, search_fn(queries, TrieForest(entries)) if len(entries) else ()
            ):
                yield from result.to_batches()

        group_sizes = dict(searches_df.groupBy(group_col).count().collect())
        max_partitions = 4 * shuffle_width(searches_df.sparkSession)
        slice_size = min(
            max(sum(group_sizes.values()) / max_partitions, MIN_SEARCHES), PAGE_ROWS
        )
        slice_counts = [
            math.ceil(group_sizes.get(group_id, 0) / slice_size)
            for group_id in range(self.n_pages)
        ]
        n_slices = get(typed_literal(slice_counts, "array<int>"), group_col)
        slice_ids = explode(sequence(lit(0), n_slices - 1))
        salted_df = searches_df.withColumn(
            "slice", pmod(F.hash("key"), n_slices)
        ).unionByName(
            texts.filter(n_slices > 0).withColumn("slice", slice_ids),
            allowMissingColumns=True,
        )
        # Search rows are small but expensive to process, so AQE must not coalesce these partitions.
        partitioned_df = salted_df.repartition(
            min(2 * sum(slice_counts) + 1, max_partitions), group_col, "slice"
        )
        return partitioned_df.groupBy(group_col, "slice").applyInArrow(
            process_group, schema.toNullable()
        )


class _Splitter:
    """Chooses where to split a text so that its prefix and suffix are equally selective."""

    def __init__(self, sample: Sequence[str]):
        self._heads = sorted(sample)
        self._tails = sorted(text[::-1] for text in sample)

    def split(self, texts: pa.Array, edits: pa.Array) -> pa.Array:
        result_type = pa.struct({"cut": pa.int32(), "head_edits": pa.int32()})
        return pa.array(
            map(self._split, texts.to_pylist(), edits.to_pylist()), result_type
        )

    def _split(self, text: str, edits: int) -> tuple[int, int]:
        """Return the split position and the number of edits allowed before it.

        That number is ``edits`` to search only the forward trie, or -1 for only the reverse trie.
        """
        prefix_len = _longest_common_prefix_length(self._heads, text)
        suffix_len = _longest_common_prefix_length(self._tails, text[::-1])
        distinct_len = len(text) - prefix_len - suffix_len
        head_edits = edits // 2
        if distinct_len < 3 * edits:
            # Neither part would be selective. Starting from the longer shared prefix or suffix at
            # least prunes texts with a different format.
            return (len(text), edits) if prefix_len >= suffix_len else (0, -1)
        return (
            prefix_len + round(distinct_len * (head_edits + 1) / (edits + 1)),
            head_edits,
        )


def _longest_common_prefix_length(sorted_texts: Sequence[str], text: str) -> int:
    index = bisect(sorted_texts, text)
    neighbours = sorted_texts[max(index - 1, 0) : index + 1]
    return min(
        (len(commonprefix([text, neighbour])) for neighbour in neighbours), default=0
    )


def _forward(**extra_fields: Column) -> Column:
    return _key_struct(">", col("text"), extra_fields)


def _reverse_key_struct(**extra_fields: Column) -> Column:
    return _key_struct("<", reverse("text"), extra_fields)


def _key_struct(direction: str, key: Column, extra_fields: dict[str, Column]) -> Column:
    fields = {"tree": concat(lit(direction), "block"), "key": key} | extra_fields
    return struct(*(value.alias(name) for name, value in fields.items()))


def _key_to_text(key: str) -> Column:
    return when(col("tree").startswith("<"), reverse(key)).otherwise(col(key))
