"""Benchmark decontamination: find documents containing exact or fuzzy matches of test items."""

import string

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    collect_set,
    length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tablegate.llm import workers
from tablegate.llm.edit_search import (
    INDEX_BYTES_PER_WALK,
    ItemIndex,
    SearchItems,
    window_layout,
    walks_needed,
)
from tablegate.llm.frames import (
    pack_row,
    split_by_size,
    make_text_udf,
    unpack_row,
    with_struct_fields,
)
from tablegate.operators.ranking import first_rows
from tablegate.sources.workspace import materialize

# Memory limit for a task's index, excluding the memory for its longest item. This fits about 5 MB
# of items; larger benchmarks are processed in chunks.
MAX_INDEX_BYTES = 3 * 2**27

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.1,
    recall: float = 0.95,
    calibration_items: int = 64,
) -> DataFrame:
    """Add the ``matches`` (item_id, edits) in each document's full text and a ``contaminated`` flag.

    Texts are compared as lowercase UTF-8, with runs of ASCII punctuation and whitespace collapsed
    to a single space. An item (item_id, text) matches if its edit distance to some substring of the
    document is at most ``max_edit_rate`` times its length. Every match is verified exactly. Exact
    copies are always found. Copies at the maximum edit distance are found with approximately the
    given recall, regardless of edit type. Recall is calibrated on ``calibration_items`` items per
    length range and does not depend on the corpus. Documents are not shuffled.

    Items and documents may be of any length, so exclude items short enough to match by chance.
    Items that are null or empty after normalisation never match. Duplicate item rows match once,
    and distinct items with the same text all match. Documents are checked independently, so their
    IDs and duplicates do not affect the result. Null or empty documents have no matches, and an
    empty benchmark matches nothing. Empty input returns no rows.
    """
    if not 0 <= max_edit_rate < 1 / 3:
        raise ValueError("the edit rate must be at least 0 and under a third")
    items = _calibrate_walks(
        _normalise_benchmark(benchmark), max_edit_rate, recall, calibration_items
    )
    bytes_per_text_byte = col("n_walks") * INDEX_BYTES_PER_WALK
    index_bytes = length("text") * bytes_per_text_byte + size("ids") * 40
    matched = docs.withColumn("matches", array())
    items_broadcast = None
    for chunk in split_by_size(items, xxhash64("text"), index_bytes, MAX_INDEX_BYTES):
        if items_broadcast:
            matched = materialize(matched)
            items_broadcast.destroy()
        texts, ids, n_walks = (
            chunk.select("text", "ids", "n_walks").toArrow().to_pydict().values()
        )
        search_items = SearchItems(texts, list(map(range, n_walks)), max_edit_rate)
        items_broadcast = docs.sparkSession.sparkContext.broadcast((search_items, ids))
        all_matches = array_union("matches", _find_matches(items_broadcast))
        matched = matched.withColumn("matches", sort_array(all_matches))
    return matched.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    flagged = find_contamination(
        pack_row(docs, text=col("text")), benchmark, **settings
    )
    return unpack_row(flagged.filter("NOT contaminated"))


def normalise(text: bytes) -> bytes:
    lowered = text.decode(errors="replace").lower().encode()
    return b" ".join(lowered.translate(_PUNCTUATION_TO_SPACE).split())


def _normalise_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return each distinct, non-empty normalised ``text`` with its item ``ids``."""
    normalise_udf = make_text_udf(
        lambda texts: [normalise(text) for text in texts], "binary"
    )
    items = benchmark.select(
        col("item_id").cast("bigint"), normalise_udf("text").alias("text")
    )
    # Wrap the ID in a struct so that collect_set keeps nulls.
    ids = collect_set(struct("item_id"))["item_id"]
    return items.groupBy("text").agg(ids.alias("ids")).filter("length(text) > 0")


def _calibrate_walks(
    items: DataFrame, max_edit_rate: float, recall: float, sample_size: int
) -> DataFrame:
    """Add the ``n_walks`` each item needs, calibrated on the executors once per window layout."""

    def calibrate(sample: pa.Table) -> pa.Table:
        texts = sorted(sample["text"].to_pylist())
        n_walks = walks_needed(texts, max_edit_rate, recall)
        return sample.select(["width", "n_windows"])[:1].append_column(
            "n_walks", [[n_walks]]
        )

    layout_keys = ["width", "n_windows"]
    layout_udf = make_text_udf(
        lambda texts: [window_layout(len(text), max_edit_rate) for text in texts],
        "width int, n_windows int",
    )
    items = materialize(with_struct_fields(items, layout_udf("text")))
    samples = first_rows(items, [xxhash64("text")], sample_size, by=layout_keys).select(
        *layout_keys, "text"
    )
    walk_counts = samples.groupBy(layout_keys).applyInArrow(
        calibrate, "width int, n_windows int, n_walks bigint"
    )
    # Safe to broadcast: there are fewer than 100 layouts.
    return materialize(items.join(broadcast(walk_counts), layout_keys))


def _find_matches(items_broadcast: Broadcast) -> Column:
    def search(texts: list[bytes]) -> list[list[tuple]]:
        (items, ids), matches = items_broadcast.value, [[] for _ in texts]
        hits = workers.kept(ItemIndex, items).matches(
            [normalise(text) for text in texts]
        )
        for doc_idx, item_idx, edits in hits:
            matches[doc_idx] += [(item_id, edits) for item_id in ids[item_idx]]
        return matches

    return make_text_udf(search, "array<struct<item_id: bigint, edits: int>>")("text")
