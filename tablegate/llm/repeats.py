"""Substring deduplication: keep only the first occurrence of each passage.

Comparing all word windows would shuffle one row per word. Instead, recompression assigns each
window an anchor, a high-level symbol shared by equal windows. Consecutive windows with the same
anchor form a *segment* (the ``stretches`` column). Two shuffle rounds then resolve every window:

1. Segments are partitioned by anchor. A segment equal to the anchor's first segment is entirely a
   duplicate. If all are equal, the first is entirely original; the usual case is a single segment.
2. If different segments share an anchor, as at the ends of a repeated passage, or a segment
   contains duplicate windows, it is ambiguous and its windows are compared individually.

A frequent anchor or window would skew a single task. To avoid this, a document sample first
provides a *witness*, the earliest sampled occurrence, for each hot key. Later occurrences equal to
the witness are known duplicates and need not be colocated with the rest. Sampling affects only how
the work is distributed, never the result.

Segments with the same anchor, and windows with the same hash, are considered equal if they
recompress to the same 64-bit root symbol (the ``name`` column).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    first,
    flatten,
    isnotnull,
    lit,
    min_by,
    pmod,
    rank,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tablegate.llm.frames import (
    as_bytes,
    to_record_batch,
    iter_chunk_slices,
    map_batches,
)
from tablegate.llm.recompression import find_anchors, root_symbols
from tablegate.llm.words import Words, mix64, ranges
from tablegate.sources.workspace import stage

# Sample one in N documents, so about N occurrences precede each witness.
SAMPLE_ONE_IN = 256
MAX_WITNESSES = 2**20

_UNSETTLED, _IN_DOUBT, _REPEAT = range(3)
_OCCURRENCE_SCHEMA = pa.schema(
    dict.fromkeys(["key", "name", "id"], "int64")
    | dict.fromkeys(["variant", "start", "n"], "int32")
    | {"state": "int8"}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "n_words": "int64",
        "n_removed": "int64",
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove all words covered by a window that duplicates an earlier window.

    A window is ``window`` consecutive words, and windows are ordered by document id, then position.
    Duplicates are detected on the original input, before any removal. The result has one row per
    input row: ``doc_id``, the remaining ``text`` with its whitespace preserved, the original
    ``n_words``, ``n_removed``, and the ``removed`` word ranges [start, stop). Other columns are
    dropped. Empty input gives empty output.

    A null text stays null and has no words. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last, and texts sharing an id sort by hash.

    However frequent a passage is, only a few hundred of its occurrences are shuffled to one task.
    """

    def extract_and_resolve(
        extract_fn: Callable, all_docs: DataFrame, sampled_docs: DataFrame, *keys: str
    ) -> DataFrame:
        occurrences, sampled_occurrences = (
            map_batches(
                _with_doc_key(df), partial(extract_fn, window), _OCCURRENCE_SCHEMA
            )
            for df in (all_docs, sampled_docs)
        )
        return _resolve_occurrences(
            resolve_by_witnesses(occurrences, sampled_occurrences, *keys), *keys
        )

    texts = docs.select("doc_id", "text")
    is_sampled = pmod(xxhash64(*_doc_key_columns()), lit(SAMPLE_ONE_IN)) == 0
    sample = stage(_with_doc_key(texts).filter(is_sampled).select(texts.columns))
    segments = stage(
        _group_marks_by_document(
            extract_and_resolve(_extract_segments, texts, sample, "key"), "stretches"
        )
    )

    marked = _join_marks(texts, segments)
    sample = _join_marks(sample, segments.filter(is_sampled))
    windows = extract_and_resolve(
        _extract_ambiguous_windows, marked, sample, "key", "name"
    )
    marked = _join_marks(marked, _group_marks_by_document(windows, "windows"))
    marks = flatten(array_compact(array("stretches", "windows"))).alias("marks")
    return map_batches(
        marked.select("doc_id", "text", marks),
        partial(_remove_marked_windows, window),
        _RESULT_SCHEMA,
    )


def resolve_by_witnesses(
    occurrences: DataFrame, sampled_occurrences: DataFrame, *keys: str
) -> DataFrame:
    """Set the state and salt the key of each occurrence that the sample is enough to resolve.

    If a key's sampled occurrences already differ, all occurrences that do not duplicate the witness
    are ambiguous. Otherwise, an ambiguous occurrence keeps its key so that its state propagates to
    the rest of the group. Only keys with over 1 / ``MAX_WITNESSES`` of the sample get a witness,
    which bounds the broadcast size.
    """
    position = struct("id", "variant", "start")
    symbol_id = col("name")
    state = col("state")
    key_stats = stage(
        sampled_occurrences.groupBy(*keys).agg(
            count("*").alias("n_seen"),
            F.min(position).alias("witness"),
            min_by(symbol_id, position).alias("witness_name"),
            (
                (F.min(symbol_id) != F.max(symbol_id)) | bool_or(state == _IN_DOUBT)
            ).alias("differ"),
        )
    )
    n_sampled = key_stats.agg(zeroifnull(F.sum("n_seen"))).first()[0]
    witnesses = key_stats.filter(col("n_seen") > max(n_sampled // MAX_WITNESSES, 1))

    duplicates_witness = (symbol_id == col("witness_name")) & (
        position > col("witness")
    )
    is_duplicate = (state == _REPEAT) | (
        duplicates_witness & (col("differ") | (state != _IN_DOUBT))
    )
    resolved_state = (
        when(is_duplicate, _REPEAT).when(col("differ"), _IN_DOUBT).cast("tinyint")
    )
    shuffle_key = when(resolved_state.isNull(), col("key")).otherwise(
        xxhash64(position)
    )
    return (
        occurrences.join(broadcast(witnesses), list(keys), "left")
        .withColumns({"key": shuffle_key, "state": coalesce(resolved_state, state)})
        .select(occurrences.columns)
    )


def _doc_key_columns() -> dict:
    return {"id": coalesce("doc_id", lit(2**63 - 1)), "variant": F.hash("text")}


def _with_doc_key(texts: DataFrame) -> DataFrame:
    return texts.withColumns(_doc_key_columns())


def _join_marks(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Left-join marks to texts. Every call partitions the texts alike, so Spark shuffles them once."""
    join_condition = [
        key_expr == col(name) for name, key_expr in _doc_key_columns().items()
    ]
    return texts.join(marks.hint("merge"), join_condition, "left").drop(
        *_doc_key_columns()
    )


def _group_marks_by_document(marks: DataFrame, name: str) -> DataFrame:
    mark_set = collect_set(struct("start", "n", "state"))
    return marks.groupBy("id", "variant").agg(mark_set.alias(name))


def _resolve_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Return the occurrences that duplicate the first in their key group or are ambiguous."""
    ordered_window = Window.partitionBy(*keys).orderBy("id", "variant", "start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    symbol_id, state = col("name"), col("state")
    duplicates_first = (rank().over(ordered_window) > 1) & (
        symbol_id == first(symbol_id).over(full_window)
    )
    symbols_differ = F.min(symbol_id).over(full_window) != F.max(symbol_id).over(
        full_window
    )
    resolved_state = when((state == _REPEAT) | duplicates_first, _REPEAT).when(
        symbols_differ | F.max(state == _IN_DOUBT).over(full_window), _IN_DOUBT
    )
    return occurrences.withColumn("state", resolved_state).filter(isnotnull("state"))


def _iter_document_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield chunks of documents with their words, each deduplicated and sorted by document key."""
    for chunk in iter_chunk_slices(batch["text"]):
        doc_keys = np.stack(
            [batch[name][chunk].to_numpy() for name in ("id", "variant")], 1
        )
        docs = batch[chunk].take(np.unique(doc_keys, axis=0, return_index=True)[1])
        yield docs, Words(as_bytes(docs["text"]))


def _extract_segments(window: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for docs, words in _iter_document_chunks(batch):
        _, window_starts = words.windows(window)
        if not len(window_starts):
            continue
        anchors = find_anchors(words.names, window)
        is_segment_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_segment_start[words.first[words.counts > 0]] = True
        heads = np.flatnonzero(is_segment_start[window_starts])
        n_windows = np.diff(heads, append=len(window_starts))
        symbol_ids = root_symbols(
            words.names, window_starts[heads], n_windows + window - 1
        )
        is_periodic = _has_duplicate_window(
            words.fingerprints(window_starts, window), n_windows
        )
        yield _build_occurrence_batch(
            docs,
            words,
            anchors[window_starts[heads]],
            symbol_ids,
            window_starts[heads],
            n_windows,
            is_periodic,
        )


def _has_duplicate_window(
    fingerprints: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    """Flag segments with duplicate windows. Using half of each hash can only add false positives."""
    segment_idx = np.repeat(np.arange(len(n_windows), dtype=np.uint64), n_windows)
    keys = np.sort(segment_idx << 32 | fingerprints >> 32)
    flagged_segments = keys[1:][keys[1:] == keys[:-1]] >> 32
    return np.bincount(flagged_segments.view(np.int64), minlength=len(n_windows)) > 0


def _extract_ambiguous_windows(
    window: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for docs, words in _iter_document_chunks(batch):
        window_starts = _marked_window_starts(docs["stretches"], words, _IN_DOUBT)
        symbol_ids = root_symbols(
            words.names, window_starts, np.full_like(window_starts, window)
        )
        yield _build_occurrence_batch(
            docs,
            words,
            words.fingerprints(window_starts, window),
            symbol_ids,
            window_starts,
            np.ones_like(window_starts),
        )


def _build_occurrence_batch(
    docs: pa.RecordBatch,
    words: Words,
    keys: np.ndarray,
    symbol_ids: np.ndarray,
    window_starts: np.ndarray,
    n_windows: np.ndarray,
    is_periodic: np.ndarray | bool = False,
) -> pa.RecordBatch:
    """Build input rows for ``_resolve_occurrences``, pre-resolved map-side within this chunk.

    Only the first occurrence of each key keeps that key and represents its group in the shuffle.
    The others get salted keys, which spread them across all tasks.
    """
    _, first_idx, group_idx = np.unique(keys, return_index=True, return_inverse=True)
    is_first = first_idx[group_idx] == np.arange(len(keys))
    matches_first = symbol_ids == symbol_ids[first_idx[group_idx]]
    is_ambiguous = np.bincount(group_idx, ~matches_first | is_periodic)[group_idx] > 0
    state = np.select(
        [matches_first & ~is_first, is_ambiguous], [_REPEAT, _IN_DOUBT], _UNSETTLED
    )

    text_idx = np.searchsorted(words.first, window_starts, "right") - 1
    ids, variants = (docs[name].to_numpy()[text_idx] for name in ("id", "variant"))
    start = window_starts - words.first[text_idx]
    salted_keys = mix64(mix64(ids.view(np.uint64)) + (variants + start).view(np.uint64))
    hashes = np.where(is_first, keys, salted_keys).view(np.int64), symbol_ids.view(
        np.int64
    )
    return pa.record_batch(
        [*hashes, ids, variants, start, n_windows, state], _OCCURRENCE_SCHEMA
    )


def _marked_window_starts(marks: pa.ListArray, words: Words, state: int) -> np.ndarray:
    """Return the sorted start indices of all windows marked with ``state``."""
    text_idx = np.repeat(
        np.arange(len(marks)), pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    start, n_windows, states = (field.to_numpy() for field in marks.flatten().flatten())
    has_state = states == state
    return np.sort(
        ranges((words.first[text_idx] + start)[has_state], n_windows[has_state])
    )


def _remove_marked_windows(
    window: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for docs in (batch[chunk] for chunk in iter_chunk_slices(batch["text"])):
        texts = docs["text"].cast(pa.large_binary()).to_pylist()
        words = Words([text or b"" for text in texts])
        window_starts = _marked_window_starts(docs["marks"], words, _REPEAT)
        starts_by_text = np.split(
            window_starts, np.searchsorted(window_starts, words.first[1:])
        )
        rows = [
            (
                doc_id,
                *_remove_windows_from_text(
                    texts[text_idx], words, text_idx, starts_by_text[text_idx], window
                ),
            )
            for text_idx, doc_id in enumerate(docs["doc_id"].to_pylist())
        ]
        yield to_record_batch(rows, _RESULT_SCHEMA)


def _remove_windows_from_text(
    text: bytes | None,
    words: Words,
    number: int,
    window_starts: np.ndarray,
    window: int,
) -> tuple:
    """Remove the given windows and their trailing whitespace from a text; return its result fields."""
    first_word = words.first[number]
    n_words = words.counts[number]
    offset = words.offsets[number]
    if not len(window_starts):
        return text, n_words, 0, []
    has_gap = np.diff(window_starts) > window
    starts = window_starts[np.append(True, has_gap)] - first_word
    stops = window_starts[np.append(has_gap, True)] - first_word + window
    byte_offsets = np.append(
        words.starts[first_word : first_word + n_words] - offset, len(text)
    )
    retained_ranges = zip([0, *byte_offsets[stops]], [*byte_offsets[starts], len(text)])
    remaining_text = b"".join(text[start:stop] for start, stop in retained_ranges)
    return (
        remaining_text,
        n_words,
        (stops - starts).sum(),
        list(zip(starts.tolist(), stops.tolist())),
    )
