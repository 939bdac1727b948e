"""Generate candidate pairs of similar rows within each bucket."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tablegate.kernels.ragged import Texts, ranges
from tablegate.kernels.strings import (
    N_CHAR_CLASSES,
    SignatureGenerator,
    build_balanced_views,
    view_hashes,
)

# Up to this bucket size, comparing sketches pairwise is cheaper than computing new signatures.
COMPARED_ROWS = 2_000

_VIEW_SELECTIVITY = 4
_WEIGHT_SAMPLE_ROWS = 200
_PAIR_BATCH_SIZE = 2**16
_ROW_BATCH_SIZE = 2**15

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_close_sketch_pairs(
    buckets: np.ndarray, sketch_words: Sequence[np.ndarray], max_hamming: int
) -> PairBatches:
    """Yield index pairs in the same bucket whose sketches differ by at most ``max_hamming`` bits."""
    return _iter_close_pairs(*_sort_buckets_by_size(buckets), sketch_words, max_hamming)


def within_budget(rows: pa.Table, signer: SignatureGenerator) -> PairBatches:
    """Yield index pairs in the same ``bucket`` whose ``text`` may be similar at their ``level``.

    Each ``sketch`` is a single 64-bit word in which an insertion or deletion flips one bit.
    """
    for level in np.unique(rows["level"]).tolist():
        indices = np.flatnonzero(rows["level"].to_numpy() == level)
        order, sizes = _sort_buckets_by_size(rows["bucket"].to_numpy()[indices])
        indices = indices[order]
        texts = Texts(rows["text"].take(indices))
        sketches = rows["sketch"].to_numpy()[indices]
        classes = signer.classes(texts)
        max_indels = signer.budget.indels(level)

        for buckets in _split(
            texts, classes, max_indels, np.arange(len(indices)), sizes, depth=1
        ):
            for a, b in _iter_close_pairs(*buckets, [sketches], max_indels):
                hamming = np.bitwise_count((sketches[a] ^ sketches[b]).view(np.uint64))
                is_close = signer.budget.allows(
                    texts.lengths[a], texts.lengths[b], hamming
                )
                a, b = a[is_close], b[is_close]
                min_indels = texts.indels(a, texts, b, reach=max_indels)
                is_close = signer.budget.allows(
                    texts.lengths[a], texts.lengths[b], min_indels
                )
                yield indices[a[is_close]], indices[b[is_close]]


def _sort_buckets_by_size(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and sizes of all multi-row buckets, largest bucket first."""
    order = np.argsort(buckets)
    sorted_buckets = buckets[order]
    starts = np.flatnonzero(np.append(True, sorted_buckets[1:] != sorted_buckets[:-1]))
    sizes = np.diff(starts, append=len(order))
    multi_row = np.flatnonzero(sizes > 1)
    multi_row = multi_row[np.argsort(-sizes[multi_row])]
    return order[ranges(starts[multi_row], sizes[multi_row])], sizes[multi_row]


def _split(
    texts: Texts,
    classes: np.ndarray,
    indels: int,
    rows: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-sorted buckets, splitting oversized ones while that halves the pair count."""
    n_oversized = np.count_nonzero(sizes > COMPARED_ROWS)
    *oversized, remaining = np.split(rows, np.cumsum(sizes[:n_oversized]))
    yield remaining, sizes[n_oversized:]
    for bucket in oversized:
        views = build_balanced_views(
            _class_variation_weights(texts, classes, bucket),
            indels,
            _VIEW_SELECTIVITY,
            depth,
        )
        order, sub_sizes = _sort_buckets_by_size(
            view_hashes(texts, classes, bucket, views, np.uint32).ravel()
        )
        if 2 * (sub_sizes @ sub_sizes) < len(bucket) ** 2:
            sub_rows = bucket[order // views.shape[1]]
            yield from _split(texts, classes, indels, sub_rows, sub_sizes, depth + 1)
        else:
            yield bucket, np.array([len(bucket)])


def _class_variation_weights(
    texts: Texts, classes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Weight each character class by its variance across these texts. Affects only performance."""
    rows = rows[:: len(rows) // _WEIGHT_SAMPLE_ROWS + 1]
    row_offsets = (np.arange(len(rows)) * N_CHAR_CLASSES).repeat(texts.lengths[rows])
    bins = row_offsets + classes[ranges(texts.starts[rows], texts.lengths[rows])]
    counts = np.bincount(bins, minlength=len(rows) * N_CHAR_CLASSES).reshape(
        -1, N_CHAR_CLASSES
    )
    # Dampen the variance: characters of a common class are less informative than rare ones.
    weights = counts.var(axis=0) ** 0.7 + 1e-3
    return weights / weights.sum()


def _iter_close_pairs(
    rows: np.ndarray,
    sizes: np.ndarray,
    sketch_words: Sequence[np.ndarray],
    max_hamming: int,
) -> PairBatches:
    """Yield pairs with close sketches in bounded batches. Buckets must be sorted largest first."""

    def deduplicate_pairs() -> tuple[np.ndarray, np.ndarray]:
        a, b = map(np.concatenate, zip(*buffer))
        pair_keys = np.sort(np.minimum(a, b) * n_rows + np.maximum(a, b))
        return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) != 0], n_rows)

    buffer, n_buffered, n_rows, starts = (
        [],
        0,
        len(sketch_words[0]),
        np.cumsum(sizes) - sizes,
    )
    batch_bounds = np.flatnonzero(np.diff(starts // _ROW_BATCH_SIZE)) + 1
    for batch in zip(
        np.split(rows, starts[batch_bounds]), np.split(sizes, batch_bounds)
    ):
        for a, b in _iter_close_pairs_by_offset(*batch, sketch_words, max_hamming):
            buffer.append((a, b))
            n_buffered += len(a)
            if n_buffered >= _PAIR_BATCH_SIZE:
                yield deduplicate_pairs()
                buffer, n_buffered = [], 0
    if n_buffered:
        yield deduplicate_pairs()


def _iter_close_pairs_by_offset(
    rows: np.ndarray,
    sizes: np.ndarray,
    sketch_words: Sequence[np.ndarray],
    max_hamming: int,
) -> PairBatches:
    """Compare each row with the rows at offsets 1, 2, ... up to the end of its bucket."""
    first_word, *other_words = (word[rows].view(np.uint64) for word in sketch_words)
    ends = np.cumsum(sizes)
    offsets = np.arange(1, sizes.max(initial=1))
    n_remaining = ends.repeat(sizes) - np.arange(len(rows))
    for offset, end in zip(
        offsets.tolist(), ends[np.searchsorted(-sizes, -offsets) - 1].tolist()
    ):
        hamming = np.bitwise_count(first_word[: end - offset] ^ first_word[offset:end])
        for word in other_words:
            hamming += np.bitwise_count(word[: end - offset] ^ word[offset:end])
        if len(matches := (hamming <= max_hamming).nonzero()[0]):
            matches = matches[n_remaining[matches] > offset]
            yield rows[matches], rows[matches + offset]
