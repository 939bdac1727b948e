"""Approximate substring search under edit distance: CGK embedding, LSH and exact verification.

The embedding of Chakraborty, Goldenberg and Koucký (2016) scans a string with a random walk. Each
step emits the current byte, then advances or stays depending on a hash of the step and the byte.
Two walks that diverge at an edit tend to resynchronize, so a small edit distance maps to a small
Hamming distance. Sampling a few steps of the walk (bit sampling) then gives a locality-sensitive
hash (LSH).

Walks drift apart on long strings, so items are matched by segment: by the pigeonhole principle, at
least one segment has no more than its proportional share of the edits. Items are indexed with a
window at every offset, and texts are scanned with windows that overlap by half. An exact copy
therefore always shares a window with the item and is guaranteed to be found. Texts are embedded
once per window width, regardless of the number of items.
"""

import math
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, product

import numpy as np

from tablegate.llm.words import ranges

# Minimum window count per width. An item uses the largest width whose minimum is guaranteed to fit
# in its shortest possible match.
_WINDOW_COUNT_BY_WIDTH = {32: 6, 16: 3, 8: 1, 4: 1, 2: 1, 1: 1}
# For calibration, an item's window count is rounded down to one of these values.
_WINDOW_STEPS = (1, 2, 3, 6, 12, 24, 48)

# Number of hash tables per walk, and number of steps sampled per table.
_TABLES, _SAMPLES = 4, 12
# Each later walk samples one step fewer, down to zero, at which point all windows collide.
_FULL_WALKS = 32
# One entry per table, including its share of the key presence bitmap.
INDEX_BYTES_PER_WALK = 10 * _TABLES

_WINDOW_BATCH_SIZE = 8_000
_COLLISION_BATCH_SIZE = 2**14
_SEGMENT_BYTES = 64
_CALIBRATION_TRIALS = 300
# (bytes removed, bytes inserted) for an insertion, a deletion and a substitution.
_EDIT_OPERATIONS = ((0, 1), (1, 0), (1, 1))


@dataclass(frozen=True, eq=False)
class SearchItems:
    """Non-empty texts to search for, and the random walks used to index each one."""

    texts: Sequence[bytes]
    walks: Sequence[range]
    max_edit_rate: float


def window_layout(length: int, max_edit_rate: float) -> tuple[int, int]:
    """Return an item's window width and the number of windows in a match, rounded down.

    Items with the same layout need the same number of walks.
    """
    min_length = length - int(max_edit_rate * length)
    layouts = (
        (width, (min_length - width + 1) // _stride(width))
        for width in _WINDOW_COUNT_BY_WIDTH
    )
    width, n = next(
        (width, n) for width, n in layouts if n >= _WINDOW_COUNT_BY_WIDTH[width]
    )
    return width, max(step for step in _WINDOW_STEPS if step <= n)


def walks_needed(texts: Sequence[bytes], max_edit_rate: float, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` for items that share a layout.

    Simulates copies with the maximum allowed number of edits, all of one type, placed randomly or
    evenly spaced. The worst of these six scenarios determines the result.
    """
    width, n_windows = window_layout(len(texts[0]), max_edit_rate)
    max_length = int(
        ((n_windows + 1) * _stride(width) + width - 2) / (1 - max_edit_rate)
    )
    rng, texts = random.Random(0), [text[:max_length] for text in texts]
    alphabet = b"".join(texts) + b"ab"

    def generate_trial(
        n_removed: int, n_inserted: int, evenly_spaced: bool
    ) -> tuple[int, bytes]:
        edited = bytearray(texts[item_idx := rng.randrange(len(texts))])
        n_edits = int(max_edit_rate * len(edited))
        phase = rng.random()
        even_positions = (
            int((i + phase) * len(edited) / n_edits) for i in range(n_edits)
        )
        for pos in sorted(
            (
                even_positions
                if evenly_spaced
                else rng.sample(range(len(edited)), n_edits)
            ),
            reverse=True,
        ):
            new_byte = rng.choice(alphabet)
            edited[pos : pos + n_removed] = [
                new_byte ^ (new_byte == edited[pos])
            ] * n_inserted
        prefix, suffix = (
            rng.choices(alphabet, k=rng.randrange(max(_WINDOW_COUNT_BY_WIDTH)))
            for _ in range(2)
        )
        return item_idx, bytes([*prefix, *edited, *suffix])

    scenarios = product(_EDIT_OPERATIONS, (False, True))
    missed = [
        [generate_trial(*edit, evenly_spaced) for _ in range(_CALIBRATION_TRIALS)]
        for edit, evenly_spaced in scenarios
    ]
    for walk in count():
        index = ItemIndex(
            SearchItems(texts, [range(walk, walk + 1)] * len(texts), max_edit_rate)
        )
        for trials in missed:
            candidates = index.candidates([edited for _, edited in trials])
            trials[:] = [
                trial
                for i, trial in enumerate(trials)
                if (i, trial[0]) not in candidates
            ]
        if max(map(len, missed)) <= (
            1 - recall
        ) * _CALIBRATION_TRIALS or not _n_samples(walk):
            return walk + 1


class ItemIndex:
    """LSH index over the windows of a set of items. Memory use is linear in their total length."""

    def __init__(self, items: SearchItems):
        self._texts = items.texts
        self._rate = items.max_edit_rate
        self._data, self._starts, self._lengths = _concat_texts(items.texts)
        windows = defaultdict(list)
        for text, start, walks in zip(items.texts, self._starts, items.walks):
            width = window_layout(len(text), self._rate)[0]
            window_starts = start + _distinct_window_offsets(text, width)
            for walk in walks:
                windows[width, walk].append(window_starts)
        self._walks = defaultdict(list)
        for (width, walk), window_starts in windows.items():
            self._walks[width].append(
                _RandomWalkEmbedding(
                    self._data, np.concatenate(window_starts), width, walk
                )
            )

    def matches(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, exact edit distance) for each item found in a text."""
        for (text_idx, item_idx), positions in self.candidates(texts).items():
            pattern, text = self._texts[item_idx], texts[text_idx]
            max_edits = int(self._rate * len(pattern))
            regions = _merge_search_ranges(
                positions, _position_bucket_size(len(pattern)), len(pattern) + max_edits
            )
            substrings = (
                text[region]
                for region in regions
                if len(text) >= len(pattern) - max_edits
            )
            distance = min(
                (fewest_edits(pattern, substring) for substring in substrings),
                default=math.inf,
            )
            if distance <= max_edits:
                yield text_idx, item_idx, distance

    def candidates(self, texts: Sequence[bytes]) -> dict[tuple[int, int], list[int]]:
        """Map (text index, item index) to the starts of position buckets with a similar segment."""
        data, starts, lengths = _concat_texts(texts)
        accepted_keys = np.empty(0, np.int64)
        positions_by_pair = defaultdict(list)
        for text_pos, item_pos in _batch_collisions(
            self._collisions(data, starts, lengths)
        ):
            item_idx = np.searchsorted(self._starts, item_pos, "right") - 1
            offset = text_pos - starts[np.searchsorted(starts, text_pos, "right") - 1]
            bucket_keys = (
                text_pos - offset % _position_bucket_size(self._lengths[item_idx]) << 32
                | item_idx
            )
            if (is_new := ~np.isin(bucket_keys, accepted_keys)).any():
                is_similar = self._is_similar(
                    data, text_pos[is_new], item_idx[is_new], item_pos[is_new]
                )
                accepted_keys = np.union1d(
                    accepted_keys, bucket_keys[is_new][is_similar]
                )
        bucket_starts, item_indices = np.divmod(accepted_keys, 2**32)
        text_indices = np.searchsorted(starts, bucket_starts, "right") - 1
        for *pair, offset in np.column_stack(
            [text_indices, item_indices, bucket_starts - starts[text_indices]]
        ).tolist():
            positions_by_pair[tuple(pair)].append(offset)
        return positions_by_pair

    def _collisions(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator:
        for width, walks in self._walks.items():
            counts = np.maximum((lengths - width) // _stride(width) + 1, 0)
            windows = np.repeat(starts, counts) + ranges(0 * counts, counts) * _stride(
                width
            )
            for batch_start, walk in product(
                range(0, len(windows), _WINDOW_BATCH_SIZE), walks
            ):
                yield from walk.collisions(
                    data, windows[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                )

    def _is_similar(
        self,
        data: np.ndarray,
        text_pos: np.ndarray,
        item_idx: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Check whether the item segment at each window is within twice its share of the edits."""
        lengths = self._lengths[item_idx]
        offset = item_pos - self._starts[item_idx]
        sizes = np.minimum(lengths, _SEGMENT_BYTES)
        segment_start = np.minimum(offset, lengths - sizes)
        max_edits = (self._rate * np.minimum(lengths, 2 * _SEGMENT_BYTES)).astype(int)
        segments = _rows(
            self._data, self._starts[item_idx] + segment_start, sizes.max()
        )
        regions = _rows(
            data,
            text_pos - offset + segment_start - max_edits,
            (sizes + 2 * max_edits).max(),
        )
        return _edit_distance_lower_bounds(segments, sizes, regions) <= max_edits


class _RandomWalkEmbedding:
    """A single CGK embedding, with its sampled steps and the hash keys of the indexed windows."""

    def __init__(self, data: np.ndarray, windows: np.ndarray, width: int, number: int):
        rng = np.random.default_rng([number, width])
        n_steps = 2 * width
        self._width = width
        self._factors = rng.integers(0, 256, n_steps, np.uint8) | 1
        self._shifts = rng.integers(0, 256, n_steps, np.uint8)
        steps_per_table = [
            rng.permutation(n_steps)[: _n_samples(number)] for _ in range(_TABLES)
        ]
        self._sampled = np.array(steps_per_table).T
        self._salts = rng.integers(0, 2**64, (_TABLES, 1), np.uint64) | 1

        # Each entry packs the key's high bits and, under this mask, the window's start offset.
        self._owner = np.uint64(2 ** len(data).bit_length() - 1)
        # Nearly all lookups miss, so a bitmap over the keys' high bits rejects most of them early.
        n_bits = max((_TABLES * len(windows)).bit_length() + 3, 22)
        self._low_bits = 64 - n_bits
        self._present = np.zeros(2**n_bits // 8, np.uint8)
        entries = np.empty((_TABLES, len(windows)), np.uint64)
        for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            keys = self._keys(data, windows[batch])
            np.bitwise_or.at(self._present, *self._bits(keys.ravel()))
            entries[:, batch] = keys & ~self._owner | windows[batch].view(np.uint64)
        self._entries = entries.ravel()
        self._entries.sort()

    def collisions(self, data: np.ndarray, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the offsets of query and indexed windows that share a key, in bounded batches."""
        keys = self._keys(data, windows).ravel()
        byte_idx, bit_mask = self._bits(keys)
        candidates = np.flatnonzero(self._present.take(byte_idx) & bit_mask != 0)
        # Binary search is several times faster when the lookup keys are sorted.
        candidates = candidates[np.argsort(keys[candidates])]
        left = np.searchsorted(self._entries, keys[candidates] & ~self._owner)
        is_present = (
            self._entries.take(left, mode="clip") ^ keys[candidates] <= self._owner
        )
        hits = candidates[is_present]
        left = left[is_present]
        right = np.searchsorted(self._entries, keys[hits] | self._owner, "right")
        ends = np.cumsum(right - left)
        for batch_start in range(0, ends.max(initial=0), _COLLISION_BATCH_SIZE):
            pair_idx = np.arange(
                batch_start, min(batch_start + _COLLISION_BATCH_SIZE, ends[-1])
            )
            hit_idx = np.searchsorted(ends, pair_idx, "right")
            item_pos = (
                self._entries[right[hit_idx] - ends[hit_idx] + pair_idx] & self._owner
            )
            yield np.stack(
                [windows[hits[hit_idx] % len(windows)], item_pos.view(np.int64)]
            )

    def _keys(self, data: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Embed each window and hash its sampled steps, giving one key per table and window."""
        pos = windows.copy()
        last_pos = windows + self._width - 1
        embedded = np.empty((2 * self._width, len(windows)), np.uint8)
        for step, (step_bytes, factor, shift) in enumerate(
            zip(embedded, self._factors, self._shifts)
        ):
            if step >= self._width:
                np.minimum(pos, last_pos, out=pos)
            data.take(pos, out=step_bytes, mode="wrap")
            pos += step_bytes * factor + shift > 127
        keys = np.repeat(self._salts, len(windows), axis=1)
        for steps in self._sampled:
            keys += embedded[steps]
            keys *= self._salts
        return keys

    def _bits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high_bits = (keys >> self._low_bits).view(np.int64)
        return high_bits >> 3, 1 << (high_bits.astype(np.uint8) & 7)


def _distinct_window_offsets(text: bytes, width: int) -> np.ndarray:
    """Return an item's window offsets, keeping only the last occurrence of a duplicate segment."""
    n_segments = max(len(text) - _SEGMENT_BYTES + 1, 0)
    keep_mask = np.ones(len(text) - width + 1, bool)
    if n_segments:
        segments = np.ndarray(n_segments, f"S{_SEGMENT_BYTES}", text, strides=(1,))
        order = np.argsort(segments, kind="stable")
        for batch_start in range(0, n_segments, _WINDOW_BATCH_SIZE):
            batch = order[batch_start : batch_start + _WINDOW_BATCH_SIZE + 1]
            keep_mask[batch[:-1]] = segments[batch[:-1]] != segments[batch[1:]]
    return np.flatnonzero(keep_mask)


def fewest_edits(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from the pattern to any substring of the text.

    Uses the bit-parallel algorithm of Myers (1999).
    """
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for pos, byte in enumerate(pattern):
        match_masks[byte] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    # Bit i of vp (vn) marks a vertical delta of +1 (-1) at row i of the current distance column.
    # hp and hn hold the horizontal deltas, and d0 marks diagonal deltas of zero.
    vp = full_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for byte in text:
        eq = match_masks[byte] | vn
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return min_distance


def _edit_distance_lower_bounds(
    segments: np.ndarray, sizes: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return a lower bound on ``fewest_edits`` for each column of ``segments`` and ``texts``.

    Segments are at most 64 bytes long. Only the low 5 bits of each byte are compared.
    """
    mask_offsets = 32 * np.arange(len(sizes))
    match_masks = np.zeros(32 * len(sizes), np.uint64)
    for pos, row in enumerate(segments & 31):
        match_masks[mask_offsets + row] |= np.uint64(1 << pos)
    last_pos = (sizes - 1).astype(np.uint64)
    distance = sizes.astype(np.uint64)
    vp = ~np.zeros_like(last_pos)
    vn = np.zeros_like(last_pos)
    min_distance = distance.copy()
    for row in texts & 31:
        eq = match_masks[mask_offsets + row] | vn
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_pos & 1) - (hn >> last_pos & 1)
        np.minimum(min_distance, distance, out=min_distance)
        hp <<= 1
        vp, vn = hn << 1 | ~(d0 | hp), d0 & hp
    return min_distance


def _stride(width: int) -> int:
    return max(width // 2, 1)


def _position_bucket_size(length):
    """Return the granularity, in bytes, at which an item's position in a text is recorded."""
    return length // 4 + 1


def _n_samples(walk: int) -> int:
    return _SAMPLES - max(walk - _FULL_WALKS, 0)


def _concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array(list(map(len, texts)), np.int64)
    return (
        np.frombuffer(b"".join(texts), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
    )


def _rows(data: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    return data.take(starts + np.arange(n_bytes)[:, None], mode="clip")


def _batch_collisions(collisions: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer collision pairs into deduplicated batches large enough to amortize NumPy overhead."""
    buffer = np.empty(0, np.int64)
    for text_pos, item_pos in collisions:
        if (
            len(buffer := np.append(buffer, text_pos << 32 | item_pos))
            >= _COLLISION_BATCH_SIZE
        ):
            yield np.divmod(np.unique(buffer), 2**32)
            buffer = buffer[:0]
    if len(buffer):
        yield np.divmod(np.unique(buffer), 2**32)


def _merge_search_ranges(
    starts: Iterable[int], length: int, margin: int
) -> list[slice]:
    """Return disjoint slices covering ``length`` bytes from each start, padded by ``margin``."""
    regions = []
    for start in sorted(starts):
        region_start = max(start - margin, 0)
        if regions and region_start <= regions[-1].stop:
            region_start = regions.pop().start
        regions.append(slice(region_start, start + length + margin))
    return regions
