"""Ragged array utilities that store a batch of strings as one flat array of code points."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

SKETCH_BITS = 128

_CODE_POINT_BITS = 21
_ALIGNMENT_BATCH_CHARS = 2**19


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + (starts - np.cumsum(counts) + counts).repeat(
        counts
    )


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of consecutive equal rows."""
    indices = np.arange(len(columns[0]))
    is_run_start = np.ones(len(indices), dtype=bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return indices - np.maximum.accumulate(indices * is_run_start)


class Texts:
    """Non-null strings stored as flat ``code_points``, indexed by ``starts`` and ``lengths``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Pad with one character so that ``at`` works even if every text is empty.
        self._padded = np.frombuffer(
            "".join([*texts.to_pylist(), " "]).encode("utf-32-le"), "<u4"
        )
        self.code_points = self._padded[:-1]
        max_length = self.lengths.max(initial=1)
        low_bytes = np.pad(self._padded.astype(np.uint8), (0, max_length))
        self._windows = sliding_window_view(low_bytes, max_length)

    def at(self, rows: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        """Return the code points at ``offsets``. Out-of-range offsets give arbitrary values."""
        return self._padded.take(self.starts[rows] + offsets, mode="clip")

    def shared_with_previous(self) -> np.ndarray:
        """Return the length of each text's longest common prefix with the previous text."""
        prefix_lengths = np.zeros(len(self.lengths), dtype=np.int64)
        rows, depth = np.arange(1, len(prefix_lengths)), 0
        while len(rows):
            in_bounds = np.minimum(self.lengths[rows], self.lengths[rows - 1]) > depth
            rows = rows[in_bounds & (self.at(rows, depth) == self.at(rows - 1, depth))]
            depth += 1
            prefix_lengths[rows] = depth
        return prefix_lengths

    def sketches(self) -> np.ndarray:
        """Return two 64-bit words per text, in which an insertion or deletion flips one bit.

        The n-th occurrence of a character toggles a bit determined only by the character and n.
        """
        rows = np.arange(len(self.lengths)).repeat(self.lengths)
        sorted_keys = np.sort(rows << _CODE_POINT_BITS | self.code_points)
        bits = (sorted_keys + 37 * positions_in_runs(sorted_keys)) % SKETCH_BITS
        words = np.zeros((2, len(self.lengths)), dtype=np.uint64)
        np.bitwise_xor.at(
            words, (bits // 64, rows), np.uint64(1) << (bits % 64).astype(np.uint64)
        )
        return words

    def indels(
        self, rows: np.ndarray, other: "Texts", other_rows: np.ndarray, reach: int
    ) -> np.ndarray:
        """Return a lower bound on the indel distance between ``rows`` and ``other_rows``, pairwise.

        The bound holds for alignments that shift no character by more than ``reach`` positions.
        """
        distances = self.lengths[rows] + other.lengths[other_rows]
        magnitudes = np.frexp(
            np.maximum(self.lengths[rows], other.lengths[other_rows]) | 63
        )[1]
        for magnitude in np.unique(magnitudes).tolist():
            group = np.flatnonzero(magnitudes == magnitude)
            batch_size = max(_ALIGNMENT_BATCH_CHARS >> magnitude, 1)
            for batch in np.split(group, range(batch_size, len(group), batch_size)):
                distances[batch] -= 2 * self._n_common(
                    rows[batch], other, other_rows[batch], reach
                )
        return distances

    def _n_common(
        self, rows: np.ndarray, other: "Texts", other_rows: np.ndarray, reach: int
    ) -> np.ndarray:
        """Compute each pair's longest common subsequence length by banded dynamic programming."""
        width = max(self.lengths[rows].max(), other.lengths[other_rows].max())
        a = self._columns(rows, width, 0, 0)
        b = other._columns(other_rows, width, reach, 1)
        band = np.zeros((2 * reach + 1, len(rows)), dtype=np.min_scalar_type(width))
        for i, characters in enumerate(a):
            prev_band = band
            band = band + (b[i : i + len(band)] == characters).view(np.uint8)
            np.maximum(band[:-1], prev_band[1:], out=band[:-1])
            for shift in (2**power for power in range((2 * reach).bit_length())):
                band[shift:] = np.maximum(band[shift:], band[:-shift])
        return band[-1].astype(np.int64)

    def _columns(
        self, rows: np.ndarray, width: int, padding: int, fill_value: int
    ) -> np.ndarray:
        """Return the low bytes of each text's code points as a column, padded at both ends."""
        lengths = self.lengths[rows].astype(np.min_scalar_type(width))
        max_length = int(lengths.max())
        columns = np.full((width + 2 * padding, len(rows)), fill_value, dtype=np.uint8)
        in_bounds = np.arange(max_length, dtype=lengths.dtype)[:, None] < lengths
        low_bytes = self._windows[self.starts[rows], :max_length].T
        np.copyto(columns[padding : padding + max_length], low_bytes, where=in_bounds)
        return columns
