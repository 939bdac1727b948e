"""Vectorized word tokenization of text batches, with 64-bit hashes that are stable across tasks."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# Odd multipliers from the SplitMix64 generator.
GOLDEN, _STIR, _SHAKE = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _STIR
    values = (values ^ (values >> 27)) * _SHAKE
    return values ^ (values >> 31)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class Words:
    """Whitespace-delimited words of a batch of UTF-8 texts, indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` has ``counts[t]`` words, starting at
    word index ``first[t]``, and begins at ``data[offsets[t]]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        # Separate texts with spaces, and pad so that an 8-byte read from any word stays in bounds.
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])[:-1]
        is_whitespace = (self.data == 32) | (self.data - np.uint8(9) <= 4)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.stops = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first, append=len(self.starts))

    @cached_property
    def names(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.stops - self.starts

        def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            content_hashes = mix64(
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            )
            return mix64(content_hashes + n_remaining.view(np.uint64) * GOLDEN)

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * ranges(np.ones_like(long_words), n_extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            ),
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word n-gram within a text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), ranges(
            self.first, n_windows
        )

    def fingerprints(
        self, start_idx: np.ndarray, size: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return a polynomial rolling hash of the ``size`` word hashes from each start index."""
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) // 8 * 8 + 5
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.names), factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.names * powers)]
        )
        return mix64(
            (prefix_sums[start_idx + size] - prefix_sums[start_idx])
            * inverse_powers[start_idx]
        )
