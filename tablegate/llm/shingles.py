"""Word shingling, MinHash signatures, and exact Jaccard similarity computed within one task."""

from fractions import Fraction

import numpy as np
import xxhash

from tablegate.llm.words import GOLDEN, Words, mix64, ranges

N_TOKENS = 64
N_PLANES = 4
SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, tokens array<int>, planes array<bigint>"
)

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = (
    mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64) * GOLDEN).astype(np.uint32) | 1
)
_MAX_MATRIX_CELLS = 2**22


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``size`` words yields one shingle,
    and a text with no words yields none.
    """
    words = Words([text.lower() for text in texts])
    shingle_sizes = np.minimum(words.counts, size)
    counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    hashes = words.fingerprints(
        ranges(words.first, counts), np.repeat(shingle_sizes, counts)
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sorted_hashes
    ]


def sketch(size: int, texts: list[bytes]) -> list[tuple]:
    """Return the shingle count, shingle set digest, MinHash tokens and bit planes of each text.

    The planes pack the low bits of the mixed tokens into 64-bit integers. Two sets match on any
    given token with a probability equal to their Jaccard similarity.
    """
    sets = shingle_sets(texts, size)
    counts = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    tokens = np.zeros((len(sets), N_TOKENS), np.uint32)
    non_empty = counts > 0
    for i, multiplier in enumerate(_PERMUTATIONS):
        tokens[non_empty, i] = np.minimum.reduceat(
            shingles * multiplier, starts[non_empty]
        )
    bits = (
        mix64(tokens.astype(np.uint64))[:, None]
        >> np.arange(N_PLANES, dtype=np.uint64)[:, None]
    )
    planes = np.packbits(bits & 1 == 1, axis=2).view(np.int64)[:, :, 0]
    digests = map(xxhash.xxh3_128_digest, sets)
    return list(zip(counts, digests, tokens.view(np.int32), planes))


def find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices i < j of set pairs with exact Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    equals_previous = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = np.repeat(np.arange(len(sets)), sizes)[order][is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    # Get intersection sizes by multiplying the incidence matrix by its transpose, in column blocks.
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    block_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros(
            (len(sets), min(block_size, n_columns - start)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return np.nonzero(
        np.triu(intersection * threshold.denominator >= union * threshold.numerator, 1)
    )
