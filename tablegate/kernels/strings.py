"""Blocking keys for string similarity joins, and exact scoring of candidate pairs."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tablegate.kernels.ragged import SKETCH_BITS, Texts, positions_in_runs, ranges

SIGNATURES_TYPE = (
    "struct<sketch_low: bigint, sketch_high: bigint, signatures: array<bigint>>"
)

# At this level and above, edits can affect nearly every character class in a text, so no view of
# it is reliable. These long texts use q-gram signatures instead.
LONG_LEVEL = 8

N_CHAR_CLASSES = 64

_HASH_BATCH_SIZE = 2**15
_MAX_GRAM = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EditBudget:
    """The maximum edit distance between two texts whose similarity is at least ``1 - slack``.

    ``slack`` is a fraction of the combined length, or of the longer length if ``substitutes`` is
    set (a substitution counts as one edit). A pair's level is ``slack`` times its mean or longer
    length respectively, rounded down. From ``LONG_LEVEL`` up, it is truncated to two significant
    bits.
    """

    slack: Fraction
    substitutes: bool

    def edits(self, lengths_a: np.ndarray, lengths_b: np.ndarray) -> np.ndarray:
        length = (
            np.maximum(lengths_a, lengths_b)
            if self.substitutes
            else lengths_a + lengths_b
        )
        return (length * float(self.slack) + 1e-6).astype(np.int64)

    def allows(
        self, lengths_a: np.ndarray, lengths_b: np.ndarray, indels: np.ndarray
    ) -> np.ndarray:
        """Return whether pairs at least ``indels`` insertions and deletions apart can be similar."""
        edits = self.edits(lengths_a, lengths_b)
        len_diff = np.abs(lengths_a - lengths_b)
        return (len_diff <= edits) & (
            indels <= (2 * edits - len_diff if self.substitutes else edits)
        )

    def levels(self, length: int) -> list[int]:
        """Return the possible levels of a similar pair that includes a text of this length."""
        min_length = length if self.substitutes else length / (1 + self.slack)
        exact = range(
            int(self.slack * min_length),
            int(self.slack * length / (1 - self.slack)) + 1,
        )
        return sorted(
            {n if n < LONG_LEVEL else n & (3 << n.bit_length() - 2) for n in exact}
        )

    def indels(self, level: int) -> int:
        """Return the maximum indel distance of a similar pair at a level below ``LONG_LEVEL``."""
        return 2 * level + (not self.substitutes)

    def shared_grams(self, level: int) -> tuple[int, int]:
        """Return a q that leaves at least 25% of q-grams unedited, and a pair's minimum overlap."""

        def unedited_fraction(q: int) -> Fraction:
            return 1 - self.slack * (q if self.substitutes else 2 * q - 1)

        q = max(
            (q for q in range(2, _MAX_GRAM + 1) if unedited_fraction(q) >= 0.25),
            default=1,
        )
        return q, math.ceil(level / self.slack * unedited_fraction(q)) - (q - 1)


class Alphabet:
    """Maps characters to 64 classes and builds views that tolerate a given number of edits.

    A view is a set of classes; projecting a text onto it keeps only characters of those classes.
    The views for r edits are built so that any r classes are all absent from at least one view.
    Two texts that are r insertions and deletions apart therefore have the same projection onto
    that view (Pagh, "Locality-sensitive hashing without false negatives", 2016). ``counts`` is only
    used to balance the views: the guarantee holds for any counts.
    """

    def __init__(self, counts: Mapping[str, int]):
        most_common = sorted(counts, key=lambda char: (-counts[char], char))[
            :N_CHAR_CLASSES
        ]
        self._ranks = {ord(char): rank for rank, char in enumerate(most_common)}
        weights = np.ones(N_CHAR_CLASSES)
        weights[: len(most_common)] += [counts[char] for char in most_common]
        self._weights = weights / weights.sum()
        self._views = {}

    def classes(self, code_points: np.ndarray) -> np.ndarray:
        half = N_CHAR_CLASSES // 2
        lookup = (np.arange(code_points.max(initial=0) + 1) % half + half).astype(
            np.uint8
        )
        for code_point, rank in self._ranks.items():
            if code_point < len(lookup):
                lookup[code_point] = rank
        return lookup[code_points]

    def views(self, edits: int, selectivity: int, seed: int) -> np.ndarray:
        """Return a class-by-view mask. Higher selectivity gives more views that keep more text."""
        if (key := (edits, selectivity, seed)) not in self._views:
            self._views[key] = build_balanced_views(self._weights, *key)
        return self._views[key]


def build_balanced_views(
    weights: np.ndarray, edits: int, selectivity: int, seed: int
) -> np.ndarray:
    """Greedily assign each class, heaviest first, the codeword covering the least loaded views."""
    codewords = _covering_code(edits, selectivity)
    jitter = (
        _mix_hashes(np.arange(N_CHAR_CLASSES, dtype=np.uint64) + np.uint64(seed << 8))
        % 100
    )
    loads = np.zeros(codewords.shape[1])
    views = np.zeros((N_CHAR_CLASSES, codewords.shape[1]), dtype=bool)
    for class_id in np.argsort(-weights * (jitter + 50), kind="stable"):
        views[class_id] = codewords[
            np.argmax(np.round(codewords @ np.exp(-25 * loads), 12))
        ]
        loads += weights[class_id] * views[class_id]
    return views


def view_hashes(
    texts: Texts,
    classes: np.ndarray,
    rows: np.ndarray,
    views: np.ndarray,
    dtype: type = np.uint64,
) -> np.ndarray:
    """Hash the projection of each selected text's character ``classes`` onto each view."""
    factors = np.where(views, _HASH_MULTIPLIER, np.uint64(1)).astype(dtype)
    terms = _mix_hashes(np.arange(1, N_CHAR_CLASSES + 1, dtype=np.uint64)).astype(dtype)
    terms = views * terms[:, None]
    seeds = _mix_hashes(
        np.arange(views.shape[1], dtype=np.uint64) + _HASH_MULTIPLIER
    ).astype(dtype)

    result = np.empty((len(rows), len(seeds)), dtype=dtype)
    longest_first = np.argsort(-texts.lengths[rows])
    for batch in np.array_split(longest_first, result.size // _HASH_BATCH_SIZE + 1):
        starts = texts.starts[rows[batch]]
        lengths = texts.lengths[rows[batch]]
        hashes = np.tile(seeds, (len(batch), 1))
        for offset in range(lengths.max(initial=0)):
            class_ids = classes[starts[: np.count_nonzero(lengths > offset)] + offset]
            hashes[: len(class_ids)] *= factors.take(class_ids, axis=0)
            hashes[: len(class_ids)] += terms.take(class_ids, axis=0)
        result[batch] = hashes
    return result


def _covering_code(edits: int, selectivity: int) -> np.ndarray:
    """Build codewords (rows) such that any ``edits`` of them are all zero in some column.

    The ``edits + 1`` dimensions are split into parts. By the pigeonhole principle, some part has
    fewer edited codewords than dimensions, so a non-zero vector of that part is orthogonal to them
    all.
    """
    n_parts = -(-(edits + 1) // selectivity)
    sizes = [len(part) for part in np.array_split(np.arange(edits + 1), n_parts)]
    vectors = [(part, v) for part, size in enumerate(sizes) for v in range(1, 2**size)]
    return np.array(
        [
            [p == q and (v & w).bit_count() % 2 == 1 for q, w in vectors]
            for p, v in vectors
        ]
    )


def level_signatures(texts: pa.Array, budget: EditBudget) -> pa.Array:
    """Return each text's character sketch, with its levels as the coarsest signatures."""
    flat_texts = Texts(texts)
    lengths, length_ids = np.unique(flat_texts.lengths, return_inverse=True)
    levels = pa.array(map(budget.levels, lengths.tolist()), pa.list_(pa.int64()))
    return _to_signature_struct(flat_texts.sketches(), levels.take(length_ids))


class SignatureGenerator:
    """Generates signatures such that every similar pair shares at least one at its level.

    This holds for any selectivity and seed. The sample is only used to estimate character and
    q-gram frequencies.
    """

    def __init__(self, budget: EditBudget, sample: Sequence[str]):
        self.budget = budget
        self._alphabet = Alphabet(Counter("".join(sample)))
        self._sample = pa.array(sample, pa.string())

    def signatures(
        self, texts: pa.Array, levels: np.ndarray, selectivities: np.ndarray, seed: int
    ) -> pa.Array:
        settings = np.column_stack([levels, selectivities])
        groups, group_ids = np.unique(settings, axis=0, return_inverse=True)
        parts = []
        for group_id, (level, selectivity) in enumerate(groups.tolist()):
            group_texts = Texts(texts.filter(group_ids.ravel() == group_id))
            if level < LONG_LEVEL:
                parts.append(self._by_views(group_texts, level, selectivity, seed))
            else:
                parts.append(
                    self._by_grams(group_texts, level, max(2, selectivity // 2), seed)
                )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(group_ids.ravel(), kind="stable"))
        )

    def classes(self, texts: Texts) -> np.ndarray:
        return self._alphabet.classes(texts.code_points)

    def _by_views(
        self, texts: Texts, level: int, selectivity: int, seed: int
    ) -> pa.Array:
        views = self._alphabet.views(self.budget.indels(level), selectivity, seed)
        hashes = view_hashes(
            texts, self.classes(texts), np.arange(len(texts.lengths)), views
        )
        return _to_list_array(hashes.ravel(), np.full(len(hashes), views.shape[1]))

    def _by_grams(self, texts: Texts, level: int, size: int, seed: int) -> pa.Array:
        """Hash every combination of ``size`` of a text's rarer q-grams within the same group.

        The number of groups is small enough that, by the pigeonhole principle, a similar pair
        shares at least ``size`` q-grams in some group.
        """
        q, n_shared = self.budget.shared_grams(level)
        n_dropped = n_shared // 2
        size = min(size, n_shared - n_dropped)
        if size < 2:
            return _to_list_array(
                np.zeros(len(texts.lengths), np.uint64), np.ones_like(texts.lengths)
            )
        n_groups = (n_shared - n_dropped - 1) // (size - 1)
        rows, grams = self._rarer_grams(texts, q, n_dropped, seed)
        groups = rows * n_groups + (grams % np.uint64(n_groups)).astype(np.int64)
        order = np.lexsort((grams, groups))
        grams = grams[order]
        n_following = positions_in_runs(groups[order][::-1])[::-1]

        last_indices = np.arange(len(grams))
        hashes = grams
        for n_remaining in reversed(range(size - 1)):
            n_choices = np.maximum(n_following[last_indices] - n_remaining, 0)
            last_indices = ranges(last_indices + 1, n_choices)
            hashes = hashes.repeat(n_choices) * _HASH_MULTIPLIER + grams[last_indices]
        return _to_list_array(
            hashes, np.bincount(rows[last_indices], minlength=len(texts.lengths))
        )

    def _rarer_grams(
        self, texts: Texts, q: int, n_dropped: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop each text's ``n_dropped`` most frequent q-grams and return the rest with their rows.

        A pair loses at most ``n_dropped`` shared q-grams. Repeated occurrences of a q-gram within
        a text get different hashes.
        """
        sample_grams = np.sort(_hash_qgrams(Texts(self._sample), q)[1])
        rows, grams = _hash_qgrams(texts, q)
        grams = grams[np.lexsort((grams, rows))]
        counts = np.searchsorted(sample_grams, grams, "right") - np.searchsorted(
            sample_grams, grams
        )
        salts = (positions_in_runs(rows, grams) << 8 | seed).astype(np.uint64)
        grams = _mix_hashes(grams * _HASH_MULTIPLIER + salts)
        keep_mask = positions_in_runs(rows) >= n_dropped
        return rows[keep_mask], grams[np.lexsort((grams, -counts, rows))][keep_mask]


def _hash_qgrams(texts: Texts, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each q-gram."""
    counts = np.maximum(texts.lengths - (q - 1), 0)
    starts = ranges(texts.starts, counts)
    grams = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(q):
        grams = grams * _HASH_MULTIPLIER + texts.code_points[starts + offset]
    return np.arange(len(counts)).repeat(counts), grams


def minhash_signatures(texts: pa.Array, n_bands: int, band_size: int) -> pa.Array:
    """Compute trigram MinHash bands and a bit sketch for texts of at least three characters.

    Each bit of two sketches differs with a probability of half the texts' Jaccard distance.
    """
    flat_texts = Texts(texts)
    chars = flat_texts.code_points.astype(np.uint64)
    starts = flat_texts.starts
    trigrams = chars[:-2] << np.uint64(42) | chars[1:-1] << np.uint64(21) | chars[2:]
    cross_boundary = np.concatenate([starts[1:] - 2, starts[1:] - 1])
    hashes = _mix_hashes(np.delete(trigrams, cross_boundary)).astype(np.uint32)
    gram_starts = starts - 2 * np.arange(len(starts))

    n_hashes = max(n_bands * band_size, SKETCH_BITS)
    factors = (
        _mix_hashes(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.array(
        [np.minimum.reduceat(hashes * factor, gram_starts) for factor in factors]
    )
    bands = np.tile(np.arange(n_bands, dtype=np.uint64)[:, None], len(starts))
    for band_row in minhashes[: n_bands * band_size].reshape(band_size, n_bands, -1):
        bands = _mix_hashes(bands * _HASH_MULTIPLIER + band_row)
    bits = (minhashes[-SKETCH_BITS:].T >> 12) & 1
    sketches = (
        np.ascontiguousarray(np.packbits(bits.astype(np.uint8), axis=1))
        .view(np.uint64)
        .T
    )
    return _to_signature_struct(
        sketches, _to_list_array(bands.T.ravel(), np.full(len(starts), n_bands))
    )


def matching_characters(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
    """Count each pair's matching characters using ``SequenceMatcher`` (Ratcliff/Obershelp)."""

    def count_matches(a: str, b: str) -> int:
        blocks = SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
        return sum(block.size for block in blocks)

    pairs = zip(texts_a.to_pylist(), texts_b.to_pylist())
    return pa.array(
        [None if None in pair else count_matches(*pair) for pair in pairs], pa.int32()
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> np.uint64(31)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)


def _to_list_array(hashes: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def _to_signature_struct(
    sketches: np.ndarray, signatures: pa.ListArray
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [*sketches.view(np.int64), signatures],
        ["sketch_low", "sketch_high", "signatures"],
    )
