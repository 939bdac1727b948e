"""Plan sequence packing from a histogram of piece lengths.

Enumerates patterns of a few pieces that fill a sequence, then uses non-negative least squares
(NNLS) to fit repeat counts that cover the histogram (Krell et al., "Efficient sequence packing
without cross-contamination", 2021). Lengths are bucketed into classes to keep the problem small
for long sequences, and each fitted pattern is then filled with pieces of exact lengths.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

_N_LENGTH_CLASSES = 64


class Layout(NamedTuple):
    """A packing layout for ``repeats`` sequences, with ``pieces`` mapping length to piece count."""

    pieces: Counter
    repeats: int


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, max_pieces: int = 4
) -> list[Layout]:
    """Return layouts that exactly cover a histogram of lengths from 1 to ``capacity``.

    Fitted patterns are applied first. Pieces left over by rounding, or too short for patterns of
    ``max_pieces``, are packed greedily, longest first, filling each gap with the best fit. Runtime
    and the number of layouts depend on the number of distinct lengths, not on their counts.
    """
    unassigned = _UnassignedPieces(histogram, capacity)
    layouts = []
    for pattern, repeats in fit_patterns(histogram, capacity, max_pieces):
        while repeats and (layout := unassigned.take(pattern, repeats)):
            layouts.append(layout)
            repeats -= layout.repeats
    while layout := unassigned.take((), sum(histogram.values())):
        layouts.append(layout)
    return layouts


def fit_patterns(
    histogram: Mapping[int, int], capacity: int, max_pieces: int
) -> list[tuple[tuple[int, ...], int]]:
    """Fit length-class patterns to the histogram and return nonzero (pattern, repeats) pairs."""
    class_counts = Counter()
    for length, count in histogram.items():
        class_counts[_length_class(length, capacity)] += count
    classes = sorted(class_counts.keys() - {0}, reverse=True)
    if not (
        patterns := list(_enumerate_patterns(_N_LENGTH_CLASSES, classes, max_pieces))
    ):
        return []
    matrix = np.array(
        [[pattern.count(size) for pattern in patterns] for size in classes], float
    )
    # Weight residuals by length, since a leftover piece takes space in proportion to its length.
    weights = np.array(classes, float)
    target = np.array([class_counts[size] for size in classes], float)
    repeats = non_negative_least_squares(
        matrix * weights[:, None], target * weights
    ).round()
    return [(pattern, int(n)) for pattern, n in zip(patterns, repeats) if n]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise |matrix @ x - target| for x >= 0 using the Lawson-Hanson active-set method."""
    x = np.zeros(matrix.shape[1])
    norms = np.linalg.norm(matrix, axis=0)
    tolerance = 1e-10 * np.linalg.norm(target)
    for _ in range(30 * len(target)):
        slopes = np.where(x > 0, 0, (target - matrix @ x) @ matrix / norms)
        if slopes.max() <= tolerance:
            break
        free = np.append(np.flatnonzero(x), slopes.argmax())
        while (optimum := np.linalg.lstsq(matrix[:, free], target)[0]).min() < 0:
            # Step towards the unconstrained optimum until the first variable reaches zero.
            negative = np.flatnonzero(optimum < 0)
            steps = x[free[negative]] / (x[free[negative]] - optimum[negative])
            x[free] = np.maximum(x[free] + steps.min() * (optimum - x[free]), 0)
            x[free[negative[steps.argmin()]]] = 0
            free = np.delete(free, negative[steps.argmin()])
        x[free] = optimum
    return x


def _length_class(length: int, capacity: int) -> int:
    return round(length * _N_LENGTH_CLASSES / capacity)


def _enumerate_patterns(
    remaining: int, classes: Sequence[int], max_pieces: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending patterns that sum to ``remaining``. ``classes`` must be descending."""
    for index, size in enumerate(classes):
        if size == remaining:
            yield (size,)
        elif size < remaining <= size * max_pieces:
            for rest in _enumerate_patterns(
                remaining - size, classes[index:], max_pieces - 1
            ):
                yield size, *rest


class _UnassignedPieces:
    """Tracks the pieces not yet assigned to a layout."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._counts = dict(histogram)
        self._lengths = sorted(histogram)
        self._capacity = capacity

    def take(self, classes: Sequence[int], max_repeats: int) -> Layout | None:
        """Allocate a layout with one piece per class, filling the remaining space by best fit.

        The layout repeats as often as the unassigned pieces allow, up to ``max_repeats``.
        """
        pieces, remaining = Counter(), self._capacity
        class_lengths = [self._members(length_class) for length_class in classes]
        if not all(class_lengths):
            return None
        # Pick the longest piece that leaves space for the shortest piece of each remaining class.
        reserved = sum(lengths[0] for lengths in class_lengths)
        for lengths in class_lengths:
            reserved -= lengths[0]
            if not (length := self._best_fit(lengths, remaining - reserved, pieces)):
                return None
            pieces[length] += 1
            remaining -= length
        while length := self._best_fit(self._lengths, remaining, pieces):
            n_pieces = min(remaining // length, self._counts[length] - pieces[length])
            pieces[length] += n_pieces
            remaining -= n_pieces * length
        if not pieces:
            return None

        repeats = min(
            max_repeats, *(self._counts[length] // n for length, n in pieces.items())
        )
        for length, n_pieces in pieces.items():
            self._counts[length] -= n_pieces * repeats
            if not self._counts[length]:
                del self._lengths[bisect_right(self._lengths, length) - 1]
        return Layout(pieces, repeats)

    def _members(self, length_class: int) -> list[int]:
        key = partial(_length_class, capacity=self._capacity)
        start, end = (
            find(self._lengths, length_class, key=key)
            for find in (bisect_left, bisect_right)
        )
        return self._lengths[start:end]

    def _best_fit(
        self, lengths: Sequence[int], max_length: int, allocated: Counter
    ) -> int | None:
        """Return the longest length that fits and has pieces left. ``lengths`` must be ascending."""
        candidates = (
            lengths[index]
            for index in reversed(range(bisect_right(lengths, max_length)))
        )
        return next(
            (
                length
                for length in candidates
                if self._counts[length] > allocated[length]
            ),
            None,
        )
