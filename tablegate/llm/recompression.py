"""Recompression (Jeż, 2016): locally consistent parsing of word sequences.

Each round replaces either runs of one symbol, or pairs of a "left" and a "right" symbol, with new
symbols. A symbol's id is a hash of what it replaces, and one bit of the id marks it as left or
right, so all tasks agree on both without a shared dictionary. Each symbol also tracks its
*context*: the range of words that determined it. The same words always produce the same symbol.

A shared symbol therefore identifies passages that may be equal. Equality is verified by
recompressing each passage independently down to a single root symbol.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from tablegate.llm.words import GOLDEN, mix64, ranges

# Run compression widens every context on both sides, so it happens only once per phase.
_ROUNDS_PER_PHASE = 7
_PASSAGE_BATCH_SIZE = 8_192


class Symbols(NamedTuple):
    """A symbol sequence: each has an id (``name``), a length and a context of words [since, until)."""

    name: np.ndarray
    n_words: np.ndarray
    since: np.ndarray
    until: np.ndarray


def find_anchors(word_ids: np.ndarray, window: int) -> np.ndarray:
    """For each word, find the top-ranked symbol whose context fits in the window starting there.

    The result depends only on those ``window`` words, so equal windows always have the same anchor.
    Longer symbols rank higher, up to a quarter of the window, because they are less likely to recur
    by chance. Ties go to the narrower context, which lets more adjacent windows share the anchor.
    """
    # A context that extends past either end includes padding, so it fits in no real window.
    padded = np.pad(word_ids, window)
    positions = np.arange(len(padded), dtype=np.int32)
    level, candidates = (
        Symbols(padded, np.ones_like(positions), positions, positions + 1),
        [],
    )
    # Each round of pair compression increases the average symbol length by a third.
    for round_idx in range(int(np.log(window) / np.log(4 / 3)) + 1):
        is_run_round = round_idx % _ROUNDS_PER_PHASE == 0
        level, new_idx = (
            _compress_runs(level) if is_run_round else _compress_pairs(level, round_idx)
        )
        new_idx = new_idx[level.until[new_idx] - level.since[new_idx] <= window]
        candidates.append([field[new_idx] for field in level])

    symbols = Symbols(*map(np.concatenate, zip(*candidates)))
    slack = window - (symbols.until - symbols.since)
    score = np.minimum(symbols.n_words, -(-window // 4)) * window + slack
    score_bits = (window * window).bit_length()
    ranks = score.astype(np.uint64) << 64 - score_bits | symbols.name >> score_bits
    best_ranks = _max_covering_value(
        symbols.until - window, symbols.since + 1, ranks, len(padded)
    )
    return np.maximum(best_ranks, padded >> score_bits)[window:-window]


def root_symbols(
    word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Recompress each passage, given by its start and size in words, to a single root symbol."""
    roots = np.zeros(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _PASSAGE_BATCH_SIZE):
        pending = np.arange(
            batch_start, min(batch_start + _PASSAGE_BATCH_SIZE, len(starts))
        )
        symbols = word_ids[ranges(starts[pending], sizes[pending])]
        has_next = np.ones(len(symbols), bool)
        has_next[np.cumsum(sizes[pending]) - 1] = False
        for round_idx in count():
            if round_idx % _ROUNDS_PER_PHASE:
                is_left = (
                    symbols * (mix64(np.array([round_idx], np.uint64)) | 1) >= 2**63
                )
                merge_with_next = is_left[:-1] & ~is_left[1:]
            else:
                is_root = ~has_next & np.append(True, ~has_next[:-1])
                is_done = is_root[~has_next]
                roots[pending[is_done]] = symbols[is_root]
                if is_done.all():
                    break
                pending = pending[~is_done]
                symbols = symbols[~is_root]
                has_next = has_next[~is_root]
                merge_with_next = symbols[1:] == symbols[:-1]
            heads, tails = _group_bounds(merge_with_next & has_next[:-1])
            symbols = _assign_symbol_ids(symbols, heads, tails)[0]
            has_next = has_next[tails]
    return roots


def _compress_runs(level: Symbols) -> tuple[Symbols, np.ndarray]:
    heads, tails = _group_bounds(level.name[1:] == level.name[:-1])
    return _build_next_level(level, heads, tails, heads - 1, tails + 1)


def _compress_pairs(level: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    is_left = level.name & np.uint64(1 << bit) != 0
    heads, tails = _group_bounds(is_left[:-1] & ~is_left[1:])
    # An unpaired symbol depends on the neighbour it could have merged with, so its context
    # includes that neighbour.
    return _build_next_level(
        level, heads, tails, heads - ~is_left[heads], tails + is_left[tails]
    )


def _group_bounds(merge_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last symbol in each group."""
    boundaries = np.flatnonzero(np.concatenate([[True], ~merge_with_next, [True]]))
    return boundaries[:-1], boundaries[1:] - 1


def _build_next_level(
    level: Symbols,
    heads: np.ndarray,
    tails: np.ndarray,
    context_first: np.ndarray,
    context_last: np.ndarray,
) -> tuple[Symbols, np.ndarray]:
    """Return the next level and the indices of its newly created symbols."""
    symbol_ids, new_idx = _assign_symbol_ids(level.name, heads, tails)
    n_words = level.n_words[heads]
    n_words[new_idx] += (tails[new_idx] - heads[new_idx]) * level.n_words[
        tails[new_idx]
    ]
    context_start = level.since.take(context_first, mode="clip")
    context_stop = level.until.take(context_last, mode="clip")
    return Symbols(symbol_ids, n_words, context_start, context_stop), new_idx


def _assign_symbol_ids(
    symbol_ids: np.ndarray, heads: np.ndarray, tails: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of each run, pair or single symbol, and the indices of the new ids."""
    new_idx = np.flatnonzero(tails > heads)
    head = heads[new_idx]
    tail = tails[new_idx]
    group_ids = symbol_ids[heads]
    group_ids[new_idx] = mix64(
        symbol_ids[head] * GOLDEN + symbol_ids[tail] + (tail - head).view(np.uint64)
    )
    return group_ids, new_idx


def _max_covering_value(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, n: int
) -> np.ndarray:
    """For each of n positions, return the largest value whose range [start, stop) covers it, or 0.

    As in a sparse table, each range is split into two overlapping power-of-two blocks. Values are
    then propagated down by repeatedly halving the blocks.
    """
    max_values = np.zeros(n, np.uint64)
    powers = np.frexp(stops - starts)[1] - 1
    for power in range(powers.max(initial=0), -1, -1):
        range_idx = np.flatnonzero(powers == power)
        block_size = 2**power
        np.maximum.at(max_values, starts[range_idx], values[range_idx])
        np.maximum.at(max_values, stops[range_idx] - block_size, values[range_idx])
        if half := block_size // 2:
            max_values[half:] = np.maximum(max_values[half:], max_values[:-half])
    return max_values
