"""Find the minimum-cost edits that make conversation turns alternate, using sequence alignment.

Role initials must match ``(s?(ua)+)?``. The turns are aligned against the valid strings of each
possible length (Wagner and Fischer, 1974). The best cost so far prunes both the candidate lengths
and the band of diagonals to compute (Ukkonen, 1985).

An *audit* is an edit script with one letter per edit: D (delete), I (insert), K (keep) or R
(reassign the role). Ties on cost go to the lexicographically smallest script.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
TRUNCATION_COST = 1

# A *shape* encodes each turn as one letter: its role initial (s, u or a) or else OTHER_ROLE,
# uppercased if the turn is truncated. A turn that must be deleted is encoded as DOOMED instead.
OTHER_ROLE, DOOMED = "o", "-"

# The state between turns is the previous role initial, START if there is none, or END at the end.
START, END = "^", "$"
_STATES = START + "sua"

# Each step off the diagonal costs at least this much more than keeping the turn.
_GAP_COST = min(COSTS["I"], COSTS["D"] - TRUNCATION_COST)


class Alignment(NamedTuple):
    """An alignment result. ``cost`` excludes the fixed cost of forced deletions and truncations."""

    cost: int
    audit: str
    target: str


class Route(NamedTuple):
    """The best path through turn segments. ``states`` holds the state at every segment boundary."""

    states: str
    cost: int


@lru_cache(2**12)
def edits(
    shape: str, before: str = START, after: str = END
) -> list[tuple[int | None, str, str]]:
    """Return (turn index, operation, resulting role initial) per edit. Inserts have no index."""
    best = _find_min_cost_alignment(shape.replace(DOOMED, ""), before, after)
    steps = []
    initials = iter(best.target)
    turn_idx = 0
    for op in best.audit + END:
        # Deletes sort before inserts, so emit forced deletions as early as possible.
        while shape[turn_idx : turn_idx + 1] == DOOMED:
            steps.append((turn_idx, "D", ""))
            turn_idx += 1
        if op != END:
            initial = "" if op == "D" else next(initials)
            steps.append((None if op == "I" else turn_idx, op, initial))
            turn_idx += op != "I"
    return steps


def routes(shape: str, is_last: bool) -> list[Route]:
    """Return the routes through one segment of a longer conversation, sorted by edit script.

    Only the last segment may end with an insert, so a segment's edit scripts are prefix-free.
    Comparing whole scripts is therefore equivalent to comparing them segment by segment.
    """
    turns = shape.replace(DOOMED, "")
    pairs = (
        before + after for before in _STATES for after in (END if is_last else _STATES)
    )
    candidates = [
        (best.audit, pair, best.cost)
        for pair in pairs
        if (best := _find_min_cost_alignment(turns, *pair))
    ]
    return [Route(pair, cost) for _, pair, cost in sorted(candidates)]


def chain_routes(segments: Sequence[Sequence[Route]]) -> list[Route]:
    """Combine the routes of consecutive segments, keeping them sorted by edit script."""
    chained = [Route(state, 0) for state in _STATES]
    for segment in segments:
        extended = [
            Route(head.states + tail.states[-1], head.cost + tail.cost)
            for head in chained
            for tail in segment
            if head.states[-1] == tail.states[0]
        ]
        best = {}
        for route in sorted(extended, key=lambda route: route.cost):
            best.setdefault((route.states[0], route.states[-1]), route)
        chained = [
            route
            for route in extended
            if best[route.states[0], route.states[-1]] is route
        ]
    return chained


def _find_min_cost_alignment(turns: str, before: str, after: str) -> Alignment | None:
    """Double the cost bound until a target aligns, then tighten it to the best cost found."""
    best, bound = None, _GAP_COST
    while best is None and bound <= COSTS["D"] * len(turns) + 2 * COSTS["I"]:
        bound *= 2
        for target in _candidate_targets(turns, before, after, bound // _GAP_COST):
            if alignment := _align_to_target(
                turns, target, bound, may_append=after == END
            ):
                best = min(best or alignment, alignment)
                bound = best.cost
    return best


def _candidate_targets(
    turns: str, before: str, after: str, max_gap: int
) -> Iterator[str]:
    """Yield valid role strings between two states, with lengths within ``max_gap`` of ``turns``."""
    alternating = ("au" if before == "u" else "ua") * (len(turns) + max_gap)
    templates = [alternating] + (["s" + alternating] if before == START else [])
    end_states = (START, "a") if after == END else (after,)
    for gap in sorted(range(-min(max_gap, len(turns)), max_gap + 1), key=abs):
        targets = dict.fromkeys(template[: len(turns) + gap] for template in templates)
        for target in (
            candidate for candidate in targets if (before + candidate)[-1] in end_states
        ):
            if not target.startswith("s") or "s" in turns.lower():
                yield target


def _align_to_target(
    turns: str, target: str, bound: int, may_append: bool
) -> Alignment | None:
    """Return the lexicographically first minimum-cost alignment, or None if over ``bound``."""
    n, gap = len(turns), len(target) - len(turns)
    if (margin := (bound // _GAP_COST - abs(gap)) // 2) < 0:
        return None

    def iter_transitions(i: int, j: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
        if i < n:
            yield "D", COSTS["D"] - TRUNCATION_COST * turns[i].isupper(), (i + 1, j)
        if j < len(target):
            if target[j] != "s" and (i < n or may_append):
                yield "I", COSTS["I"], (i, j + 1)
            if i < n and turns[i].lower() == target[j]:
                yield "K", COSTS["K"], (i + 1, j + 1)
            elif i < n and target[j] != "s":
                yield "R", COSTS["R"], (i + 1, j + 1)

    # Fill the DP table backwards so that the traceback can choose operations from left to right.
    table = {(n, len(target)): (0, "", None)}
    for i in range(n, -1, -1):
        band = range(
            max(i + min(gap, 0) - margin, 0), min(i + max(gap, 0) + margin, n + gap) + 1
        )
        for j in reversed(band):
            candidates = (
                (table[dst][0] + cost, op, dst)
                for op, cost, dst in iter_transitions(i, j)
                if dst in table
            )
            if (best := min(candidates, default=(math.inf,)))[0] + _GAP_COST * abs(
                j - i
            ) <= bound:
                table[i, j] = best
    if (cell := (0, 0)) not in table:
        return None
    ops = []
    while cell:
        _, op, cell = table[cell]
        ops.append(op)
    return Alignment(table[0, 0][0], "".join(ops), target)
