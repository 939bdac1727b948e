"""Decision lists learned by sequential covering, with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

Features = Mapping[str, np.ndarray]


class Threshold(NamedTuple):
    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.value) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctions of thresholds. Rows matching any rule get the non-default label."""

    rules: tuple[tuple[Threshold, ...], ...]
    default: bool

    @property
    def conditions(self) -> list[str]:
        """The rules as SQL predicates, which double as human-readable descriptions."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_match(self) -> Column:
        """Return the text of the first rule that matches each row, or null if none does."""
        matches = (when(expr(condition), condition) for condition in self.conditions)
        return coalesce(*matches, lit(None).cast("string"))

    def verdict(self) -> Column:
        return when(self.first_match().isNull(), self.default).otherwise(
            not self.default
        )


def learn_decision_list(
    features: Features, labels: np.ndarray, min_cover: int = 4
) -> DecisionList:
    """Learn rules for the minority class of binary labels from numeric features without NaN.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third.
    Training stops at the first rule that does not exceed 50% precision on the pruning set, or that
    covers fewer than ``min_cover`` minority rows. The rows must be in random order. The default
    label is true if the input is empty or the classes are tied.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    uncovered, rules = np.ones(len(labels), bool), []
    while (uncovered & is_target).any():
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (is_target, ~is_target):
            prune_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        rule = _prune_rule(
            _grow_rule(features, is_target, uncovered & ~prune_mask),
            features,
            is_target,
            prune_mask,
        )
        covered = _coverage_mask(rule, features, uncovered)
        if (
            not rule
            or _net_coverage(covered & prune_mask, is_target) <= 0
            or is_target[covered].sum() < min_cover
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules), default)


def _coverage_mask(
    rule: Sequence[Threshold], features: Features, mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(threshold.holds(features) for threshold in rule)]
    )


def _net_coverage(mask: np.ndarray, is_target: np.ndarray) -> int:
    return int(is_target[mask].sum() - (~is_target[mask]).sum())


def _grow_rule(
    features: Features, is_target: np.ndarray, mask: np.ndarray
) -> tuple[Threshold, ...]:
    """Greedily add the threshold with the highest FOIL gain until none has a positive gain."""
    rule = ()
    while True:
        splits = (
            _best_split(name, values[mask], is_target[mask])
            for name, values in features.items()
        )
        gain, threshold = max(splits, key=lambda split: split[0])
        if gain <= 0:
            return rule
        rule, mask = (*rule, threshold), mask & threshold.holds(features)


def _best_split(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Threshold | None]:
    """Return the highest FOIL gain for one feature and the threshold that achieves it."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return 0.0, None
    n_below, n_pos_below = (
        np.cumsum(np.bincount(inverse, w))[:-1] for w in (None, is_target)
    )
    n_rows = np.stack([n_below, len(values) - n_below])
    n_pos = np.stack([n_pos_below, is_target.sum() - n_pos_below])
    gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_rows / is_target.mean())
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, split_idx], Threshold(
        name, bool(above), _round_between(*distinct[split_idx : split_idx + 2])
    )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 15))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4),
        float(low),
    )


def _prune_rule(
    rule: tuple[Threshold, ...],
    features: Features,
    is_target: np.ndarray,
    mask: np.ndarray,
) -> tuple[Threshold, ...]:
    """Return the shortest rule prefix with the highest net coverage on the held-out rows."""
    prefixes = (rule[: n + 1] for n in range(len(rule)))
    return max(
        prefixes,
        key=lambda r: _net_coverage(_coverage_mask(r, features, mask), is_target),
        default=(),
    )
