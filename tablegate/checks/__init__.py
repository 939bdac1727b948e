"""The nine standard checks. A check is a function that builds rules from a dataset and a rulebook.

Checks skip rules whose columns are missing from the dataset; the schema check reports those columns.
"""

from collections.abc import Callable, Iterable

from tablegate.checks import (
    coherence,
    constraints,
    geospatial,
    parsing,
    perf,
    reproducibility,
    schema,
    uniqueness,
    vocab,
)
from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import Rule
from tablegate.rulebook import Rulebook

Check = Callable[[Dataset, Rulebook], Iterable[Rule]]

STANDARD_CHECKS: dict[str, Check] = {
    "schema": schema.rules,
    "parsing": parsing.rules,
    "constraints": constraints.rules,
    "vocab": vocab.rules,
    "coherence": coherence.rules,
    "geospatial": geospatial.rules,
    "uniqueness": uniqueness.rules,
    "reproducibility": reproducibility.rules,
    "perf": perf.rules,
}

# Checks that depend only on cell values.
CONTENT_CHECKS = (
    "parsing",
    "constraints",
    "vocab",
    "coherence",
    "geospatial",
    "uniqueness",
)
