"""Uniqueness check: detect duplicate single-column and composite keys."""

from collections.abc import Iterator

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when, zeroifnull

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import (
    ALWAYS_INFO_GRADE,
    INFO_GRADE,
    Grade,
    Key,
    KeyRule,
    Rule,
)
from tablegate.functions.numbers import normalize_floats
from tablegate.functions.text import without_white_space
from tablegate.rulebook import Rulebook

DUPLICATE_GRADES = (
    Grade("error", "BLOCKER", above_share=0.05),
    Grade("error", "MAJOR", above_share=0.01),
    Grade("error", "MINOR"),
)


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    if data.has(rulebook.settings.code_column):
        yield from _column_uniqueness_rules(data, rulebook.settings.code_column)
    for key_cols in rulebook.settings.extra_keys:
        if not data.has(*key_cols):
            continue
        if len(key_cols) == 1:
            yield from _column_uniqueness_rules(
                data, key_cols[0], suffix=f":{key_cols[0]}"
            )
        else:
            yield KeyRule.repeats(
                Key(
                    [normalize_floats(data.fields[name]) for name in key_cols],
                    applies=lit(True),
                ),
                name="key_repeated:" + "+".join(key_cols),
                grades=[Grade("error", "MAJOR")],
                message="{n} rows share this combination of columns with another row",
                needs=key_cols,
                samples=50,
            )


def _column_uniqueness_rules(
    data: Dataset, key_col: str, suffix: str = ""
) -> Iterator[Rule]:
    """Yield three rules, exactly one of which fires: the key is duplicated, unique or always missing."""
    key = Key(
        [without_white_space(data.text(key_col))], applies=~data.is_missing(key_col)
    )
    yield KeyRule.repeats(
        key,
        name=f"key_repeated{suffix}",
        grades=DUPLICATE_GRADES,
        message="{n} rows share their key with another row",
        column=key_col,
        samples=50,
    )
    yield KeyRule(
        name=f"key_unique{suffix}",
        grades=[INFO_GRADE],
        message="all {n} keys are different",
        column=key_col,
        key=key,
        aggregate=when(F.max("n_holders") == 1, F.sum("n_holders")),
    )
    yield KeyRule(
        name=f"key_empty{suffix}",
        grades=[ALWAYS_INFO_GRADE],
        message="no row has a key",
        column=key_col,
        key=key,
        aggregate=when(zeroifnull(F.sum("n_holders")) == 0, 0),
    )
