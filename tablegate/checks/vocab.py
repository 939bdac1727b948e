"""Vocabulary check: validate that columns with a controlled vocabulary use only allowed values."""

from collections.abc import Iterator
from functools import partial

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import Grade, RowRule, Rule
from tablegate.functions.text import trimmed
from tablegate.operators.vocabulary import is_invalid, looked_up
from tablegate.rulebook import Rulebook

_MAX_REPORTED_ENTRIES = 10


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    for vocabulary in rulebook.vocabularies:
        if vocabulary.column_name in data.text_columns:
            value = trimmed(vocabulary.column_name)
            yield RowRule(
                name=f"vocab_{vocabulary.column_name}",
                grades=[Grade.of(vocabulary.severity)],
                message="{n} values are not in the vocabulary",
                column=vocabulary.column_name,
                broken=is_invalid(value, vocabulary),
                value=value,
                samples=50,
                expected=vocabulary.allowed[:_MAX_REPORTED_ENTRIES],
                prepare=partial(looked_up, value=value, vocabulary=vocabulary),
            )
