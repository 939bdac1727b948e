"""Check code, phone and other declared formats, missing-value rates and numeric ranges."""

from collections.abc import Iterator
from dataclasses import replace

from tablegate.checks.dataset import Dataset
from tablegate.checks.formats import format_rule
from tablegate.checks.rules import INFO_GRADE, Grade, RowRule, Rule
from tablegate.functions.text import clean_code, is_blank, matches_at_start, trimmed
from tablegate.rulebook import Rulebook, Settings


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    settings = rulebook.settings
    if data.has(settings.code_column):
        yield from _code_rules(data, settings)
    if data.has(settings.phone_column):
        yield from _phone_rules(data, settings)
    for field_rule in settings.formats:
        if field_rule.column_name in data.text_columns:
            yield format_rule(data, field_rule)
    for name, max_missing_rate in settings.max_missing.items():
        if data.has(name):
            severity = settings.missing_severities.get(name, "INFO")
            yield RowRule(
                name=f"missing_{name}",
                grades=[replace(Grade.of(severity), above_share=max_missing_rate)],
                message=f"{{n}} values are missing, which is over {max_missing_rate:.1%} of the rows",
                column=name,
                broken=data.is_missing(name),
            )
    for name, (low, high) in settings.ranges.items():
        if data.has(name):
            is_in_range = data.number(name).between(low, high).eqNullSafe(True)
            yield RowRule(
                name=f"range_{name}",
                grades=[Grade("error", "MAJOR")],
                message="{n} values are no number in the declared range",
                column=name,
                broken=~data.is_missing(name) & ~is_in_range,
                samples=50,
                expected=[str(low), str(high)],
            )


def _code_rules(data: Dataset, settings: Settings) -> Iterator[Rule]:
    code = data.text(settings.code_column)
    is_placeholder = code.isin(list(settings.code_placeholders))
    cleaned_code = clean_code(code, settings.code_strip_chars)
    # Report malformed codes as at least a warning, regardless of the configured severity.
    channel = (
        "error" if Grade.of(settings.code_severity).channel == "error" else "warning"
    )
    yield RowRule(
        name="code_format",
        grades=[Grade(channel, settings.code_severity)],
        message="{n} codes do not have the expected format",
        column=settings.code_column,
        broken=~is_placeholder & ~matches_at_start(cleaned_code, settings.code_pattern),
        value=code,
        samples=50,
        expected=[settings.code_pattern],
    )
    yield RowRule(
        name="code_special",
        grades=[INFO_GRADE],
        message="{n} codes are an accepted placeholder",
        column=settings.code_column,
        broken=is_placeholder,
        samples=20,
    )


def _phone_rules(data: Dataset, settings: Settings) -> Iterator[Rule]:
    phone = trimmed(data.text(settings.phone_column))
    is_exempt = phone.isin("", *settings.phone_placeholders)
    yield RowRule(
        name="phone_format",
        grades=[Grade("warning", "MINOR")],
        message="{n} phone numbers do not have the expected format",
        column=settings.phone_column,
        broken=~matches_at_start(phone, settings.phone_pattern) & ~is_exempt,
        value=phone,
        samples=30,
        expected=[settings.phone_pattern],
    )
    yield RowRule(
        name="phone_empty",
        grades=[INFO_GRADE],
        message="{n} rows have no phone number",
        column=settings.phone_column,
        broken=is_blank(data.text(settings.phone_column)),
        samples=20,
    )
