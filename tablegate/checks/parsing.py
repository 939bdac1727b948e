"""Check strings for parsing issues: whitespace padding, special characters, non-numeric values."""

from collections.abc import Iterator, Sequence

from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    isnotnull,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    struct,
    transform,
)

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import INFO_GRADE, Grade, RowRule, Rule, TableRule
from tablegate.functions.columns import typed_literal
from tablegate.functions.text import (
    is_padded,
    special_character_bits,
    special_character_names,
)
from tablegate.rulebook import Rulebook


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    if columns := sorted(data.string_columns):
        yield _padding_rule(columns)
        yield _special_character_rule(columns)
    for axis, name in (("lat", data.lat), ("lon", data.lon)):
        if name in data.string_columns:
            yield RowRule(
                name=f"non_numeric_{axis}",
                grades=[Grade("error", "MAJOR")],
                message="{n} values are no numbers",
                column=name,
                broken=isnotnull(name) & data.number(name).isNull(),
                value=data.text(name),
                samples=50,
            )


def _padding_rule(columns: Sequence[str]) -> TableRule:
    inputs = {f"_padded_{i}": is_padded(name) for i, name in enumerate(columns)}
    flags_by_column = map_from_arrays(
        typed_literal(columns, "array<string>"), array(*map(bool_or, inputs))
    )
    padded_columns = map_keys(map_filter(flags_by_column, lambda _, padded: padded))
    return TableRule(
        name="padded_text",
        grades=[Grade("warning", "MINOR")],
        message="{n} columns hold text that starts or ends with white space",
        inputs=inputs,
        aggregate=size(padded_columns),
        details=struct(padded_columns.alias("column_names")),
    )


def _special_character_rule(columns: Sequence[str]) -> TableRule:
    inputs = {
        f"_special_{i}": special_character_bits(name) for i, name in enumerate(columns)
    }
    char_names = transform(array(*map(bit_or, inputs)), special_character_names)
    chars_by_column = map_from_arrays(
        typed_literal(columns, "array<string>"), char_names
    )
    affected = map_filter(chars_by_column, lambda _, names: size(names) > 0)
    return TableRule(
        name="special_characters",
        grades=[INFO_GRADE],
        message="{n} columns hold no-break spaces, zero-width spaces or long dashes",
        inputs=inputs,
        aggregate=size(affected),
        details=struct(
            map_keys(affected).alias("column_names"), affected.alias("characters")
        ),
    )
