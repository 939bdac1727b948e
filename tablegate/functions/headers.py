"""Column expressions over file headers, for validating any number of deliveries in one pass.

A header is an ``array<struct<field_name, field_type>>`` listing the file's columns in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tablegate.functions.columns import ColumnOrName, as_column, typed_literal
from tablegate.rulebook import ColumnSpec, get_header_candidates

HEADER_TYPE = "array<struct<field_name: string, field_type: string>>"

# Field types accepted for each expected type. Any other expected type requires an exact match.
COMPATIBLE_TYPES = {
    "string": ["object", "string"],
    "float": ["float64", "float32", "float"],
    "int": ["int64", "int32", "int"],
}

# Candidate names for the coordinate columns, in order of preference.
LAT_NAMES = ("Lat", "lat", "latitude", "Latitude")
LON_NAMES = ("Lon", "lon", "longitude", "Longitude", "Lng", "lng")


def field_names(header: ColumnOrName) -> Column:
    """Return the distinct non-null field names in order, or an empty array for a null header."""
    names = array_except(as_column(header)["field_name"], array(lit(None)))
    return coalesce(names, array())


def named_fields(header: ColumnOrName) -> Column:
    """Drop unnamed fields and deduplicate by name, keeping the first. A null header becomes empty."""
    header, names = as_column(header), field_names(header)
    deduplicated = transform(names, lambda name: _get_field_by_name(header, name))
    return when(size(names) == array_size(header), header).otherwise(deduplicated)


def first_present(names: Column, candidates: Column | Sequence[str]) -> Column:
    """Return the first candidate that appears in ``names``, or null if none does."""
    candidates = (
        candidates
        if isinstance(candidates, Column)
        else typed_literal(candidates, "array<string>")
    )
    return get(F.filter(candidates, lambda name: array_contains(names, name)), 0)


def header_problems(header: ColumnOrName, specs: Sequence[ColumnSpec]) -> Column:
    """Return mismatches between a header and the specs as (rule_name, column_name, detail) structs."""
    header = as_column(header)

    def build_problem(rule_name: Column, column_name: Column, detail: Column) -> Column:
        return struct(
            rule_name.alias("rule_name"),
            column_name.alias("column_name"),
            detail.alias("detail"),
        )

    def check_field(spec: Column, field: Column) -> Column:
        type_matches = array_contains(spec["types"], field["field_type"]).eqNullSafe(
            True
        )
        type_mismatch = build_problem(
            when(~type_matches, "type_differs"), spec["name"], field["field_type"]
        )
        alias = first_present(header["field_name"], spec["aliases"])
        missing_rule = (
            when(alias.isNotNull(), "found_by_alias")
            .when(spec["required"], "required_absent")
            .otherwise("optional_absent")
        )
        return when(
            field.isNull(), build_problem(missing_rule, spec["name"], alias)
        ).otherwise(type_mismatch)

    known_names = typed_literal(
        [name for spec in specs for name in spec.spellings], "array<string>"
    )
    extra_names = sort_array(array_except(field_names(header), known_names))
    unexpected = build_problem(
        lit("unexpected_columns"), lit(""), array_join(extra_names, ",")
    )

    expected = _specs_literal(specs)
    fields = transform(expected, lambda spec: _get_field_by_name(header, spec["name"]))
    problems = zip_with(expected, fields, check_field)
    problems = array_append(problems, when(size(extra_names) > 0, unexpected))
    return F.filter(problems, lambda problem: problem["rule_name"].isNotNull())


def resolved_names(names: Column, specs: Sequence[ColumnSpec]) -> Column:
    """For each missing column, rename its first matching alias to the canonical name.

    Specs are applied in column name order, and each one sees the renames made before it.
    """

    def resolve_alias(acc: Column, spec: Column) -> Column:
        candidates = concat(array(spec["name"]), spec["aliases"])
        index = _index_of(acc, first_present(acc, candidates))
        before = F.slice(acc, 1, index)
        after = F.slice(acc, index + 2, size(acc))
        return coalesce(concat(before, array(spec["name"]), after), acc)

    return aggregate(
        _specs_literal(sorted(specs, key=lambda spec: spec.column_name)),
        names,
        resolve_alias,
    )


def field_indexes(
    names: Column, columns: Sequence[str], specs: Sequence[ColumnSpec]
) -> Column:
    """Return each column's zero-based field index, matching by name and then by preferred alias."""
    candidate_lists = typed_literal(
        get_header_candidates(columns, specs), "array<array<string>>"
    )
    return transform(
        candidate_lists,
        lambda candidates: _index_of(names, first_present(names, candidates)),
    )


def _get_field_by_name(header: Column, name: Column) -> Column:
    return get(header, _index_of(header["field_name"], name))


def _index_of(names: Column, name: Column) -> Column:
    return array_position(names, name).cast("int") - 1


def _specs_literal(specs: Sequence[ColumnSpec]) -> Column:
    rows = [
        {
            "name": spec.column_name,
            "required": spec.is_required,
            "aliases": spec.aliases,
            "types": COMPATIBLE_TYPES.get(spec.expected_type, [spec.expected_type]),
        }
        for spec in specs
    ]
    fields_ddl = (
        "name: string, required: boolean, aliases: array<string>, types: array<string>"
    )
    return typed_literal(rows, f"array<struct<{fields_ddl}>>")
