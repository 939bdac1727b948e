"""Helpers for building column expressions from names and Python values."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as an identifier. Source headers can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string to the top-level column with that exact name."""
    return col(quoted(value)) if isinstance(value, str) else value


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(
    mapping: Mapping[str, Any], key: ColumnOrName, value_type: str = "string"
) -> Column:
    """Look up the key in a small dict, returning null if it is not found."""
    return try_element_at(
        typed_literal(dict(mapping), f"map<string, {value_type}>"), as_column(key)
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving their order."""
    name_exprs = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    # Use array_remove because array_compact would disable codegen for the conditions.
    return array_remove(array(*name_exprs).cast("array<string>"), "")


def list_size(array_col: ColumnOrName) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return coalesce(array_size(array_col), lit(0))


def once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Spark inlines a plain projection into the filters and lambdas that reference it, but never
    inlines a generator. Use at most one of these per select.
    """
    return explode(array(value))


def prevent_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that multiple consumers in one plan reuse the upstream shuffle.

    Otherwise, column pruning and predicate pushdown would give each consumer its own scan.
    """
    return df.select(inline(array(struct(*map(quoted, df.columns)))))


def prevent_codegen(value: Column) -> Column:
    """Wrap an expression to exclude its enclosing select from whole-stage code generation.

    Whole-stage codegen would fuse dozens of string expressions into one method too large for the
    JVM to JIT-compile, halving their speed. When a select contains a lambda, Spark generates small
    methods instead.
    """
    return when(expr("exists(array(true), x -> x)"), value)
