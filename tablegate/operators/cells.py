"""Unpivoting to long format, so that one expression and one scan can cover every column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode

from tablegate.functions.columns import typed_literal, quoted
from tablegate.session import single_row_df


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, retaining ``id_columns``."""
    if isinstance(columns, Mapping):
        values = [value.alias(name) for name, value in columns.items()]
    else:
        values = [quoted(name) for name in columns]
    return df.unpivot(
        [quoted(name) for name in id_columns], values, "column_name", "value"
    )


def with_every_column(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a row of nulls per ``column_name``, so an empty table still reports every column."""
    names = explode(typed_literal(list(columns), "array<string>")).alias("column_name")
    return cells.unionByName(
        single_row_df(cells.sparkSession).select(names), allowMissingColumns=True
    )
