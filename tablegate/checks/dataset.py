"""The input to a validation: a single table, or many small tables stored in one DataFrame."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, size, zeroifnull
from pyspark.sql.types import StringType

from tablegate.functions.columns import as_column, typed_literal
from tablegate.functions.headers import HEADER_TYPE, LAT_NAMES, LON_NAMES
from tablegate.functions.numbers import is_floating, parse_number
from tablegate.session import single_row_df
from tablegate.sources.workspace import stage

# Maps Spark SQL type names to the type names used in headers.
_FIELD_TYPES = {
    "double": "float64",
    "float": "float32",
    "bigint": "int64",
    "int": "int32",
    "boolean": "bool",
}


class Dataset:
    """Rows to validate, each identified by an integer in ``id_column``.

    With ``by``, each group of rows is treated as a separate table with its own rates, quartiles,
    duplicates and pass/fail result, so a million input files take the same few passes as one. The
    ``by`` columns must not be null. ``headers`` provides each table's ``header_fields`` when they
    differ from the DataFrame's schema. Set ``staged`` if the rows are expensive to compute; they
    are then materialized once instead of being recomputed on every pass. The coordinate columns
    are the first entries of ``lat_names`` and ``lon_names`` found in the schema.

    If the tables have different schemas, ``lacking`` names an array column, in both the rows and
    the headers, that lists the columns absent from each table (and null in its rows). Each table is
    then validated as if those columns did not exist, and a header with no rows counts as an empty
    table.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_column: str = "row_id",
        by: Sequence[str] = (),
        headers: DataFrame | None = None,
        staged: bool = False,
        lat_names: Sequence[str] = LAT_NAMES,
        lon_names: Sequence[str] = LON_NAMES,
        lacking: str | None = None,
    ):
        if lacking and (headers is None or not by):
            raise ValueError("tables that differ in their columns need by and headers")
        self.lacking = lacking
        self.id_column = id_column
        self.by = list(by)
        self.row_key = [*by, id_column]
        if missing_keys := [name for name in self.row_key if name not in rows.columns]:
            raise ValueError(f"the rows lack the identifying column {missing_keys[0]}")
        self.row_id = as_column(id_column).cast("bigint")
        self.fields = {
            f.name: f for f in rows.schema if f.name not in (*self.row_key, lacking)
        }
        self.lat = next((name for name in lat_names if name in self.fields), None)
        self.lon = next((name for name in lon_names if name in self.fields), None)
        self._headers = headers
        self._numbers = {
            name: f"_{axis}"
            for axis, name in (("lat", self.lat), ("lon", self.lon))
            if name
        }
        parsed_coords = {
            alias: self._parsed(name) for name, alias in self._numbers.items()
        }
        self.rows = (
            stage(rows.withColumns(parsed_coords))
            if staged
            else rows.withColumns(parsed_coords)
        )

    def located_by(self, lat: str, lon: str) -> "Dataset":
        """Return a dataset with the same rows that uses ``lat`` and ``lon`` as its coordinates."""
        rows = self.rows.drop(*self._numbers.values())
        options = {"lat_names": [lat], "lon_names": [lon], "lacking": self.lacking}
        return Dataset(rows, self.id_column, self.by, self._headers, **options)

    def emptied(self) -> "Dataset":
        """Return an empty, ungrouped dataset with the same schema."""
        empty = copy(self)
        empty.rows, empty.by, empty.row_key = self.rows.limit(0), [], [self.id_column]
        return empty

    @property
    def n_lacking(self) -> Column:
        """Aggregate expression for the number of columns absent from a table."""
        return zeroifnull(F.max(size(self.lacking))) if self.lacking else lit(0)

    @property
    def string_columns(self) -> list[str]:
        return [
            name
            for name, f in self.fields.items()
            if isinstance(f.dataType, StringType)
        ]

    @property
    def text_columns(self) -> list[str]:
        """Names of the string columns, excluding the coordinate columns."""
        return [name for name in self.string_columns if name not in self._numbers]

    def has(self, *names: str | None) -> bool:
        return all(name in self.fields for name in names)

    def text(self, name: str) -> Column:
        """Return a column as a string, casting if needed (e.g. a code stored as a number)."""
        return (
            as_column(name)
            if name in self.string_columns
            else as_column(name).cast("string")
        )

    def number(self, name: str) -> Column:
        """Return a column as a double. Non-numeric strings become null."""
        return col(self._numbers[name]) if name in self._numbers else self._parsed(name)

    def _parsed(self, name: str) -> Column:
        return (
            parse_number(name)
            if name in self.string_columns
            else as_column(name).cast("double")
        )

    def is_missing(self, name: str) -> Column:
        """Return true for null and NaN. Unparseable strings count as invalid, not missing."""
        is_null = as_column(name).isNull()
        if name in self._numbers:
            return is_null | isnan(self.number(name))
        return (
            is_null | isnan(as_column(name))
            if is_floating(self.fields[name])
            else is_null
        )

    def headers(self) -> DataFrame:
        """Return the ``by`` columns and ``header_fields`` of each table."""
        if self._headers is not None:
            return self._headers
        types = {
            name: field.dataType.simpleString() for name, field in self.fields.items()
        }
        header = [
            {"field_name": n, "field_type": _FIELD_TYPES.get(t, t)}
            for n, t in types.items()
        ]
        spark = self.rows.sparkSession
        tables_df = (
            self.rows.select(self.by).distinct() if self.by else single_row_df(spark)
        )
        return tables_df.select(
            *self.by, typed_literal(header, HEADER_TYPE).alias("header_fields")
        )
