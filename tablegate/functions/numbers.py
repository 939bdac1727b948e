"""Expressions for parsing manually entered numbers and handling null and NaN values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, translate, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from tablegate.functions.columns import ColumnOrName, as_column
from tablegate.functions.text import WHITE_SPACE

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_DECIMAL = f"(?:{_DIGITS}(?:[.,](?:{_DIGITS})?)?|[.,]{_DIGITS})(?:e[+-]?{_DIGITS})?"
_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER_TEXT = rf"(?i)^{_PADDING}[+-]?(?:{_DECIMAL}|infinity|inf|nan){_PADDING}\z"


def is_number_text(text: ColumnOrName) -> Column:
    """Return true for numeric strings (decimal point or comma) and for inf, infinity and nan.

    Surrounding whitespace, an exponent and single underscores between digits are allowed. A plain
    cast is not equivalent: it accepts ``1.0d`` and rejects ``1_000``.
    """
    return as_column(text).rlike(_NUMBER_TEXT)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a numeric string to a double, including NaN. Return null for any other string."""
    text = as_column(text)
    value = translate(text, ",_" + WHITE_SPACE, ".").try_cast("double")
    # A signed "nan" is the only valid numeric string that the cast rejects.
    return when(is_number_text(text), coalesce(value, lit(math.nan)))


def nan_as_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return nanvl(as_column(number), lit(None))


def is_finite(number: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(as_column(number)) < math.inf


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type, which can hold NaN and -0.0."""
    return isinstance(field.dataType, FloatType | DoubleType)


def normalize_floats(field: StructField) -> Column:
    """Normalize NaN to null and -0.0 to 0.0. Columns of other types are returned unchanged."""
    return (
        nan_as_null(field.name) + 0.0 if is_floating(field) else as_column(field.name)
    )
