"""Expressions for parsing phone fields with multiple numbers, some without an area code."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    substring,
    try_element_at,
    when,
)

from tablegate.functions.columns import ColumnOrName, as_column

_SEPARATORS = "/| e "
_FULL_NUMBER = "^[1-9][0-9]{9,10}$"
_LOCAL_NUMBER = "^[0-9]{8,9}$"


def split_phone_numbers(phone: ColumnOrName) -> Column:
    """Split a phone field into one ASCII digit string per number, dropping tokens with no digits."""
    delimited = regexp_replace(as_column(phone), _SEPARATORS, "/")
    return array_remove(split(regexp_replace(delimited, "[^0-9/]+", ""), "/"), "")


def format_phone(digits: Column, preceding_numbers: Column) -> Column:
    """A number as ``(10) 2345-6789``, or null if it cannot be written so.

    A local number borrows the area code of the last full number before it in its cell.
    """
    preceding_full = F.filter(
        preceding_numbers, lambda number: number.rlike(_FULL_NUMBER)
    )
    area_code = substring(try_element_at(preceding_full, lit(-1)), 1, 2)
    full_number = when(digits.rlike(_FULL_NUMBER), digits).when(
        digits.rlike(_LOCAL_NUMBER), concat(area_code, digits)
    )
    return regexp_replace(full_number, "^(..)(.+)(....)$", "($1) $2-$3")
