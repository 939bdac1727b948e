"""Columns, natural key and admission rules of the facility register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, regexp_substr, when, xxhash64

from tablegate.functions.columns import ColumnOrName
from tablegate.functions.geo import BoundingBox
from tablegate.functions.numbers import nan_as_null, parse_number
from tablegate.functions.text import nfc, trimmed, without_white_space
from tablegate.rulebook import Rulebook

COLUMNS = (
    "region_name",
    "state_name",
    "state_code",
    "town",
    "unit_name",
    "address",
    "phone",
    "unit_code",
    "services",
    "service_abbrs",
    "lat",
    "lon",
    "serum_type",
    "layer",
    "source_path",
)
COORDINATES = ("lat", "lon")
TEXT_COLUMNS = tuple(name for name in COLUMNS if name not in COORDINATES)

# Columns that change only when the facility itself changes.
STABLE_COLUMNS = ("unit_code", "town", "unit_name", "services", "lat", "lon")

# Identifies an uploaded line; rows with the same key are exact duplicates.
LINE_KEY = ("upload_id", "line_no")

# The country's bounding box in whole degrees. A point outside it is valid but likely a mistake.
PLAUSIBLE_BOX = BoundingBox(-34.0, 6.0, -74.0, -34.0)

SEVEN_DIGITS = r"^[0-9]{7}\z"


def valid_code(unit_code: ColumnOrName = "unit_code") -> Column:
    """Return the facility code with whitespace removed, or null if it is not seven digits."""
    return regexp_substr(without_white_space(unit_code), lit(SEVEN_DIGITS))


def deduplicate_lines(lines: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate uploaded lines, selecting only the key and given columns before the shuffle."""
    return lines.select(*LINE_KEY, *columns).distinct()


def with_hashed_row_id(lines: DataFrame) -> DataFrame:
    """Replace the line key columns with a surrogate ``row_id`` hashed from them."""
    return lines.withColumn("row_id", xxhash64(*LINE_KEY)).drop(*LINE_KEY)


def with_parsed_coordinates(lines: DataFrame) -> DataFrame:
    """Parse lat and lon as doubles; NaN and unparseable values become null."""
    return lines.withColumns(
        {name: nan_as_null(parse_number(name)) for name in COORDINATES}
    )


def with_tidy_text(rows: DataFrame) -> DataFrame:
    """Trim the text columns and normalize them to Unicode NFC; empty strings become null."""
    text_cols = [name for name in TEXT_COLUMNS if name in rows.columns]
    trimmed_df = rows.withColumns({name: trimmed(name) for name in text_cols})
    return trimmed_df.withColumns(
        {name: when(col(name) != "", nfc(name)) for name in text_cols}
    )


def admission_failures(
    rulebook: Rulebook, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Return a non-null failure flag for each of the three rules required for production.

    A row needs a valid code, a known state and coordinates inside the national bounding box.
    """
    return {
        "code": valid_code().isNull(),
        "state": ~rulebook.state_names.has_key(trimmed("state_code")),
        "location": ~rulebook.settings.box.holds(lat, lon).eqNullSafe(True),
    }


def failure_flags(rulebook: Rulebook) -> list[Column]:
    """Return ``admission_failures`` as the columns bad_code, bad_state and bad_location."""
    return [
        failed.alias(f"bad_{name}")
        for name, failed in admission_failures(rulebook).items()
    ]


def failure_count_aggregates(among: Column | None = None) -> list[Column]:
    """Return n_rows and n_bad_* counts over ``failure_flags``, optionally filtered by ``among``."""
    among = lit(True) if among is None else among
    flags = ("bad_code", "bad_state", "bad_location")
    return [
        count_if(among).alias("n_rows"),
        *(count_if(among & col(flag)).alias(f"n_{flag}") for flag in flags),
    ]


def has_any_failure() -> Column:
    """Return a condition that is true if any of the ``failure_flags`` is set."""
    return col("bad_code") | col("bad_state") | col("bad_location")
