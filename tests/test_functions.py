"""Row expressions on edge values. All text in here is made up for the tests."""

import math
import random
import unicodedata

import pytest
from pyspark.sql.functions import lit

from tablegate.functions import text
from tablegate.functions.columns import as_column, map_lookup, names_where
from tablegate.functions.geo import WORLD_BOUNDS, distance_km
from tablegate.functions.numbers import parse_number
from tablegate.register import valid_code
from tests import plain
from tests.support import assert_same_rows, create_df


def apply_to_values(spark, function, values):
    return create_df(spark, [(value,) for value in values], "`a.b` string").select(
        "*", function("a.b")
    )


def random_strings(tokens, count=1500):
    rng = random.Random(1)
    return {
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(count)),
    }


TEXTS = random_strings(
    [*plain.WHITESPACE, *"aÃã~!,,1١\x1f\u200b\u0303\u2013İ한\U0001f691" * 3]
)


def null_safe(function):
    return lambda value: None if value is None else function(value)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.trimmed, plain.trim),
        (lambda name: text.trimmed(as_column(name)), plain.trim),
        (text.without_white_space, plain.squeeze),
        (text.folded, plain.fold),
        (text.nfc, null_safe(lambda s: unicodedata.normalize("NFC", s))),
        (text.blank_as_null, lambda s: plain.trim(s) or None),
        (text.is_blank, lambda s: not plain.trim(s)),
        (text.is_padded, null_safe(lambda s: s != plain.trim(s))),
        (
            text.has_special_character,
            null_safe(lambda s: bool(set(s) & set("\xa0\u200b\u2013"))),
        ),
        (text.digits_only, lambda s: "".join(filter(str.isdecimal, s or ""))),
        (
            text.list_items,
            null_safe(lambda s: list(filter(None, map(plain.trim, s.split(","))))),
        ),
    ],
)
def test_text_functions_match_python_reference(spark, function, expected):
    assert_same_rows(
        apply_to_values(spark, function, TEXTS), [(s, expected(s)) for s in TEXTS]
    )


def test_parse_number_matches_python_float_with_decimal_commas(spark):
    tokens = [*"0011..,,__eE+- d\xa0\n١", "inf", "INFINITY", "nan", "ınf", "0x", "e999"]
    values = random_strings(tokens, 20_000) | {
        "1.0d",
        "1_000",
        "-nan",
        "1" * 5000,
        "1_" * 5000 + "1",
    }
    assert_same_rows(
        apply_to_values(spark, parse_number, values),
        [(s, plain.number(s)) for s in values],
    )


def test_valid_code_requires_seven_ascii_digits(spark):
    values = [
        "0012345",
        " 001\xa02345\n",
        "001234",
        "00123456",
        "١012345",
        "001\u200b2345",
        None,
    ]
    assert_same_rows(
        apply_to_values(spark, valid_code, values),
        [(s, plain.parse_valid_code(s)) for s in values],
    )


def test_numeric_code_is_cast_to_string(spark):
    cleaned_df = spark.range(7, 8).select(text.blank_as_null("id"), text.is_blank("id"))
    assert_same_rows(cleaned_df, [("7", False)])


def test_list_items_supports_custom_separator(spark):
    items_df = apply_to_values(
        spark, lambda name: text.list_items(name, "]"), ["a,b] ]c"]
    )
    assert items_df.first()[1] == ["a,b", "c"]


@pytest.mark.parametrize(
    ("points", "km"),
    [
        ((0.0, 179.5, 0.0, -179.5), 6371 * math.pi / 180),
        ((10.0, 20.0, -10.0, -160.0), 6371 * math.pi),
        ((90.0, 0.0, 90.0, 120.0), 0.0),
        ((None, 0.0, 1.0, 1.0), None),
    ],
)
def test_distance_km_edge_cases(spark, points, km):
    actual_km = spark.range(1).select(distance_km(*map(lit, points))).first()[0]
    assert actual_km == pytest.approx(km, abs=1e-3)


def test_nan_is_outside_bounding_box(spark):
    df = create_df(
        spark, [(math.nan, 0.0), (None, 0.0), (90.0, -180.0)], "lat double, lon double"
    )
    assert [row[0] for row in df.select(WORLD_BOUNDS.holds()).collect()] == [
        False,
        None,
        True,
    ]


def test_column_helpers_accept_empty_mappings(spark):
    result_df = spark.range(1).select(map_lookup({}, lit("a")), names_where({}))
    assert_same_rows(result_df, [(None, [])])
