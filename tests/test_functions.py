"""Tests for parsing numbers, dates and CSV fields. The malformed inputs are synthetic."""

import csv
import math
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, size

from lotline.functions import csv_fields, numbers
from lotline.functions.columns import place_name, presence_flag
from lotline.functions.dates import date_parts, parse_date, utc_clock_time
from lotline.functions.geo import great_circle_km
from lotline.workspace import small_table
from tests.support import configured


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that a column function maps each key to its value, with ANSI mode on and off."""

    def assert_maps(column_fn, expected: dict, dtype: str = "string"):
        input_df = small_table(spark, [[value] for value in expected], f"value {dtype}")
        outputs = [row[0] for row in input_df.select(column_fn("value")).collect()]
        assert dict(zip(expected, outputs, strict=True)) == expected

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_maps


def test_parse_currency_ignores_symbols_and_surrounding_spaces(check):
    expected = {
        "$1,250.50": 1250.5,
        "-$5,000": -5000.0,
        "4.5E+05": 450000.0,
        " $ 365,000 ": 365000.0,
        "16777217": 16777217.0,
        "1,2$3": 123.0,
        ".5": 0.5,
        "5.": 5.0,
        "$0": 0.0,
        "9" * 60: 1e60,
    }
    check(numbers.parse_currency, expected)


def test_parse_currency_returns_null_unless_finite_decimal(check):
    invalid = [
        None,
        "",
        "$",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "450K",
        "12f",
        "12d",
        "0x1p4",
    ]
    invalid += ["€5", "1-2", "1 000", "١٢٣", "\t9", "9\n", "1e", "9" * 400]
    check(numbers.parse_currency, dict.fromkeys(invalid))


def test_only_positive_amounts_are_valid(check):
    check(
        numbers.valid_amount,
        {"$1": 1.0, "+0.5": 0.5, "0": None, "-1": None, "1e-999": None},
    )
    check(
        numbers.is_invalid_amount,
        {None: True, 0.0: True, -1.0: True, 0.01: False},
        "double",
    )


def test_parse_currency_accepts_numeric_input(check):
    check(numbers.parse_currency, {24500000.5: 24500000.5, math.inf: None}, "double")


def test_finite_converts_nan_and_infinities_to_null(check):
    check(
        numbers.finite,
        {math.nan: None, math.inf: None, -math.inf: None, -1.0: -1.0},
        "double",
    )


def test_parse_whole_preserves_64_bit_precision_in_any_notation(check):
    check(
        numbers.parse_whole,
        {
            "00601": 601,
            " 601.0 ": 601,
            "6.01e2": 601,
            "60100e-2": 601,
            "-.0e99": 0,
            "9007199254740993.0": 2**53 + 1,
            "9.223372036854775807e18": 2**63 - 1,
            "-9223372036854775808": -(2**63),
        },
    )
    non_ints = [
        "601.5",
        "601." + "0" * 40 + "1",
        "0." + "9" * 19,
        "1e-999999999",
        "00601-0417",
    ]
    check(
        numbers.parse_whole,
        dict.fromkeys([*non_ints, "9223372036854775808", "1e19", "1e999"]),
    )


def test_parse_date_accepts_partial_dates_and_time_suffixes(check):
    expected = {
        "2019": date(2019, 1, 1),
        "2019-7": date(2019, 7, 1),
        " 2019-7-4 ": date(2019, 7, 4),
        "2020-02-29": date(2020, 2, 29),
        "2018-12-31T23:30:00-08:00": date(2018, 12, 31),
        "2018-11-04 at\nnoon": date(2018, 11, 4),
        "0001-01-01": date(1, 1, 1),
        "3012-04-02": date(3012, 4, 2),
    }
    check(parse_date, expected)


def test_parse_date_returns_null_for_unsupported_formats_and_invalid_dates(check):
    invalid = [
        None,
        "",
        "unknown",
        "2021-02-30",
        "1900-02-29",
        "20190315",
        "03/15/2019",
        "0000",
    ]
    check(
        parse_date,
        dict.fromkeys([*invalid, "12019-01-01", "+2019", "2019-07T", "2019-07-004"]),
    )


def test_parse_date_accepts_custom_format(check):
    expected = {
        "03/15/2019": date(2019, 3, 15),
        "2019-03-15": None,
        "03/15/2019 or so": None,
    }
    expected |= dict.fromkeys(
        ["3/15/2019", "02/30/2019", "01/01/0000", "01/01/+02019", "01/01/19"]
    )
    check(lambda column: parse_date(column, "MM/dd/yyyy"), expected)


def test_date_parts_are_zero_for_null_date(check):
    expected = {date(2019, 7, 4): [2019, 7], None: [0, 0]}
    check(lambda column: array(*date_parts(column)), expected, "date")


def test_timestamps_are_read_in_utc(check):
    timestamp = datetime(2025, 3, 31, 23, 30, tzinfo=timezone.utc)
    check(utc_clock_time, {timestamp: timestamp.replace(tzinfo=None)}, "timestamp")


def test_presence_flag_and_place_name_normalization(check):
    check(presence_flag, {None: 0, "": 1, "unknown": 1})
    check(place_name, {" BRÉE ": "brée", " ": None, None: None})


def test_unclosed_quotes_are_distinguished_from_literal_quotes(check):
    expected = {
        'a,"b': True,
        '"a""': True,
        '"a","b"",c': True,
        'a,36" door': False,
        '"a"b"': False,
    }
    check(csv_fields.has_unclosed_quote, expected)


def test_long_quoted_field_does_not_overflow_stack(check):
    field = 'a"",' * 100_000
    check(
        lambda line: size(csv_fields.split_fields(line)),
        {f'1,"{field}",2': 3, f'"{field}': 1},
    )


@given(st.lists(st.text('ab," é', min_size=1, max_size=9), min_size=100, max_size=200))
def test_field_parsing_matches_csv_module(spark, lines):
    df = small_table(spark, [[line] for line in lines], "line string")
    parsed_df = df.select(
        csv_fields.has_unclosed_quote("line"), csv_fields.parse_header_names("line")
    )
    for line, (is_unclosed, fields) in zip(lines, parsed_df.collect(), strict=True):
        records = list(csv.reader([line + "\n", "next"]))
        assert is_unclosed == (len(records) == 1)
        assert is_unclosed or fields == records[0]


@given(
    st.lists(
        st.from_regex(r"-?[0-9]{1,20}\.[019]{0,3}e-?[0-9]", fullmatch=True), min_size=50
    )
)
def test_parse_whole_matches_decimal_arithmetic(spark, texts):
    df = small_table(spark, [[text] for text in texts], "text string")
    for text, actual in df.select("text", numbers.parse_whole("text")).collect():
        number = Decimal(text)
        is_int64 = number == int(number) and -(2**63) <= number < 2**63
        assert actual == (int(number) if is_int64 else None)


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    pairs = [
        (10, 20, 10, 20),
        (0, 179.5, 0, -179.5),
        (30, 0, -30, 180),
        (None, 0, 0, 0),
    ]
    df = small_table(spark, pairs, "a double, b double, c double, d double")
    distances = [
        row[0] for row in df.select(great_circle_km("a", "b", "c", "d")).collect()
    ]
    assert distances == [
        0.0,
        pytest.approx(111.194927),
        pytest.approx(math.pi * 6371),
        None,
    ]
