"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, numbers, text
from starloom.functions.bands import Bands, map_values
from tests.comparison import rows_of


@pytest.fixture
def values_of(frame):
    """Return a helper that evaluates an expression on each input row. Single-column rows may be passed as scalars."""

    def evaluate(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [value for (value,) in rows_of(frame(schema, rows).select(expression))]

    return evaluate


@pytest.mark.parametrize("rounding", [ROUND_HALF_EVEN, ROUND_HALF_UP])
def test_rounded_quotient_matches_python_decimal(values_of, rounding):
    pairs = [
        (Decimal(cents) / 100, divisor)
        for cents in range(-26, 27)
        for divisor in (-4, -2, 1, 2, 3, 10)
    ]
    pairs.append((Decimal("50000000.01"), 10_000_000_000))
    quotient = numbers.rounded_quotient(
        "a", "b", 2, half_even=rounding == ROUND_HALF_EVEN
    )
    expected = [(a / b).quantize(Decimal("0.01"), rounding) for a, b in pairs]
    assert values_of(quotient, "a decimal(28,2), b bigint", pairs) == expected


@pytest.mark.parametrize(
    "divide", [numbers.ratio, numbers.percent, numbers.rounded_quotient]
)
def test_division_by_zero_or_null_returns_null(values_of, divide):
    assert (
        values_of(divide("a", "b"), "a int, b int", [(1, 0), (1, None), (None, 1)])
        == [None] * 3
    )


def test_sum_array_field_distinguishes_empty_array_from_array_of_nulls(values_of):
    arrays = [None, [], [None], [{"n": None}, {"n": 2**31 - 1}, {"n": 2}]]
    assert values_of(
        numbers.sum_array_field("x", "n"), "x array<struct<n: int>>", arrays
    ) == [None, None, 0, 2**31 + 1]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [None, None, "low", "high", "high", None, None]),
        ({"include_lowest": True}, [None, "low", "low", "high", "high", None, None]),
        ({"closed": "left"}, [None, "low", "high", "high", None, None, None]),
    ],
)
def test_bands_respect_inclusive_boundary_options(values_of, options, expected):
    bands = Bands([0, 50, 100], ["low", "high"], **options)
    assert (
        values_of(
            bands.label("x"), "x double", [-1.0, 0.0, 50.0, 50.01, 100.0, 101.0, None]
        )
        == expected
    )


def test_unbounded_bands_preserve_nulls(values_of):
    assert values_of(
        Bands([None, 5, None], "ab").number("x"), "x int", [-99, 99, None]
    ) == [1, 2, None]


def test_bands_require_one_more_edge_than_labels():
    with pytest.raises(ValueError, match="3 edges"):
        Bands([0, 1], ["a", "b"])


def test_map_values_requires_exact_match(values_of):
    assert values_of(
        map_values("x", {"Low": 1}, 0), "x string", ["Low", "low", None]
    ) == [1, 0, 0]


def test_title_case_matches_python(values_of):
    samples = ["o'neil hl-road mk2b", "  ÉCLAIR  žužu ", "", '12"', "x_ray", "ケルヴォ"]
    expected = [sample.strip().title() for sample in samples]
    assert values_of(text.title_case("x"), "x string", [*samples, None]) == [
        *expected,
        None,
    ]


def test_concat_non_null_skips_nulls_and_composite_key_propagates_them(values_of):
    pairs = [("A b", "c"), ("A", None), (None, None)]
    assert values_of(text.concat_non_null("a", "b"), "a string, b string", pairs) == [
        "A b c",
        "A",
        None,
    ]
    assert values_of(text.composite_key("a", "b"), "a string, b string", pairs) == [
        "A_b__c",
        None,
        None,
    ]


def test_standardize_category_requires_full_match(values_of):
    category = text.standardize_category("x", ("Male", "Female"), "Other")
    assert values_of(category, "x string", [" mALE ", "female", "Males", None]) == [
        "Male",
        "Female",
        "Other",
        "Other",
    ]


def test_extract_number_returns_null_for_invalid_numbers(values_of):
    doses = ["2.5 mg", ".5", "approx. 40", "1.2.5", "none", None]
    assert values_of(text.extract_number("x", "([0-9.]+)"), "x string", doses) == [
        2.5,
        0.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_iso_date_returns_null_for_invalid_dates(values_of):
    date_strings = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-1",
        "2020",
        " 2020-01-01",
        "2020-01-01\n",
    ]
    assert values_of(dates.parse_iso_date("x"), "x string", date_strings) == [
        date(2020, 2, 29),
        *[None] * 5,
    ]


def test_elapsed_days_are_floored_and_ignore_daylight_saving(values_of):
    start = datetime(2024, 11, 2, 12)
    ends = [
        datetime(2024, 11, 2, 11),
        datetime(2024, 11, 3, 11, 59, 59, 999999),
        datetime(2024, 11, 3, 12),
        None,
    ]
    intervals = [(start, end) for end in ends]
    assert values_of(
        dates.elapsed_days("a", "b"), "a timestamp_ntz, b timestamp_ntz", intervals
    ) == [-1, 0, 1, None]


def test_timestamp_in_session_timezone_dst_gap_is_preserved(values_of):
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 5)]
    assert values_of(dates.hour_start("x"), "x timestamp_ntz", timestamps) == [
        datetime(2024, 3, 10, 2)
    ]
    assert values_of(dates.format_timestamp("x"), "x timestamp_ntz", timestamps) == [
        "2024-03-10 02:30:00"
    ]


def test_week_ends_on_sunday(values_of):
    days = [date(2024, 1, 7), date(2024, 1, 8)]
    assert values_of(dates.period_end("x", "week"), "x date", days) == [
        date(2024, 1, 7),
        date(2024, 1, 14),
    ]


def test_fiscal_year_starts_in_july(frame):
    days_df = frame(
        "day date", [(date(2013, 6, 30),), (date(2013, 7, 4),), (date(2013, 12, 1),)]
    )
    fiscal_df = days_df.withColumns(dates.fiscal_attributes("day")).drop("day")
    assert rows_of(fiscal_df) == [
        (2012, 4, 0, "Summer"),
        (2013, 1, 1, "Summer"),
        (2013, 2, 0, "Winter"),
    ]


def test_age_is_truncated_and_never_negative(values_of):
    birth_dates = [date(2010, 12, 31), date(2011, 1, 1), date(2030, 1, 1), None]
    assert values_of(
        dates.age_years("x", F.lit(date(2014, 12, 31))), "x date", birth_dates
    ) == [4, 3, 0, 0]
