"""Tests for column expressions, using hand-picked values and Python reference results."""

import math
import random
import sys
from datetime import date, datetime
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casetally.functions import dates, numbers, text
from casetally.functions.similarity import closest_entry, could_match, similarity
from casetally.functions.verdicts import is_invalid, is_invalid_as_spelt
from tests.support.compare import make_df, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected):
        input_df = make_df(spark, "value", [(value,) for value in expected])
        assert (
            dict(collect_rows(input_df.withColumn("result", column_fn(F.col("value")))))
            == expected
        )

    return assert_mapping


def test_whitespace_handling_matches_python_strip(check):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    assert sorted(text.WHITE_SPACE) == spaces
    padded = [f"{c}a{c}b{c}" for c in [*spaces, "\N{ZERO WIDTH SPACE}", "\x00", "é"]]
    check(text.trimmed, {value: value.strip() for value in padded} | {None: None})
    check(
        text.is_present,
        {
            chr(code_point): not chr(code_point).isspace()
            for code_point in range(0x3100)
        },
    )


def test_null_markers_match_before_trimming_and_missing_logins_after(check):
    markers = dict.fromkeys([*text.NULL_MARKERS, "", None])
    check(
        text.marker_to_null,
        markers | {value: value for value in ["NA ", "NA\n", "1x#IND", " "]},
    )
    check(text.clean_login, markers | {" NA ": None, " Ann\t": "ann", "NONE": "none"})


def test_invalid_verdict_predicates_differ_in_case_sensitivity(check):
    common_cases = {
        " Invalid Andon ": True,
        "Invalid Andon - disputed": False,
        None: False,
    }
    check(is_invalid, common_cases | {"invalid andon": True})
    check(is_invalid_as_spelt, common_cases | {"invalid andon": False})


def test_parse_time(check):
    valid = {
        "2026-09-30 10:06:07": datetime(2026, 9, 30, 10, 6, 7),
        "\xa09/3/2026T1:06 ": datetime(2026, 9, 3, 1, 6),
        "02/29/2024": datetime(2024, 2, 29),
        "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        "31/12/2026",
        "2026-02-29",
        "2026-9-30",
        "2026-09-30 24:00",
        "2026-09-30 10",
        "2026",
    ]
    invalid += [
        "2026-09-30 10:06:00.5",
        "2026-09-30  10:06",
        "0000-01-01",
        "٢٠٢٦-09-30",
        "now",
        None,
    ]
    check(dates.parse_time, valid | dict.fromkeys(invalid))


def test_serial_dates(check):
    valid = {
        2.0: datetime(1900, 1, 1),
        46_187.53998843: datetime(2026, 6, 14, 12, 57, 35),
        2_958_465.99999: datetime(9999, 12, 31, 23, 59, 59),
    }
    check(
        dates.serial_to_time,
        valid | dict.fromkeys([1.99, -5.0, 2_958_466.0, 1e300, None]),
    )


def test_iso_weeks_at_year_boundary(check):
    sunday = date(2027, 1, 3)
    monday = date(2027, 1, 4)
    check(dates.week_number, {sunday: 53, monday: 1})
    check(dates.week_year, {sunday: 2026, monday: 2027, date(2024, 12, 30): 2025})
    check(dates.week_start, {sunday: date(2026, 12, 28), monday: monday})
    assert [
        dates.reporting_week(day) for day in (sunday, monday, date(2025, 1, 2))
    ] == [52, 53, 52]


def test_elapsed_time_ignores_daylight_saving(check):
    start = dates.start_of_day(date(2026, 3, 8))
    hours = {
        datetime(2026, 3, 8, 2, 30): 2.5,
        datetime(2026, 3, 9): 24,
        datetime(2026, 3, 7): -24,
    }
    check(lambda end: dates.elapsed(start, end, dates.MICROS_PER_HOUR), hours)


def test_parse_number(check):
    valid = {" 1.5\t": 1.5, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01, "007": 7.0}
    invalid = [
        "5d",
        "5f",
        "3,5",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "0x10",
        ".",
        "1e",
        "",
        "٣",
        None,
    ]
    check(numbers.parse_number, valid | dict.fromkeys(invalid))


def test_plain_decimals(check):
    expected = {
        12.0: "12",
        0.1: "0.1",
        -0.0: "0",
        1e22: "1" + "0" * 22,
        1.5e-7: "0.00000015",
    }
    check(numbers.plain_decimals, expected)


def test_rates_and_percentages_match_numpy_and_python(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(120)
        for denominator in range(1, 330)
    ]
    quotient = F.col("part") / F.col("whole")
    result_df = make_df(spark, "part whole", pairs).select(
        numbers.rate("part", "whole"),
        numbers.round_two_decimals(quotient),
        numbers.format_percent("part", "whole"),
    )
    assert collect_rows(result_df) == [
        (np.round(n / d, 4), round(n / d, 2), f"{n / d * 100:.2f}%") for n, d in pairs
    ]


def test_division_by_zero(check):
    check(lambda numerator: numbers.rate(numerator, F.lit(0)), {0: 0.0, 3: math.inf})
    check(lambda numerator: numbers.format_percent(numerator, F.lit(0)), {0: "0.00%"})


@settings(max_examples=1_000, database=None, deadline=None)
@given(st.text("ab_é👍", min_size=1, max_size=14), st.text("ab_é👍", max_size=14))
def test_similarity_matches_difflib(left, right):
    assert (
        similarity(left, right)
        == SequenceMatcher(None, left, right, autojunk=False).ratio()
    )


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_prefilter_keeps_all_matches_and_ties_resolve_to_first_entry(check, threshold):
    rng = random.Random(3)
    vocabulary = ["abcab", "abcba", "ab👍bacca"]
    expected = {}
    for _ in range(3_000):
        value = "".join(rng.choices("abc👍", k=rng.randint(1, 12)))
        best_match = max(vocabulary, key=lambda entry: similarity(value, entry))
        expected[value] = (
            best_match if similarity(value, best_match) >= threshold else None
        )

    def match_with_prefilter(value):
        candidate = F.when(could_match(value, vocabulary, threshold), value)
        return closest_entry(candidate, vocabulary, threshold)["entry"]

    check(match_with_prefilter, expected)
