"""Tests for parsing numbers, ages and lists from strings, with ANSI mode on and off."""

from __future__ import annotations

from math import inf, nan

import pytest

from caseload.functions.ages import age, age_group, age_group_labels, parse_year_prefix
from caseload.functions.parsing import split_distinct_items, to_double, to_int
from caseload.plans.local import local_table
from tests.support import assert_same_rows

# Synthetic inputs, many deliberately malformed: (text, expected int, expected double).
NUMBER_CASES = [
    ("2", 2, 2.0),
    (" 2 ", 2, 2.0),
    ("\t2\r\n", 2, 2.0),
    ("+3", 3, 3.0),
    ("1.0", 1, 1.0),
    ("1.9", 1, 1.9),
    ("-1.9", -1, -1.9),
    (".5", 0, 0.5),
    ("-.5", 0, -0.5),
    ("1.", 1, 1.0),
    ("0.99999999999999999999", 0, 1.0),
    ("000000000000000000012", 12, 12.0),
    ("2147483647.9", 2**31 - 1, 2147483647.9),
    ("-2147483648", -(2**31), -2147483648.0),
    ("3000000000", None, 3e9),
    ("1e1", None, 10.0),
    ("NaN", None, nan),
    ("-Infinity", None, -inf),
    *(
        (text, None, None)
        for text in ["abc", "x", "27,4", "35%", "1 .5", ".", "+", " ", "", None]
    ),
]

# Synthetic birth dates: (text, expected age, expected year prefix).
DATE_CASES = [
    ("1980-05-17", 45, 1980.0),
    ("1980", 45, 1980.0),
    ("1980-99-99", 45, 1980.0),
    ("2030-01-01", -5, 2030.0),
    ("1980/05/17", None, 1980.0),
    ("19800517", -19798492, 1980.0),
    ("17-05-1980", 2008, None),
    (" 1980-05-17", 45, 198.0),
    ("1980.0-01-01", None, 1980.0),
    ("-1980", None, -198.0),
    ("unknown", None, None),
    (None, None, None),
]


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def make_text_df(spark, cases):
    return local_table(spark, [case[:1] for case in cases], "text STRING")


def test_parses_ints_and_doubles(spark, either_mode):
    result = make_text_df(spark, NUMBER_CASES).select(
        "text", to_int("text"), to_double("text")
    )
    assert_same_rows(result, NUMBER_CASES)


def test_parses_age_and_year_prefix_from_birth_date(spark, either_mode):
    assert_same_rows(
        make_text_df(spark, DATE_CASES).select(
            "text", age("text"), parse_year_prefix("text")
        ),
        DATE_CASES,
    )


def test_age_group_bounds_are_inclusive(spark):
    cases = [
        (-5, "0-19"),
        (19, "0-19"),
        (20, "20-39"),
        (79, "60-79"),
        (80, "80+"),
        (None, None),
    ]
    ages = local_table(spark, [case[:1] for case in cases], "age INT")
    assert_same_rows(ages.select("age", age_group()), cases)


@pytest.mark.parametrize("edges", [(), (0, 10), (40, 20), (20, 20)])
def test_invalid_age_group_edges_are_rejected(edges):
    with pytest.raises(ValueError, match="positive and rising"):
        age_group_labels(edges)


def test_split_distinct_items_trims_and_deduplicates(spark):
    cases = [
        (" a , b,,a ,B ", ["a", "b", "B"]),
        (" , ", []),
        ("x y\t", ["x y\t"]),
        (None, None),
    ]
    assert_same_rows(
        make_text_df(spark, cases).select("text", split_distinct_items("text")), cases
    )
