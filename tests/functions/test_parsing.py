"""All malformed inputs in these tests are synthetic."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest

from tests.support import by_hand
from tests.support.results import evaluate
from tillhouse.functions.parsing import parse_date, parse_id, parse_number, is_blank


def read(spark, expression, texts):
    return evaluate(spark, expression, "text string", [(text,) for text in texts])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("12.5", "12.50"),
        (" \t+5.\r\n", "5.00"),
        (".5", "0.50"),
        ("1E3", "1000.00"),
        ("1e+00003", "1000.00"),
        ("2.345", "2.35"),
        ("-2.345", "-2.35"),
        ("-0.0", "0.00"),
        ("9999999999.994", "9999999999.99"),
        ("0." + "3" * 60, "0.33"),
        ("0" * 60 + "7", "7.00"),
        ("0e99", "0.00"),
        ("1e-999999999", "0.00"),
    ],
)
def test_parse_number_rounds_half_up_to_cents(spark, text, expected):
    assert read(spark, parse_number("text", "decimal(12,2)"), [text]) == [
        Decimal(expected)
    ]


def test_parse_number_returns_null_for_invalid_or_out_of_range_input(spark):
    invalid = [
        None,
        "",
        ".",
        "12,50",
        "$ 4",
        "NaN",
        "Infinity",
        "1e",
        "1 2",
        "٣",
        "\x011",
        "1d",
    ]
    too_large = ["9999999999.995", "1e10", "1e999999999"]
    assert set(
        read(spark, parse_number("text", "decimal(12,2)"), invalid + too_large)
    ) == {None}


@pytest.mark.parametrize("digits", [5, 12])
def test_parse_number_matches_exact_arithmetic(spark, digits):
    rng = Random(digits)
    alphabet = "00159995..eE+- \t,x"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(5000)]
    expected = [by_hand.number(text, digits) for text in texts]
    assert read(spark, parse_number("text", f"decimal({digits},2)"), texts) == expected


def test_parse_date_requires_valid_full_iso_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "\n0001-01-01 ": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        "2024-03",
        "0000-01-01",
        "2024-01-01 10:00",
        "x",
    ]
    assert read(spark, parse_date("text"), valid) == list(valid.values())
    assert set(read(spark, parse_date("text"), invalid)) == {None}


def test_parse_id_accepts_only_integers_in_long_range(spark):
    texts = [" +7 ", "-3", "007", str(2**63 - 1), str(2**63), "5.0", "1e2", "", None]
    assert read(spark, parse_id("text"), texts) == [
        7,
        -3,
        7,
        2**63 - 1,
        None,
        None,
        None,
        None,
        None,
    ]


def test_is_blank_matches_only_null_empty_and_ascii_whitespace(spark):
    texts = [None, "", " \t\r\n\v\f", "\u00a0", "x"]
    assert read(spark, is_blank("text"), texts) == [True, True, True, False, False]
