from decimal import Decimal

from tests.support.results import evaluate
from tillhouse.functions.measures import (
    extended_amount,
    safe_divide,
    row_hash,
    is_sold_by_weight,
    total,
    round_up_units,
)


def test_extended_amount_rounds_half_up_and_does_not_overflow(spark):
    line_items = [
        (Decimal("0.5"), Decimal("0.05")),
        (Decimal("1e8"), Decimal("9999999999.99")),
    ]
    actual = evaluate(
        spark, extended_amount("q", "p"), "q decimal(12,2), p decimal(12,2)", line_items
    )
    assert actual == [Decimal("0.03"), Decimal("999999999999000000")]


def test_row_hash_formats_measures_with_two_decimals(spark):
    schema = ", ".join(f"{name} decimal(12,2)" for name in "abcde")
    measures = tuple(map(Decimal, ("3", "1221.43", "3664.29", "0", "3664.29")))
    hashes = evaluate(spark, row_hash(*"abcde"), schema, [measures])
    assert hashes == ["b7e8e83fa9e9e353245e66cf023ee872"]


def test_quantities_round_up_unless_sold_by_weight(spark):
    line_items = [
        (Decimal("0.93"), unit) for unit in ("kg", " Bolsa 5KG", "litro", None)
    ]
    rounded_quantity = round_up_units("quantity", unless=is_sold_by_weight("unit"))
    actual = evaluate(
        spark, rounded_quantity, "quantity decimal(10,2), unit string", line_items
    )
    assert actual == [Decimal("0.93"), Decimal("0.93"), 1, 1]


def test_total_of_all_null_column_is_zero(spark):
    assert evaluate(spark, total("net"), "net decimal(12,2)", [(None,)]) == [0]


def test_safe_divide_by_zero_returns_null(spark):
    assert evaluate(spark, safe_divide("a", "b"), "a int, b int", [(1, 4), (1, 0)]) == [
        0.25,
        None,
    ]
