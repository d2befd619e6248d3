"""Strict parsers for raw string columns. Missing or malformed values parse to null.

Spark's casts alone are too lenient: they accept `2024-3` as a date and non-ASCII digits as a
number. A regex therefore validates the format, and the cast only converts the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillhouse.functions import ColumnOrName, as_column

# Fast path: nearly all numbers have this format, which is cheaper to match.
_PLAIN_NUMBER = r"\A[.\d]++\z"
_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?+0*\d{{1,4}})?+"
# These evaluate to zero, but the cast would reject 0e99 and stall a task on 1e-999999999.
_ZERO_OR_UNDERFLOW = (
    rf"[+-]?+(?:0++\.?+0*+|\.0++)[eE][+-]?+\d++|{_MANTISSA}[eE]-0*+\d{{5,}}"
)
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ID = r"[+-]?+\d++"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    text = as_column(text)
    return text.isNull() | _matches_pattern(text, "")


def parse_number(text: ColumnOrName, decimal_type: str) -> Column:
    """Parse `text` as `decimal_type`, rounding half up. Returns null on overflow."""
    text = as_column(text)
    return coalesce(
        when(
            text.rlike(_PLAIN_NUMBER) | _matches_pattern(text, _NUMBER),
            text.try_cast(decimal_type),
        ),
        when(_matches_pattern(text, _ZERO_OR_UNDERFLOW), lit(0).cast(decimal_type)),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse `text` as a valid yyyy-MM-dd date in year 1 or later."""
    text = as_column(text)
    return when(_matches_pattern(text, _DATE), text.try_cast("date"))


def parse_id(text: ColumnOrName) -> Column:
    """Parse `text` as a bigint. Returns null on overflow."""
    text = as_column(text)
    return when(_matches_pattern(text, _ID), text.try_cast("bigint"))
