"""Column expressions for date keys, seasons and ages."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    day,
    floor,
    lit,
    make_date,
    trunc,
    when,
    year,
)

from tillhouse.functions import ColumnOrName, as_column

BEGINNING_OF_TIME = date(1900, 1, 1)
DAYS_PER_YEAR = 365.25


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, unaffected by the session or host time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + day(date_col)


def from_date_key(key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    key = as_column(key)
    return make_date(
        (key / 10000).cast("int"), (key % 10000 / 100).cast("int"), key % 100
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def season(date_col: ColumnOrName) -> Column:
    """Return the Southern Hemisphere season for the date's calendar month."""
    month = F.month(date_col)
    return (
        when(month.isin(12, 1, 2), "Verano")
        .when(month <= 5, "Otoño")
        .when(month <= 8, "Invierno")
        .when(month <= 11, "Primavera")
    )


def age(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age in full years at `as_of`. A Feb 29 birthday is not reached on Feb 28."""
    return floor((to_date_key(as_of) - to_date_key(birth_date)) / 10000).cast("int")


def age_by_days(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return days / 365.25, truncated toward zero. May differ from `age` by 1 near a birthday."""
    return (datediff(as_of, birth_date) / DAYS_PER_YEAR).cast("int")
