"""Money and quantity measures. Decimal amounts keep sums and hashes exact and deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, concat_ws, md5, try_divide, when, zeroifnull

from tillhouse.functions import ColumnOrName, as_column


def extended_amount(quantity: ColumnOrName, unit_amount: ColumnOrName) -> Column:
    """Multiply a quantity by a unit price or cost, rounding half up to cents."""
    return (as_column(quantity) * as_column(unit_amount)).cast("decimal(20,2)")


def row_hash(*measures: ColumnOrName) -> Column:
    """MD5-hash '|'-joined two-decimal measures. They must be non-null, as nulls are skipped."""
    return md5(concat_ws("|", *measures))


def is_sold_by_weight(unit: ColumnOrName) -> Column:
    """Check whether the unit contains "kg" (case-insensitive)."""
    return as_column(unit).rlike("(?iu)kg")


def round_up_units(quantity: ColumnOrName, unless: Column) -> Column:
    """Round a positive quantity up to whole units, except where `unless` is true."""
    return (
        when(unless, as_column(quantity))
        .otherwise(ceil(quantity))
        .cast("decimal(12,2)")
    )


def total(amount: ColumnOrName) -> Column:
    """Sum an amount exactly as decimal(38,2), returning 0 for empty or all-null input."""
    return zeroifnull(F.sum(as_column(amount).cast("decimal(28,2)")))


def totals(*col_names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in col_names]


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return try_divide(as_column(dividend).cast("double"), divisor)
