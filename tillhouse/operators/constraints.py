"""Declared table constraints, checked after a load because Parquet cannot enforce them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import union_all


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint, violated when the `broken` predicate is true for `column`."""

    column: str
    rule: str
    broken: Callable[[Column], Column]

    def __str__(self) -> str:
        return f"{self.column} {self.rule}"


def not_null(*columns: str) -> list[RowRule]:
    return [RowRule(column, "NOT_NULL", isnull) for column in columns]


def required_text(column: str, max_length: int) -> list[RowRule]:
    """Return the rules equivalent to `VARCHAR(max_length) NOT NULL`."""
    return [
        *not_null(column),
        RowRule(column, "LENGTH", lambda text: length(text) > max_length),
    ]


def fits_type(column: str, data_type: str) -> RowRule:
    """Require non-null values to be within the range of the narrower `data_type`."""
    return RowRule(
        column, "RANGE", lambda v: v.isNotNull() & v.try_cast(data_type).isNull()
    )


def check(column: str, predicate: Callable[[Column], Column]) -> RowRule:
    """Require `predicate` to be true. A null result counts as a violation."""
    return RowRule(column, "CHECK", lambda value: ~predicate(value).eqNullSafe(True))


@dataclass(frozen=True)
class TableConstraints:
    """The constraints of a table. `foreign_keys` holds (column, referenced table) pairs."""

    table: str
    primary_key: str | None = None
    row_rules: Sequence[RowRule] = ()
    foreign_keys: Sequence[tuple[str, str]] = ()


def count_violations(
    constraints: TableConstraints, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per constraint with its counts of checked rows and violations.

    Keys are pre-aggregated, so a hot key is reduced to one row before it is shuffled.
    """
    df, results = read_table(constraints.table), []
    if key := constraints.primary_key:
        is_violation = isnull(key) | (col("count") > 1)
        results.append(
            _count_group_violations(
                df.groupBy(key).count(), key, "PRIMARY_KEY", is_violation
            )
        )
    for column, parent_table in constraints.foreign_keys:
        parent_keys = (
            read_table(parent_table).select(column, lit(True).alias("known")).distinct()
        )
        key_counts = df.groupBy(column).count().join(parent_keys, column, "left")
        results.append(
            _count_group_violations(key_counts, column, "FOREIGN_KEY", isnull("known"))
        )
    if constraints.row_rules:
        results.append(_count_row_violations(df, constraints.row_rules))
    return union_all(results).select(lit(constraints.table).alias("table_name"), "*")


def _count_group_violations(
    key_counts: DataFrame, column: str, rule: str, is_violation: Column
) -> DataFrame:
    """Count violations of a rule evaluated per key, weighting each key by its row `count`."""
    checked_count = zeroifnull(F.sum("count"))
    violation_count = zeroifnull(F.sum(when(is_violation, col("count"))))
    return key_counts.agg(
        *_build_result_columns(column, rule, checked_count, violation_count)
    )


def _count_row_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Count violations of all row-level rules in a single scan."""

    def build_result(rule: RowRule) -> Column:
        violation_count = count_if(rule.broken(col(rule.column)))
        return struct(
            *_build_result_columns(rule.column, rule.rule, count("*"), violation_count)
        )

    return df.agg(array(*map(build_result, rules)).alias("findings")).select(
        inline("findings")
    )


def _build_result_columns(
    column: str, rule: str, checked_count: Column, violation_count: Column
) -> list[Column]:
    return [
        lit(column).alias("column_name"),
        lit(rule).alias("rule"),
        checked_count.alias("rows_checked"),
        violation_count.alias("violations"),
    ]
