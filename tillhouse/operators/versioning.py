"""Type 2 slowly changing dimensions (SCD2), processing any number of batches in one pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    lead,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.deliveries import drop_unchanged_records, history_window


@dataclass(frozen=True)
class TrackedColumn:
    """A column that triggers a new version when it changes (by more than `tolerance`, if set).

    `compared_as` normalizes the column before comparison, for example by trimming it.
    """

    column: str
    tolerance: Decimal | None = None
    compared_as: Callable[[str], Column] = col

    def value(self) -> Column:
        return self.compared_as(self.column).alias(self.column)

    def differs(self, current: Column, incoming: Column) -> Column:
        """Return whether this column changed between two structs of tracked values."""
        old = current[self.column]
        new = incoming[self.column]
        if self.tolerance is None:
            return ~old.eqNullSafe(new)
        return F.abs(zeroifnull(new) - zeroifnull(old)) > self.tolerance


def versions(
    records: DataFrame, key: str, tracked_columns: Sequence[TrackedColumn]
) -> DataFrame:
    """Build numbered SCD2 versions with effective date ranges from each key's records.

    `records` has one row per `key` and `opened_batch`, with the batch's `run_date` and the
    `fecha_inicio` to use if the row is the key's first. To extend an existing history, include
    each key's current row; only those rows have a `version`.

    A version is effective from `fecha_inicio` (inclusive) to `fecha_fin` (exclusive), which is the
    run date of its `closed_batch`.
    """
    changes = drop_unchanged_records(
        records, key, [column.value() for column in tracked_columns], by="opened_batch"
    )
    if any(column.tolerance for column in tracked_columns):
        changes = _filter_changes_beyond_tolerance(changes, key, tracked_columns)
    window = history_window(key, by="opened_batch")
    row_number = F.row_number().over(window)
    closed_batch = lead("opened_batch").over(window)
    has_history = "version" in records.columns
    version_offset = zeroifnull(F.min("version").over(window) - 1) if has_history else 0
    return changes.withColumns(
        {
            "version": row_number + version_offset,
            "fecha_inicio": when(row_number == 1, col("fecha_inicio")).otherwise(
                col("run_date")
            ),
            "fecha_fin": lead("run_date").over(window),
            "closed_batch": closed_batch,
            "es_actual": closed_batch.isNull(),
        }
    ).drop("run_date")


def _filter_changes_beyond_tolerance(
    records: DataFrame, key: str, tracked_columns: Sequence[TrackedColumn]
) -> DataFrame:
    """Keep each key's first record and those that differ beyond tolerance from the active version.

    Changes within the tolerance accumulate, so comparing with the previous record is not enough.
    The active version is found by folding over the key's changes so far, at most one per batch.
    """

    def apply_change(current: Column, incoming: Column) -> Column:
        has_changed = reduce(
            or_, (column.differs(current, incoming) for column in tracked_columns)
        )
        return when(has_changed, incoming).otherwise(current)

    change = struct("opened_batch", *(column.value() for column in tracked_columns))
    change_history = sort_array(
        collect_list(change).over(history_window(key, by="opened_batch"))
    )
    active_version = aggregate("_so_far", get("_so_far", 0), apply_change)
    return (
        records.withColumn("_so_far", change_history)
        .filter(active_version["opened_batch"] == col("opened_batch"))
        .drop("_so_far")
    )


def is_effective_on(date_column: str, version: Column | None = None) -> Column:
    """Return whether the joined version, or the `version` struct, is effective on `date_column`."""
    start, end = (
        col(name) if version is None else version[name]
        for name in ("fecha_inicio", "fecha_fin")
    )
    return (start <= col(date_column)) & (end.isNull() | (col(date_column) < end))
