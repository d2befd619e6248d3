"""Deduplication of records within a batch, and change tracking across batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import split_join_candidates


def once(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key and batch. Rows sharing both are identical, so any one can be kept."""
    return rows.dropDuplicates([*keys, "batch_no"])


def split_duplicate_candidates(
    rows: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates on `keys` and unique rows, shuffling only the keys."""
    return split_join_candidates(
        rows, rows.groupBy(*keys).count().filter("count > 1"), keys
    )


def latest(rows: DataFrame, *keys: str, by: str = "batch_no") -> DataFrame:
    """Return the row with the highest `by` per key, preserving nulls. Ties must be identical."""
    return _select_row_per_key(rows, keys, max_by, by)


def get_earliest_records(
    rows: DataFrame, *keys: str, by: str = "batch_no"
) -> DataFrame:
    """Return the row with the lowest `by` per key, preserving nulls. Ties must be identical."""
    return _select_row_per_key(rows, keys, min_by, by)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[..., Column], by: str
) -> DataFrame:
    # Aggregate each column separately, not as a struct, so the optimizer can prune unused columns.
    order_col = col(by)
    aggregates = (
        agg_fn(name, order_col).alias(name) for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*aggregates)


def history_window(*keys: str, by: str = "batch_no") -> WindowSpec:
    """Return a window over each key's records, ordered by `by`. Assumes at most one per batch."""
    return Window.partitionBy(*keys).orderBy(by)


def drop_unchanged_records(
    rows: DataFrame,
    key: str,
    compare_columns: Iterable[ColumnOrName],
    by: str = "batch_no",
) -> DataFrame:
    """Keep each key's first record and any that differ from the previous in `compare_columns`."""
    previous_values = lag("_compared").over(history_window(key, by=by))
    return (
        rows.withColumn("_compared", struct(*compare_columns))
        .withColumn("_unchanged", equal_null("_compared", previous_values))
        .filter("NOT _unchanged")
        .drop("_compared", "_unchanged")
    )


def with_batch_span(rows: DataFrame, key: str) -> DataFrame:
    """Replace `batch_no` with the batch range in which each record is the latest for its key."""
    next_batch = lead("batch_no").over(history_window(key))
    return rows.withColumn("until_batch", next_batch).withColumnRenamed(
        "batch_no", "from_batch"
    )


def within_batch_span() -> Column:
    """Return the join condition that `batch_no` falls within a `with_batch_span` range."""
    return expr(
        "from_batch <= batch_no AND (until_batch IS NULL OR batch_no < until_batch)"
    )
