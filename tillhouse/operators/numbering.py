"""Gapless surrogate keys and ranking at any scale, without a single-partition sort.

Both split the sort order into buckets. Rows are numbered within each bucket in parallel. A running
total of the bucket sizes, the only serial step, gives each bucket's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    log2,
    row_number,
    shiftleft,
    shiftright,
    signum,
    when,
    xxhash64,
)

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

MAX_BUCKET_BITS = 16
ID_BLOCK_BITS = 10
ROWS_PER_BUCKET = 1 << 18

# Ranked amounts are binned into bands about 2% wide; a decimal(38,2) spans under 8,000 bands.
BANDS_PER_DOUBLING = 32


def id_block(ids: ColumnOrName) -> Column:
    """Return a `spread_by` expression that groups adjacent ids so stored files compress well."""
    return shiftright(ids, ID_BLOCK_BITS)


def assign_keys(
    rows: DataFrame,
    key: str,
    *,
    spread_by: ColumnOrName,
    order_by: Sequence[str],
    batch: str = "batch_no",
    after: Column | int = 0,
    gather_by: Column | None = None,
) -> DataFrame:
    """Add a gapless surrogate `key` starting at `after` + 1, numbering earlier batches first.

    `order_by` must be unique within a batch, and `spread_by` must not be skewed. Keys depend only
    on these values, so they are deterministic across task retries, file layouts and cluster
    sizes. `rows` is read twice and should be cheap to compute.

    `gather_by` is a number with a bounded range, such as a table's partition. Rows with the same
    value are numbered together and distributed over only as many tasks as their count requires.
    """
    # Use a few buckets per shuffle partition. Buckets are the leading bits of the hash that rows
    # are ordered by, so the bucket count does not affect the keys.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(num_partitions.bit_length() + 2, MAX_BUCKET_BITS)
    sort_hash = xxhash64(spread_by)
    if gather_by is None:
        bucketed = rows.withColumn("_bucket", shiftright(sort_hash, 64 - bucket_bits))
    else:
        bucketed = _assign_buckets_by_size(
            rows.withColumn("_group", gather_by), sort_hash, batch
        )

    offsets = _compute_bucket_offsets(bucketed, "_bucket", batch, after)
    position = row_number().over(
        Window.partitionBy("_bucket", batch).orderBy(sort_hash, *order_by)
    )
    return (
        bucketed.withColumn("_position", position)
        .join(offsets, ["_bucket", batch], "left")
        .withColumn(key, col("_start") + col("_position"))
        .drop("_bucket", "_start", "_position")
    )


def row_number_in_bucket(
    condition: Column, bucket: str, order_by: Sequence[str]
) -> Column:
    """Number rows matching `condition` from 1 per `bucket` and batch. Other rows get null."""
    bucket_window = Window.partitionBy(bucket, "batch_no").orderBy(*order_by)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return when(condition, count_if(condition).over(running_window))


def assign_keys_from_positions(
    rows: DataFrame, key: str, *, bucket: str, position: str, after: int
) -> DataFrame:
    """Assign keys like `assign_keys` to materialized rows numbered by `row_number_in_bucket`.

    Only the bucket sizes are shuffled.
    """
    offsets = materialize(_compute_bucket_offsets(rows, bucket, "batch_no", after))
    joined = rows.join(offsets, [bucket, "batch_no"], "left")
    return joined.withColumn(key, col("_start") + col(position)).drop("_start")


def _compute_bucket_offsets(
    rows: DataFrame, bucket: str, batch: str, after: Column | int
) -> DataFrame:
    """Return the key offset (first key minus one) per bucket and batch as `_start`."""
    bucket_sizes = rows.groupBy(bucket, batch).count()
    preceding_count = F.sum("count").over(Window.orderBy(batch, bucket)) - col("count")
    return bucket_sizes.select(bucket, batch, (preceding_count + after).alias("_start"))


def _assign_buckets_by_size(
    rows: DataFrame, sort_hash: Column, batch: str
) -> DataFrame:
    """Replace `_group` with a `_bucket` id ordered by group, then by `sort_hash`."""
    num_buckets = least(ceil(count("*") / ROWS_PER_BUCKET), lit(1 << MAX_BUCKET_BITS))
    bucket_counts = rows.groupBy("_group", batch).agg(num_buckets.alias("_buckets"))
    hash_prefix = shiftright(sort_hash, 64 - MAX_BUCKET_BITS) + (
        1 << MAX_BUCKET_BITS - 1
    )
    first_bucket = shiftleft(col("_group").cast("bigint"), MAX_BUCKET_BITS)
    return (
        lookup(rows, broadcast(bucket_counts), ["_group", batch], nulls_match=True)
        .withColumn(
            "_bucket",
            first_bucket + shiftright(hash_prefix * col("_buckets"), MAX_BUCKET_BITS),
        )
        .drop("_group", "_buckets")
    )


def last_key(stored: DataFrame, key: str) -> int:
    """Return the highest key assigned so far, or 0 if there are no positive keys."""
    (max_key,) = stored.agg(F.max(key)).first()
    return max(max_key or 0, 0)


def running_total(column: str) -> Column:
    """Return the running total of `column` for a DataFrame with one row per batch."""
    return F.sum(column).over(Window.orderBy("batch_no"))


def rank_descending(
    rows: DataFrame, within: Sequence[str], by: str, name: str
) -> DataFrame:
    """Add SQL's `rank()` in descending order of the non-null amount `by`, for groups of any size.

    Ties are aggregated before the shuffle, so a window partition holds only the distinct amounts
    in one narrow band of one group. `rows` is read several times and should be materialized.
    """
    band = floor(signum(by) * log2(F.abs(by) + 1.0) * BANDS_PER_DOUBLING)
    amount_counts = rows.groupBy(*within, by).count().withColumn("_band", band)
    band_counts = amount_counts.groupBy(*within, "_band").agg(
        F.sum("count").alias("count")
    )

    def count_rows_above(column: str, *partition_keys: str) -> Column:
        descending_window = Window.partitionBy(*partition_keys).orderBy(desc(column))
        return F.sum("count").over(descending_window) - col("count")

    band_offsets = band_counts.select(
        *within, "_band", count_rows_above("_band", *within).alias("_start")
    )
    amount_offsets = amount_counts.withColumn(
        "_above", count_rows_above(by, *within, "_band")
    )
    ranks = lookup(
        amount_offsets, band_offsets, ["_band", *within], nulls_match=True
    ).select(*within, by, (col("_start") + col("_above") + 1).alias(name))
    return lookup(rows, ranks, [by, *within], nulls_match=True)
