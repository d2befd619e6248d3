"""Range partitioning by ID, so that a job reads and writes only the affected partitions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.storage.scratch import COMPRESSION_OPTIONS

BLOCK = "block"

# Block numbers are taken modulo this prime, which caps the partition count for any range of IDs.
MAX_BLOCKS = 65_521

# A daily load affects few blocks, so each is split across tasks in stripes of consecutive IDs.
WRITERS_PER_BLOCK = 8
IDS_PER_STRIPE = 1024

# For operations that need all rows of an ID together, stripes are assigned round-robin to buckets.
BUCKET = "lane"
BUCKETS_PER_BLOCK = 32
ROWS_PER_TASK = 1 << 18
MIN_ROWS_PER_TASK = 1 << 14


class BlockPartitioning(NamedTuple):
    """Range partitioning on the integer column `key`, with `width` consecutive values per block."""

    key: str
    width: int = 1 << 20

    @property
    def number(self) -> Column:
        """A column expression for each row's partition number."""
        return self._range(self.width, MAX_BLOCKS)

    def touched_by(self, rows: DataFrame) -> set[str]:
        """Return the directory names of the partitions that `rows` map to."""
        block_numbers = rows.select(self.number).distinct().collect()
        return {f"{BLOCK}={block_no}" for (block_no,) in block_numbers}

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance each partition's rows into a few tasks. Spark splits oversized blocks."""
        shuffle_keys = {
            BLOCK: self.number,
            "_stripe": self._range(IDS_PER_STRIPE, WRITERS_PER_BLOCK),
        }
        return (
            rows.withColumns(shuffle_keys)
            .hint("rebalance", *shuffle_keys)
            .drop(*shuffle_keys)
        )

    def in_lanes(self, rows: DataFrame, count: int) -> DataFrame:
        """Add the `BUCKET` column and repartition by it. `count` is the approximate row count.

        Windows partitioned by bucket and the subsequent write then need no further shuffle. The
        number of tasks scales with `count` so that sorts don't spill.
        """
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            count // ROWS_PER_TASK + 1, min(parallelism, count // MIN_ROWS_PER_TASK)
        )
        bucket = self.number * BUCKETS_PER_BLOCK + self._range(
            IDS_PER_STRIPE, BUCKETS_PER_BLOCK
        )
        return rows.withColumn(BUCKET, bucket).repartition(num_tasks, BUCKET)

    def write(self, gathered: DataFrame, path: str) -> None:
        """Write partitioned Parquet sorted by key, with one file per task and partition."""
        sorted_df = gathered.withColumn(BLOCK, self.number).sortWithinPartitions(
            BLOCK, self.key
        )
        sorted_df.write.options(**COMPRESSION_OPTIONS).parquet(path, partitionBy=BLOCK)

    def _range(self, width: int, count: int) -> Column:
        return expr(f"pmod(coalesce({self.key}, 0) div {width}, {count})")
