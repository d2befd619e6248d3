"""Group and pair rows that share a key, using salting to handle key skew.

Each bucket is split into slices of about `SLICE_ROWS` members, and a task holds only two at a time.
No pairs are lost: `meet` joins members of different slices, distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from tillhouse.operators.joins import lookup

SLICE_ROWS = 1024


def assign_slices(
    entries: DataFrame, bucket_sizes: DataFrame, id_col: str, slice_rows: int
) -> DataFrame:
    """Inner-join `bucket_sizes` (`key`, `count`) to add a salt `slice` and salt count `slices`."""
    slice_counts = bucket_sizes.select(
        "key", ceil(col("count") / slice_rows).alias("slices")
    )
    # Force a sort-merge join: Spark's estimates ignore explode, so it would broadcast the entries.
    joined = lookup(entries, slice_counts.hint("merge"), "key", how="inner")
    return joined.withColumn("slice", pmod(xxhash64(id_col), "slices"))


def gather(salted_entries: DataFrame, member: Column) -> DataFrame:
    """Aggregate to one row per slice, with a sorted array of its distinct `members`."""
    members = sort_array(collect_set(member))
    return salted_entries.groupBy("key", "slice", "slices").agg(
        members.alias("members")
    )


def meet(visitors: DataFrame, hosts: DataFrame, first_host: Column) -> DataFrame:
    """Join each `visitors` slice to its bucket's `hosts` slices, starting at index `first_host`.

    Both inputs come from `gather` and may have different slice counts. Returns their members in the
    `visitors` and `hosts` columns. The `hosts` input is read twice and should be materialized.
    """
    host_slice_counts = hosts.select("key", "slices").distinct()
    visitors = lookup(visitors.drop("slices"), host_slice_counts, "key", how="inner")
    replicated = visitors.filter(first_host < col("slices")).select(
        "key",
        explode(sequence(first_host, col("slices") - 1)).alias("slice"),
        col("members").alias("visitors"),
    )
    hosts = hosts.select("key", "slice", col("members").alias("hosts"))
    # Force a sort-merge join: broadcasting `hosts` would leave a whole bucket in one task, and the
    # replicated side is much larger than Spark estimates.
    joined = replicated.repartition("key", "slice").join(
        hosts.hint("merge"), ["key", "slice"]
    )
    return joined.drop("key", "slice")
