"""Join helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillhouse.storage.scratch import materialize

# Bloom filter size in 64-bit words, which also caps the number of rows broadcast.
SIEVE_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    where: Column | None = None,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` with few rows per key.

    Spark broadcasts `table` if it is small enough, and otherwise splits skewed partitions across
    tasks. Splitting only works if neither adjacent operator shares the join's partitioning, as an
    aggregate on the same key would. Null-safe equality partitions by its own expressions, so the
    skew join optimization always remains available.

    Spark detects skew by compressed size, so it can miss large numbers of identical rows.
    Aggregate or deduplicate them before the join.

    `where` is an additional join condition over the columns of both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        table = table.dropna(subset=join_keys)
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def split_join_candidates(
    rows: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `filter_keys` and definite non-matches.

    `rows` is not shuffled, and a later join or aggregate only has to shuffle the possible matches.
    Uses a fixed-size, single-hash Bloom filter, so more keys only raise the false positive rate.
    Nulls match each other.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    mask = _bit_mask(key_hash)
    typed_keys = filter_keys.select(
        *(col(key).try_cast(rows.schema[key].dataType).alias(key) for key in on)
    )
    bitmap = typed_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_candidate = zeroifnull("_bits").bitwiseAND(mask) != 0
    return joined.filter(is_candidate).drop(*bitmap.columns), joined.filter(
        ~is_candidate
    ).drop(*bitmap.columns)


def flag_matching_keys(
    rows: DataFrame, lookup_keys: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true if `lookup_keys` contains the row's integer `key` in the same batch.

    The result is exact. Keys are packed into a bitmap, so Spark can broadcast far more of them.
    """
    word_index = shiftright(key, 6)
    mask = _bit_mask(col(key))
    bitmap = lookup_keys.groupBy(word_index.alias("_word"), "batch_no").agg(
        bit_or(mask).alias("_bits")
    )
    return (
        lookup(
            rows.withColumn("_word", word_index),
            materialize(bitmap),
            ["_word", "batch_no"],
        )
        .withColumn(flag_column, (col("_bits").bitwiseAND(mask) != 0).eqNullSafe(True))
        .drop("_word", "_bits")
    )


def _bit_mask(number: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )


def join_batch_attributes(rows: DataFrame, batch_attributes: DataFrame) -> DataFrame:
    """Broadcast-join `batch_attributes`, which must have at most one row per batch."""
    return rows.join(broadcast(batch_attributes), "batch_no", "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
