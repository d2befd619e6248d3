"""Exact top-k inner-product search with block-max pruning (Mallia et al. 2024).

Candidates are range-partitioned by id into shards, and each shard is split into blocks of adjacent
ids. A block stores its vectors and the minimum and maximum of each dimension, which give an upper
bound on its scores. A query scores blocks in descending order of upper bound and stops at the
first whose bound is below its k-th best score. The per-shard results are then merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.documents import materialize_and_clean_shuffle

QUERY_BATCH_SIZE = 1024
# Inner products of vectors with a squared norm below this fit in a long.
MAX_SQUARED_NORM = 9.2e18
# Integers below this are exact as doubles, for which matrix multiplication is much faster.
MAX_EXACT_DOUBLE_INT = 2.0**53

_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component to floor(`scale` * x), or null if it is non-finite or overflows."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector_col, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_rows: int = 64,
    shard_rows: int = 1 << 16,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Candidates with
    the query's own id are excluded, and ties go to the lower id. Each task holds about `shard_rows`
    rows from each input.

    Rows are dropped if the id, the vector or any component is null, or if the norm is large enough
    for a score to overflow. Vectors with fewer dimensions are zero-padded. Duplicate candidates
    each get a rank. Queries with the same id share a ranking, and duplicate queries count once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize_and_clean_shuffle(_prepare_vectors(queries))
    num_groups = max(ceil(queries.count() / shard_rows), 1)
    queries = queries.withColumn("group", pmod(F.hash("vec_id", "vector"), num_groups))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(candidates.count() / shard_rows), ceil(parallelism / num_groups)
    )
    candidates = shard_by_id(_prepare_vectors(candidates), num_shards)

    def replicate_and_group(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.repartition(
            num_shards * num_groups, "shard", "group"
        ).groupBy("shard", "group")

    def search_cogroup(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_group, shard, k, block_rows)

    shard_results = (
        replicate_and_group(queries, "shard", num_shards)
        .cogroup(replicate_and_group(candidates, "group", num_groups))
        .applyInArrow(
            search_cogroup, "query_id long, vec_id long, score long, copies long"
        )
    )
    exploded_copies = explode(sequence(lit(1), least("copies", lit(k))))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shard_results.withColumn("copies", exploded_copies)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def shard_by_id(df: DataFrame, num_shards: int) -> DataFrame:
    """Range-partition `df` evenly by `vec_id` and materialize it with a `shard` below `num_shards`.

    Block bounds are tight only if adjacent ids stay together. A hot id is spread across
    consecutive shards.
    """
    partitioned = df.repartitionByRange(num_shards, "vec_id", xxhash64("vector"))
    return materialize_and_clean_shuffle(
        partitioned.withColumn("shard", spark_partition_id() % num_shards)
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate the rest, recording each row's count in `copies`."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
        .groupBy("vec_id", "vector")
        .agg(count("*").alias("copies"))
    )


class BlockIndex:
    """One shard's vectors sorted by id, with each block's per-dimension minimum and maximum."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        self.ids = ids
        self.vectors = vectors
        self.block_rows = block_rows
        block_starts = np.arange(0, len(ids), block_rows)
        self.highest = np.maximum.reduceat(vectors, block_starts).astype(float)
        self.lowest = np.minimum.reduceat(vectors, block_starts).astype(float)
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top `k` matches as three rows: query index, vector index and score.

        Each query visits blocks in its own order. All queries advance in rounds that double in
        size, so those that need the same block can score it in one matrix multiplication.
        """
        abs_score_bounds = np.abs(queries) @ np.maximum(self.highest, -self.lowest).max(
            axis=0
        )
        dtype = float if abs_score_bounds.max() < MAX_EXACT_DOUBLE_INT else np.int64
        # Negative weights score highest at a dimension's minimum. The margin covers rounding error.
        bounds = (
            queries.clip(min=0) @ self.highest.T + queries.clip(max=0) @ self.lowest.T
        )
        bounds += abs_score_bounds[:, None] * 1e-9
        block_order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, block_order, axis=1)

        queries = queries.astype(dtype)
        top_matches = np.zeros((3, 0), np.int64)
        kth_scores = np.full(len(queries), _NO_SCORE)
        for round_idx in range(block_order.shape[1].bit_length()):
            round_slice = slice(2**round_idx - 1, 2 ** (round_idx + 1) - 1)
            query_idx, position = np.nonzero(
                bounds[:, round_slice] >= kth_scores[:, None]
            )
            needs_scoring = np.zeros(block_order.shape[::-1], bool)
            needs_scoring[
                block_order[:, round_slice][query_idx, position], query_idx
            ] = True
            matches = [
                self._score(
                    block,
                    np.flatnonzero(needs_scoring[block]),
                    query_ids,
                    queries,
                    kth_scores,
                )
                for block in np.flatnonzero(needs_scoring.any(axis=1))
            ]
            top_matches = _keep_top_k(
                np.concatenate([top_matches, *matches], axis=1), k, kth_scores
            )
        return top_matches

    def _score(
        self,
        block: int,
        active_idx: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        kth_scores: np.ndarray,
    ) -> np.ndarray:
        """Score a block for the active queries, keeping matches at or above their k-th score."""
        self.blocks_scored += len(active_idx)
        rows = slice(block * self.block_rows, (block + 1) * self.block_rows)
        scores = (
            queries[active_idx] @ self.vectors[rows].T.astype(queries.dtype)
        ).astype(np.int64)
        is_not_self = query_ids[active_idx, None] != self.ids[rows]
        query_idx, row_idx = np.nonzero(
            (scores >= kth_scores[active_idx, None]) & is_not_self
        )
        return np.stack(
            [active_idx[query_idx], rows.start + row_idx, scores[query_idx, row_idx]]
        )


def _keep_top_k(matches: np.ndarray, k: int, kth_scores: np.ndarray) -> np.ndarray:
    """Keep the top `k` columns per query, updating `kth_scores` in place for queries with `k`."""
    query_idx, row_idx, scores = matches
    matches = matches[:, np.lexsort((row_idx, -scores, query_idx))]
    rank = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    kth_scores[matches[0, rank == k - 1]] = matches[2, rank == k - 1]
    return matches[:, rank < k]


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, block_rows: int
) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if len(queries) and len(shard):
        shard = shard.sort_by("vec_id")
        num_dims = pc.max(pc.list_value_length(shard["vector"])).as_py()
        index = BlockIndex(
            shard["vec_id"].to_numpy(), _to_matrix(shard, num_dims), block_rows
        )
        copies = shard["copies"].to_numpy()
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries.slice(start, QUERY_BATCH_SIZE)
            query_ids = batch["vec_id"].to_numpy()
            query_idx, row_idx, scores = index.search(
                query_ids, _to_matrix(batch, num_dims), k
            )
            results.append(
                np.stack(
                    [query_ids[query_idx], index.ids[row_idx], scores, copies[row_idx]]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score", "copies"]
    )


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padding or truncating them to `num_dims` components.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    vectors = pc.list_slice(table["vector"], 0, max(num_dims, 1))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(table), max(num_dims, 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
