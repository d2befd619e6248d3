from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.results import evaluate, rows
from tillhouse.frames import literal_frame
from tillhouse.llm.top_k import BlockIndex, quantize, shard_by_id, top_inner_products


def vectors(spark, input_rows):
    return with_conflicting_columns(
        literal_frame(spark, input_rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        others = (
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        )
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), n) for n, vector in others
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("spread", "shard_rows"), [(1, 1 << 16), (40, 25), (10**9, 100)]
)
def test_top_k_matches_brute_force(spark, spread, shard_rows):
    rng = Random(spread)
    lengths = rng.choices([0, 3, 6], [1, 2, 20], k=300)
    input_rows = [
        (n, [rng.randint(-spread, spread) for _ in range(lengths[n])])
        for n in range(300)
    ]
    queries = input_rows[::7]
    candidates = input_rows + input_rows[:30] + [input_rows[1]] * 20
    input_dfs = (vectors(spark, queries * 2), vectors(spark, candidates))
    result_df = top_inner_products(*input_dfs, 8, block_rows=4, shard_rows=shard_rows)
    assert rows(result_df) == brute_force_top_k(queries, candidates, 8)


def test_search_prunes_blocks_below_kth_score():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.integers(-50, 50, (100, 16)), 32, axis=0)
    embeddings = centroids + rng.integers(-2, 3, centroids.shape)
    index = BlockIndex(np.arange(len(embeddings)), embeddings, 32)
    _, _, scores = index.search(np.array([-1]), embeddings[:1], 10)
    assert scores.tolist() == sorted(embeddings @ embeddings[0], reverse=True)[:10]
    assert index.blocks_scored <= 3


def test_range_shards_are_balanced_with_skewed_ids(spark):
    input_rows = [(n, [1]) for n in range(600)] + [(300, [n]) for n in range(600)]
    shards = [
        shard
        for _, shard in rows(
            shard_by_id(vectors(spark, input_rows), 6), "vec_id", "shard"
        )
    ]
    assert shards == sorted(shards)
    assert max(Counter(shards).values()) < 300


def test_skips_invalid_rows_and_allows_fewer_than_k_results(spark):
    input_rows = [
        (1, [1, 2]),
        (2, [-3, 1]),
        (3, None),
        (4, [1, None]),
        (None, [9]),
        (5, [2**62]),
    ]
    df = vectors(spark, input_rows)
    assert rows(top_inner_products(df, df, 20)) == [(1, 1, 2, -1), (2, 1, 1, -1)]


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for queries, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert rows(top_inner_products(queries, candidates, 3)) == []


def test_quantize(spark):
    input_rows = [
        ([0.5, -0.001, 0.0],),
        ([float("nan"), float("-inf"), None, 1e30],),
        (None,),
    ]
    actual = evaluate(spark, quantize("v", 64), "v array<float>", input_rows)
    assert actual == [[32, -1, 0], [None] * 4, None]
