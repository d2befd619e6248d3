from random import Random

import pytest

from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.operators import graph


def test_resolve_roots_converges_in_few_passes_on_long_chain(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_PASSES", 9)
    pointers_df = spark.range(1, 200).selectExpr("id AS node", "id - 1 AS target")
    assert rows(graph.resolve_roots(pointers_df)) == [
        (node, 0, node) for node in range(1, 200)
    ]


def test_resolve_roots_raises_on_cycle(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_PASSES", 3)
    with pytest.raises(ValueError, match="cycle"):
        graph.resolve_roots(
            literal_frame(spark, [(1, 2), (2, 1)], "node bigint, target bigint")
        )


def test_connected_components_match_brute_force(spark):
    rng = Random(5)
    path = rng.sample(range(1000, 1060), 60)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    edges += [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2050)),
        (7000, 7000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        rows(
            graph.find_connected_components(
                literal_frame(spark, edges, "a bigint, b bigint")
            )
        )
        == expected
    )


def test_empty_graph_has_no_components(spark):
    assert (
        rows(
            graph.find_connected_components(
                literal_frame(spark, [], "a bigint, b bigint")
            )
        )
        == []
    )
