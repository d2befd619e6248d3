"""Graph algorithms over ids. Each pass is materialized to limit recomputation on executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from tillhouse.operators.joins import lookup, union_all
from tillhouse.storage.scratch import materialize

# Each pass at least doubles the distance covered, so this is enough for any chain of bigint ids.
MAX_PASSES = 64


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve (`node`, `target`) pointers to their roots using pointer jumping.

    Each node has one pointer, except for roots, which have none. Returns `node`, its root as
    `target`, and `hops`. The number of passes is logarithmic in the length of the longest chain.
    `pointers` is read twice and should be cheap to compute.
    """
    unresolved = pointers.selectExpr("node", "target", "1L AS hops", "false AS arrived")
    resolved: list[DataFrame] = []
    for _ in range(MAX_PASSES):
        next_pointers = union_all([unresolved, *resolved]).selectExpr(
            "node AS target", "struct(target, hops, arrived) AS onward"
        )
        updated_pointers = materialize(
            lookup(unresolved, next_pointers, "target").selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.arrived, true) AS arrived",
            )
        )
        resolved.append(updated_pointers.filter("arrived"))
        unresolved = updated_pointers.filter("NOT arrived")
        if unresolved.isEmpty():
            return union_all(resolved).drop("arrived")
    raise ValueError("the pointers form a cycle")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of undirected (`a`, `b`) edges to its component's lowest id, `group_id`.

    The lowest ids themselves are omitted. Each pass points every node to its lowest neighbour,
    resolves the roots and contracts the resulting trees. This at least halves the number of
    connected nodes every two passes.
    """
    components = None
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        pointers = edges.groupBy("b").agg(F.min("a")).toDF("node", "target")
        roots = resolve_roots(pointers).select("node", "target")
        assignments = roots.withColumnRenamed("target", "group_id")
        if components is not None:
            assignments = materialize(
                assignments.unionByName(
                    _replace_with_roots(components, "group_id", roots)
                )
            )
        components = assignments
        edges = _deduplicate_edges(
            _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
        )
    return edges.toDF("node", "group_id") if components is None else components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").select(least("a", "b"), greatest("a", "b"))
    return materialize(canonical_edges.toDF("a", "b").distinct())


def _replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(rows, roots.withColumnRenamed("node", column), column)
    return joined.withColumn(column, coalesce("target", column)).drop("target")
