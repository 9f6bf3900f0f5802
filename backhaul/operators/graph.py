"""Compute the connected components of a graph from its edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, log2, struct, xxhash64

from backhaul.operators.relational import lookup_join
from backhaul.runtime import materialize, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` in the edges (a, b) that is connected to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration merges every node into its highest-ranked neighbour, which shrinks
    even a long chain by a constant factor. High-degree nodes rank first, so a star contracts in one iteration.
    """
    mappings = []
    edges = stage(_normalize_edges(edges))
    while not mappings or not edges.isEmpty():
        mapping = materialize(_get_top_ranked_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            mapped_edges = lookup_join(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = mapped_edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = stage(_normalize_edges(edges))

    components = mappings.pop()
    for mapping in reversed(mappings):
        roots = components.selectExpr("node AS component", "component AS final")
        components = lookup_join(mapping, roots, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _get_top_ranked_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's top neighbour (itself included), ranked by log2 degree bucket, then by a seeded hash."""
    neighbours = edges.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    rank = struct(
        floor(log2(count("*"))), xxhash64(lit(seed), "neighbour"), "neighbour"
    )
    ranked = lookup_join(
        neighbours,
        neighbours.groupBy("neighbour").agg(rank.alias("rank")),
        ["neighbour"],
    )
    return ranked.groupBy("node").agg(F.max("rank")["neighbour"].alias("component"))
