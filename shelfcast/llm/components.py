"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from shelfcast.llm.tables import HotKeySalts, stored


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its connected component.

    Roots have no row of their own. The number of iterations is logarithmic in the component size, even for chains.
    Each iteration is materialized, so losing an executor recomputes at most one of them.
    """
    edges = _orient_edges(edge_list)
    for step in cycle((_large_star, _small_star)):
        symmetric_edges = edges.union(edges.select("root", "node"))
        nodes = stored(
            symmetric_edges.groupBy("node").agg(
                F.min("root").alias("lowest"), count("*").alias("degree")
            )
        )
        if nodes.filter("lowest < node AND degree > 1").isEmpty():
            return edges
        edges = _orient_edges(
            step(
                edges,
                nodes.select("node", "lowest"),
                HotKeySalts(nodes.select("node", "degree")),
            )
        )


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    return stored(edges.distinct())


def _large_star(edges: DataFrame, nodes: DataFrame, hubs: HotKeySalts) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = edges.toDF("larger", "node")
    return hubs.join(larger_neighbours, nodes, "node", by="larger").select(
        "larger", least("node", "lowest")
    )


def _small_star(edges: DataFrame, nodes: DataFrame, hubs: HotKeySalts) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return hubs.join(edges, nodes, "node", by="root").selectExpr(
        "if(root = lowest, node, root)", "lowest"
    )
