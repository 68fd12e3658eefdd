"""Connected components of a graph given as an edge table, by alternating star steps.

Each step rewires every node's neighbours to the smallest node among them, so paths shrink
to stars in a few steps whatever the size of a component. A step is two aggregations and
two joins on node ids; no component, however large, is gathered in one task. Joins on a hub
with very many neighbours are split by Adaptive Query Execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.store import land


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it: neighbours above the
    node in the large star, the node and its neighbours below it in the small star."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next"))
    around = down.unionByName(down.select(F.col("next").alias("node"), F.col("node").alias("next"))) if large else down
    low = around.groupBy("node").agg(F.min("next").alias("low"))
    low = low.select("node", F.least("node", "low").alias("low"))
    linked = around.join(low, "node")
    if large:
        linked = linked.where(F.col("next") > F.col("node"))
        rewired = linked.select(F.col("next").alias("a"), F.col("low").alias("b"))
    else:
        rewired = linked.select(F.col("next").alias("a"), F.col("low").alias("b")).unionByName(
            low.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return rewired.where("a != b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is linked to one smaller node, which has no smaller one itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    links = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return links.where("up > 1 or up > least").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``, of one orderable type);
    the root is the component's smallest node. Loops, repeated edges and null ends are
    ignored; no edges give no rows."""
    edges = land(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _all_stars(edges):
        edges = land(_star(_star(edges, large=True), large=False), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
