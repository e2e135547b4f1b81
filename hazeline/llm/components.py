"""Connected components of a graph with integer nodes, by hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import lookup
from hazeline.scratch import Checkpoints


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(a, b)`` links with its component's minimum node, which itself gets no row.

    Every edge points to its smaller endpoint. Each iteration shortcuts a node's minimum edge to its grandparent, and
    rewires its other edges to connect the parents of their endpoints. Paths halve until every component is a star.
    """
    edge_checkpoints = Checkpoints("edges")
    parent_checkpoints = Checkpoints("parents")
    rewired = links.selectExpr("a", "b", "true AS has_moved")
    while True:
        grouped = rewired.filter("a <> b").groupBy(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("target")
        )
        edges = edge_checkpoints.save(
            grouped.agg(F.max("has_moved").alias("has_moved"))
        )
        if not edges.filter("has_moved").count():
            return edges.selectExpr("node", "target AS component")
        parents = parent_checkpoints.save(
            edges.groupBy("node").agg(F.min("target").alias("parent"))
        )
        target_parents = parents.selectExpr("node AS target", "parent AS above")
        rewired = lookup(
            lookup(edges, parents, ["node"]),
            target_parents,
            ["target"],
            "left",
            like=edges,
        ).selectExpr(
            "if(target = parent, node, parent) AS a",
            "coalesce(above, target) AS b",
            "target <> parent OR above IS NOT NULL AS has_moved",
        )
