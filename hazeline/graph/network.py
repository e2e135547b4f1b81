"""The station graph: edge validation and message passing."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import SaltedRows, lookup
from hazeline.scratch import materialize
from hazeline.sizes import fits_broadcast

ENDPOINT_COLUMNS = ("src_station_id", "dst_station_id")


def with_edge_status(
    df: DataFrame, stations: DataFrame, edges: DataFrame | None = None
) -> DataFrame:
    """Add ``status``: ``missing_end`` for a null endpoint, ``unknown_end`` for an unregistered one, else ``valid``.

    If ``df`` was aggregated from a stored edge list, pass that as ``edges``; hot keys are cheaper to detect there.
    """
    skew_reference = (df if edges is None else edges).select(*ENDPOINT_COLUMNS)
    flagged = df
    for endpoint in ENDPOINT_COLUMNS:
        registered = stations.selectExpr(
            f"station_id AS {endpoint}", f"true AS knows_{endpoint}"
        )
        flagged = lookup(flagged, registered, [endpoint], "left", skew_reference)
    status = """
        CASE WHEN src_station_id IS NULL OR dst_station_id IS NULL THEN 'missing_end'
             WHEN knows_src_station_id AND knows_dst_station_id THEN 'valid'
             ELSE 'unknown_end' END
    """
    return flagged.select(*df.columns, F.expr(status).alias("status"))


def summarise_edge_pairs(edges: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each distinct endpoint pair with its row count, its status, and whether the reverse pair exists."""
    pairs = with_edge_status(
        edges.groupBy(*ENDPOINT_COLUMNS).agg(F.count("*").alias("edge_rows")),
        stations,
        edges,
    )
    both_directions = F.expr(
        "count(*) OVER (PARTITION BY array_sort(array(src_station_id, dst_station_id))) = 2"
    )
    two_way = F.expr("status <> 'missing_end'") & (
        both_directions | F.expr("src_station_id = dst_station_id")
    )
    return pairs.withColumn("two_way", two_way)


class MessageRouter:
    """Sends each station's state along its outgoing links and a self-loop.

    Since a station's own state arrives like any other message, each iteration of an algorithm needs one join and one
    aggregation, and the query plan grows linearly with the number of iterations.
    """

    def __init__(self, links: DataFrame, stations: DataFrame) -> None:
        self_loops = stations.selectExpr(
            "station_id AS sender", "station_id AS receiver", "true AS is_own"
        )
        self._links = links.withColumn("is_own", F.lit(False)).unionByName(
            self_loops, allowMissingColumns=True
        )
        self._salted = (
            None if fits_broadcast(self._links) else SaltedRows(self._links, ["sender"])
        )

    def deliver(self, state: DataFrame) -> DataFrame:
        """Return one row per message: the receiving ``station_id``, sender state, link columns and ``is_own``."""
        sender_state = state.withColumnRenamed("station_id", "sender")
        if self._salted is None:
            messages = sender_state.join(F.broadcast(self._links), "sender")
        else:
            # A sort-merge join would re-sort the links in every iteration.
            messages = self._salted.join(sender_state, strategy="shuffle_hash")
        return messages.withColumnRenamed("receiver", "station_id")


class Network:
    """The registered stations and the edges between them. Edges with a null or unknown endpoint are dropped.

    Attributes:
        stations: One row per ``station_id``.
        links: One materialized row per ``sender`` and ``receiver``, with the number of parallel ``edges`` and the
            ``length`` of the shortest one whose distance is finite and non-negative.
    """

    def __init__(self, stations: DataFrame, edges: DataFrame) -> None:
        pairs = edges.groupBy(*ENDPOINT_COLUMNS).agg(
            F.expr("count(*) AS edges"),
            F.expr(
                "min(if(distance_m >= 0 AND distance_m < double('Infinity'), distance_m, NULL)) AS length"
            ),
        )
        valid = with_edge_status(pairs, stations, edges).filter("status = 'valid'")
        self.stations = stations.select("station_id")
        self.links = materialize(
            valid.selectExpr(
                "src_station_id AS sender",
                "dst_station_id AS receiver",
                "edges",
                "length",
            ),
            "links",
        )

    @cached_property
    def neighbours(self) -> DataFrame:
        """Distinct pairs of adjacent stations in both directions, excluding self-loops."""
        pairs = self.links.select("sender", "receiver").filter("sender <> receiver")
        return materialize(with_reverse_links(pairs).distinct(), "neighbours")

    def degrees(self) -> DataFrame:
        """Return the in-, out- and total degree and distinct neighbour count per station, including isolated ones."""
        ends = self.links.selectExpr(
            "sender AS station_id",
            "receiver AS other",
            "0L AS incoming",
            "edges AS outgoing",
        )
        ends = ends.union(self.links.selectExpr("receiver", "sender", "edges", "0L"))
        ends = ends.union(
            self.stations.selectExpr("station_id", "station_id", "0L", "0L")
        )
        return ends.groupBy("station_id").agg(
            F.expr("sum(incoming) AS in_degree"),
            F.expr("sum(outgoing) AS out_degree"),
            F.expr("sum(incoming + outgoing) AS degree"),
            F.expr("count(DISTINCT other) - 1 AS neighbours"),
        )


def with_reverse_links(links: DataFrame) -> DataFrame:
    """Return the union of the links and their reversed copies."""
    reversed_links = links.withColumns(
        {"sender": F.col("receiver"), "receiver": F.col("sender")}
    )
    return links.union(reversed_links)
