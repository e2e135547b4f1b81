"""Connected components of the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.graph.network import Network, MessageRouter
from hazeline.operators.joins import lookup
from hazeline.scratch import materialize

_HOPS_PER_LEVEL = 6


def connected_components(network: Network) -> DataFrame:
    """Return each station's ``component_id`` (the lowest station ID in its component) and ``component_size``.

    Plain minimum-label propagation needs as many iterations as the graph's diameter, so this uses graph contraction.
    Each station picks the ID with the smallest hash within a few hops as its leader, stations with the same leader
    are merged, and the process repeats on the much smaller contracted graph. Hashing randomizes leader selection,
    so the number of levels is logarithmic in the network size.
    """
    levels = [network.stations.selectExpr("station_id", "station_id AS leader")]
    links_df = network.neighbours
    while not links_df.isEmpty():
        levels.append(_choose_leaders(links_df, seed=len(levels)))
        links_df = _contract_graph(links_df, levels[-1])

    members_df = levels.pop()
    for level_df in reversed(levels):
        members_df = _propagate_leaders(level_df, members_df)
    components_df = members_df.groupBy("leader").agg(
        F.min("station_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(members_df, materialize(components_df, "islands"), ["leader"]).drop(
        "leader"
    )


def _choose_leaders(links_df: DataFrame, seed: int) -> DataFrame:
    def build_leader_expr(column: str) -> str:
        return f"min_by({column}, xxhash64({seed}, {column})) AS leader"

    candidates_df = links_df.selectExpr(
        "sender AS station_id", "explode(array(sender, receiver)) AS candidate"
    )
    leaders_df = materialize(
        candidates_df.groupBy("station_id").agg(F.expr(build_leader_expr("candidate"))),
        "leaders",
    )
    router = MessageRouter(links_df, leaders_df)
    for _ in range(_HOPS_PER_LEVEL - 1):
        leaders_df = (
            router.deliver(leaders_df)
            .groupBy("station_id")
            .agg(F.expr(build_leader_expr("leader")))
        )
    return materialize(leaders_df, "leaders")


def _contract_graph(links_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    joined_df = links_df
    for endpoint in ("sender", "receiver"):
        joined_df = lookup(
            joined_df,
            leaders_df.selectExpr(
                f"station_id AS {endpoint}", f"leader AS {endpoint}_leader"
            ),
            [endpoint],
            like=links_df,
        )
    contracted_df = joined_df.selectExpr(
        "sender_leader AS sender", "receiver_leader AS receiver"
    )
    return materialize(contracted_df.filter("sender <> receiver").distinct(), "links")


def _propagate_leaders(members_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each member's leader with that leader's own leader, if it has one."""
    joined_df = lookup(
        members_df,
        leaders_df.selectExpr("station_id AS leader", "leader AS chosen"),
        ["leader"],
        "left",
    )
    return materialize(
        joined_df.selectExpr("station_id", "coalesce(chosen, leader) AS leader"),
        "leaders",
    )
