"""Group anomaly episodes at neighbouring stations into incidents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.timestamps import HOUR, period_number, shift_timestamp
from hazeline.graph.components import connected_components
from hazeline.graph.network import Network
from hazeline.operators.joins import lookup
from hazeline.scratch import materialize


def find_incidents(
    network: Network, episodes_df: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return one row per connected group of adjacent episodes, with its origin station, extent and peak PM2.5.

    Episodes are adjacent if their stations are neighbours and neither starts more than ``max_gap`` after the other ends.
    """
    keyed_df = episodes_df.withColumn(
        "episode", F.expr("concat_ws(' ', unix_micros(episode_start), station_id)")
    )
    materialized_df = materialize(keyed_df, "episodes")
    # Build a graph with episodes as vertices; each connected component is an incident.
    episode_graph = Network(
        materialized_df.selectExpr("episode AS station_id"),
        _link_adjacent_episodes(network, materialized_df, max_gap),
    )
    components_df = connected_components(episode_graph).selectExpr(
        "station_id AS episode", "component_id"
    )
    return (
        materialized_df.join(components_df, "episode")
        .groupBy("component_id")
        .agg(
            F.expr(
                "min(struct(episode_start, station_id)).station_id AS origin_station_id"
            ),
            F.min("episode_start").alias("incident_start"),
            F.max("episode_end").alias("incident_end"),
            F.count_distinct("station_id").alias("station_count"),
            F.count("*").alias("episodes"),
            F.sum("readings").alias("readings"),
            F.max("pm25_max").alias("pm25_max"),
        )
        .drop("component_id")
    )


def _link_adjacent_episodes(
    network: Network, episodes_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Build a sparse edge set that connects all adjacent episodes. Emitting every pair would be quadratic at a hub.

    Episodes are bucketed by hour and replicated to neighbouring stations with more rows. In each bucket, replicated
    (``is_guest``) and local episodes each link to two episodes from the other side: the latest-ending one that has
    started by their own start, and the last one to start by their end plus ``max_gap``.

    This preserves connectivity. Suppose ``y`` starts during ``x`` but links to ``m``, which ends after ``x``. The last
    match of ``x`` then starts during ``m``, so the same argument connects those two, and hence ``x`` and ``y``.
    """
    hour_bucket = F.explode(
        F.sequence(period_number("start", HOUR), period_number("until", HOUR))
    ).alias("hour_no")
    intervals_df = episodes_df.withColumns(
        {
            "start": F.col("episode_start"),
            "until": shift_timestamp("episode_end", max_gap),
        }
    )
    local_df = intervals_df.select(
        "station_id", hour_bucket, "episode", "start", "until"
    )
    joined_df = lookup(
        _orient_links_by_row_count(network, local_df),
        local_df.withColumnRenamed("station_id", "sender"),
        ["sender"],
    )
    replicated_df = joined_df.selectExpr(
        "receiver AS station_id", *local_df.columns[1:], "true AS is_guest"
    )
    boundaries_df = replicated_df.union(
        local_df.withColumn("is_guest", F.lit(False))
    ).selectExpr("*", "posexplode(array(start, until)) AS (end_no, at)")
    running_window = Window.partitionBy("station_id", "hour_no").orderBy("at")

    def get_other_side_max(order_column: str) -> Column:
        candidate = F.expr(f"struct({order_column} AS rank, episode, start, until)")
        replicated_max, local_max = (
            F.max(F.when(F.col("is_guest") == side, candidate)).over(running_window)
            for side in (True, False)
        )
        return F.when(F.col("is_guest"), local_max).otherwise(replicated_max)

    matched_episode = F.when(
        F.expr("end_no = 0"), get_other_side_max("until")
    ).otherwise(get_other_side_max("start"))
    pairs_df = boundaries_df.withColumn("partner", matched_episode).filter(
        "partner.start <= until AND start <= partner.until"
    )
    edge_exprs = (
        "episode AS src_station_id",
        "partner.episode AS dst_station_id",
        "0D AS distance_m",
    )
    return materialize(pairs_df.selectExpr(*edge_exprs), "touches")


def _orient_links_by_row_count(network: Network, df: DataFrame) -> DataFrame:
    """Return each pair of neighbours that both appear in ``df``, with the station that has fewer rows as ``sender``."""
    row_counts_df = materialize(df.groupBy("station_id").count(), "loads")
    links_df = network.neighbours
    for endpoint in ("sender", "receiver"):
        links_df = lookup(
            links_df,
            row_counts_df.toDF(endpoint, f"{endpoint}_load"),
            [endpoint],
            like=network.neighbours,
        )
    sender_is_smaller = "sender_load < receiver_load OR sender_load = receiver_load AND sender < receiver"
    return materialize(
        links_df.filter(sender_is_smaller).select("sender", "receiver"), "visits"
    )
