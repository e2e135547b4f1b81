"""Analyses that combine readings with the station network."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.frames import with_expensive_columns
from hazeline.functions.numbers import FLOAT_TOLERANCE, correlation
from hazeline.functions.timestamps import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_start_from_number,
    period_number,
)
from hazeline.graph.network import Network
from hazeline.graph.pagerank import centrality
from hazeline.graph.paths import fill_from_neighbours, find_nearest_sources
from hazeline.operators.hourly import hourly_means
from hazeline.operators.joins import lookup
from hazeline.operators.lanes import estimate_partition_count
from hazeline.operators.snapshots import last_readings, last_value
from hazeline.scratch import materialize
from hazeline.session import run_in_parallel
from hazeline.sizes import task_count

# Hourly series are joined to edges in one-week blocks, which keeps the joins small and the row size bounded.
_BLOCK_HOURS = 168
_LINKS_PER_TASK = (500, 100_000)

# A block takes about as much memory as this many readings.
_READINGS_PER_BLOCK = 16


def compute_hotspot_priorities(network: Network, readings_df: DataFrame) -> DataFrame:
    """Compute ``priority`` (PageRank times mean PM2.5) and the neighbours' mean PM2.5 for each connected station."""
    pm25_df = readings_df.groupBy("station_id").agg(F.avg("pm25").alias("pm25_mean"))
    means_df, ranks_df, neighbours_df = run_in_parallel(
        readings_df.sparkSession,
        [
            lambda: materialize(pm25_df, "mean-dust"),
            lambda: centrality(network),
            lambda: network.neighbours,
        ],
    )
    neighbour_stats_df = (
        lookup(
            neighbours_df,
            means_df.withColumnRenamed("station_id", "sender"),
            ["sender"],
        )
        .groupBy(F.col("receiver").alias("station_id"))
        .agg(F.count("*").alias("measured"), F.avg("pm25_mean").alias("neighbour_mean"))
    )
    return (
        ranks_df.join(means_df, "station_id")
        .join(neighbour_stats_df, "station_id", "left")
        .selectExpr(
            "station_id",
            "pagerank",
            "pm25_mean",
            "pagerank * pm25_mean AS priority",
            "coalesce(measured, 0) AS measured_neighbours",
            "neighbour_mean",
        )
    )


def compute_hotspot_distances(
    network: Network, scored_df: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Compute each station's shortest-path distance from the nearest station with a recent anomaly."""
    latest_df = last_readings(
        scored_df, {"flagged_at": F.expr("max(if(is_anomaly = 1, ts, NULL))")}
    )
    hotspots_df = latest_df.filter(
        micros_between("flagged_at", "latest_ts") < to_micros(lookback)
    )
    return find_nearest_sources(network, hotspots_df).withColumnRenamed(
        "source_id", "hotspot_id"
    )


def estimate_current_dust(network: Network, readings_df: DataFrame) -> DataFrame:
    """Estimate PM2.5 per station at the latest timestamp, imputing gaps from the nearest reporting stations."""
    reporting_df = last_readings(readings_df, {"value": last_value("pm25")}).filter(
        "is_current"
    )
    return fill_from_neighbours(network, reporting_df).withColumnRenamed(
        "value", "pm25_estimate"
    )


def anomalies_with_neighbours(
    network: Network, scored_df: DataFrame, tolerance_hours: int = 1
) -> DataFrame:
    """Count the reporting and anomalous neighbours within ``tolerance_hours`` of each anomalous station-hour."""
    hourly_df = scored_df.groupBy(
        "station_id", period_number("ts", HOUR).alias("hour_no")
    ).agg(F.sum("is_anomaly").alias("anomalies"))
    blocks_df = _pack_hourly_blocks(
        hourly_df, "anomalies", before=tolerance_hours, after=tolerance_hours
    )
    unpadded_slots = (
        f"sequence({tolerance_hours}, {tolerance_hours + _BLOCK_HOURS - 1})"
    )
    flagged_df = blocks_df.withColumn(
        "slots", F.expr(f"filter({unpadded_slots}, slot -> series[slot] > 0)")
    ).filter("size(slots) > 0")

    window_max = f"array_max(slice(series, slot - {tolerance_hours} + 1, {2 * tolerance_hours + 1}))"
    neighbour_anomalies_df = (
        _join_blocks_on_links(
            network.neighbours,
            materialize(flagged_df.drop("series"), "flagged-hours"),
            blocks_df,
        )
        .selectExpr("sender AS station_id", "block", "series", "explode(slots) AS slot")
        .selectExpr(
            "station_id", "block", "slot", "0L AS own", f"{window_max} AS nearby"
        )
    )
    station_anomalies_df = flagged_df.withColumn("slot", F.explode("slots")).selectExpr(
        "station_id", "block", "slot", "series[slot] AS own", "NULL AS nearby"
    )
    hour_start = period_start_from_number(
        f"block * {_BLOCK_HOURS} + slot - {tolerance_hours}", HOUR
    )
    return (
        neighbour_anomalies_df.union(station_anomalies_df)
        .groupBy("station_id", hour_start.alias("hour_start"))
        .agg(
            F.expr("sum(own) AS anomalies"),
            F.expr("count(nearby) AS reporting_neighbours"),
            F.expr("count_if(nearby > 0) AS anomalous_neighbours"),
        )
    )


def compute_lagged_correlations(
    network: Network, readings_df: DataFrame, max_lag: int = 3, min_pairs: int = 24
) -> DataFrame:
    """Correlate hourly PM2.5 at each edge's source with that at its destination 0 to ``max_lag`` hours later."""
    blocks_df = _pack_hourly_blocks(hourly_means(readings_df), "pm25", after=max_lag)
    links_df = network.links.filter("sender <> receiver").select("sender", "receiver")
    upstream_df = blocks_df.selectExpr(
        "station_id", "block", f"slice(series, 1, {_BLOCK_HOURS}) AS upstream"
    )
    pairs_df = (
        _join_blocks_on_links(links_df, upstream_df, blocks_df)
        .selectExpr("*", f"explode(sequence(0, {max_lag})) AS lag_hours")
        .selectExpr(
            "sender",
            "receiver",
            "lag_hours",
            "series",
            "posexplode(upstream) AS (slot, x)",
        )
        .withColumn("y", F.expr("series[slot + lag_hours]"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    return (
        pairs_df.groupBy(
            F.expr("sender AS src_station_id"),
            F.expr("receiver AS dst_station_id"),
            "lag_hours",
        )
        .agg(
            F.count("*").alias("pairs"),
            correlation("x", "y", FLOAT_TOLERANCE).alias("correlation"),
        )
        .filter(f"pairs >= {min_pairs}")
    )


def _pack_hourly_blocks(
    hourly_df: DataFrame, value_column: str, before: int = 0, after: int = 0
) -> DataFrame:
    """Pack hourly values into a materialized ``series`` array per station and ``block``. Missing hours are null.

    Each array is padded with ``before`` and ``after`` hours from the adjacent blocks.
    """
    first_block, last_block = (
        f"floor((hour_no + {offset}) / {_BLOCK_HOURS})" for offset in (-after, before)
    )
    slot_expr = f"int(hour_no - block * {_BLOCK_HOURS} + {before})"
    slots_expr = f"sequence(0, {before + _BLOCK_HOURS + after - 1})"
    entries_df = (
        hourly_df.withColumn(
            "block", F.expr(f"explode(sequence({first_block}, {last_block}))")
        )
        .groupBy("station_id", "block")
        .agg(F.expr(f"collect_list(struct({slot_expr}, {value_column})) AS entries"))
    )
    packed_df = with_expensive_columns(
        entries_df, {"entries": F.map_from_entries("entries")}
    )
    series_expr = (
        f"transform({slots_expr}, slot -> try_element_at(entries, slot)) AS series"
    )
    return materialize(
        packed_df.selectExpr("station_id", "block", series_expr), "hour-blocks"
    )


def _join_blocks_on_links(
    links_df: DataFrame, sender_blocks_df: DataFrame, receiver_blocks_df: DataFrame
) -> DataFrame:
    """Join each link to its sender's and receiver's blocks for the same week."""
    spark = links_df.sparkSession
    link_count = links_df.count()
    block_count, week_count = receiver_blocks_df.agg(
        F.count("*"), F.count_distinct("block")
    ).first()
    # Link rows are tiny but expensive to process, so the table's size in bytes is a poor guide to the partition count.
    partitioned_df = links_df.repartition(
        task_count(spark, link_count, *_LINKS_PER_TASK), "sender", "receiver"
    )
    join = partial(
        lookup,
        like=links_df,
        tasks=estimate_partition_count(
            spark, (link_count * week_count + block_count) * _READINGS_PER_BLOCK
        ),
    )
    with_sender_df = join(
        partitioned_df,
        sender_blocks_df.withColumnRenamed("station_id", "sender"),
        ["sender"],
    )
    return join(
        with_sender_df,
        receiver_blocks_df.withColumnRenamed("station_id", "receiver"),
        ["receiver", "block"],
    )
