"""Graph queries on the station network and on pollution propagation across it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.timestamps import utc_date
from hazeline.graph import analysis
from hazeline.graph.components import connected_components
from hazeline.graph.diffusion import (
    spread_latest_index,
    spread_mean_index,
    spread_with_wind,
)
from hazeline.graph.incidents import find_incidents
from hazeline.jobs.batch import Reports
from hazeline.operators.anomalies import episodes
from hazeline.operators.scoring import HISTORY_WEIGHTS, with_anomaly_scores
from hazeline.plans.inputs import (
    load_for_station_aggregation,
    materialized_station_series,
    load_indexed_readings,
    load_network,
    resolve_output_dir,
    load_scored_readings,
    load_station_series,
    load_station_wind,
)
from hazeline.plans.shared_sql import (
    HOURLY_CTE,
    INDEXED_CTE,
    NEIGHBOURS_CTE,
    SCORED_CTE,
    VALID_EDGES_CTE,
    WIND_CTE,
    diffusion_sql,
)
from hazeline.sources import tables
from hazeline.sources.schemas import READING_KEY

DEGREES_SQL = f"""WITH {NEIGHBOURS_CTE}
SELECT station_id, in_degree, out_degree, in_degree + out_degree AS degree, neighbours FROM (
    SELECT station_id, (SELECT count(*) FROM valid_edges WHERE dst = s.station_id) AS in_degree,
        (SELECT count(*) FROM valid_edges WHERE src = s.station_id) AS out_degree,
        (SELECT count(*) FROM neighbours n WHERE n.station_id = s.station_id) AS neighbours
    FROM stations s)"""


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and total degree of every registered station."""
    return load_network(spark, data_dir).degrees()


def graph_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the degree and PageRank of every connected station and write them to CSV."""
    return Reports(resolve_output_dir(spark, out_dir)).graph_metrics(
        load_network(spark, data_dir)
    )


COMPONENTS_SQL = f"""WITH RECURSIVE {NEIGHBOURS_CTE},
reach AS (
    SELECT station_id, station_id AS origin FROM stations
    UNION SELECT other, origin FROM reach JOIN neighbours USING (station_id) WHERE origin < other)
SELECT station_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach GROUP BY station_id"""


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's connected components, between which pollution cannot propagate."""
    return connected_components(load_network(spark, data_dir))


_LATEST_INDEX = """
    SELECT 0 AS scope, station_id, coalesce(pollution_index, 0) AS pi_before FROM stations
    LEFT JOIN (SELECT * FROM indexed WHERE ts = (SELECT max(ts) FROM clean)) USING (station_id)"""

LATEST_PROPAGATION_SQL = f"""WITH {INDEXED_CTE}, {diffusion_sql(f"SELECT *, 1 AS weight FROM ({_LATEST_INDEX})")}
SELECT station_id, pi_after FROM diffused"""


def pollution_propagation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate the pollution index at the latest timestamp for five diffusion steps and write the result to CSV."""
    readings = load_for_station_aggregation(spark, data_dir)
    return Reports(resolve_output_dir(spark, out_dir)).propagation(
        load_network(spark, data_dir), readings
    )


_WEIGHTED_LATEST_INDEX = f"""
    SELECT *, greatest((SELECT avg(passenger_traffic) FROM clean WHERE station_id = latest.station_id), 0) AS weight
    FROM ({_LATEST_INDEX}) latest"""

TRAFFIC_PROPAGATION_SQL = f"""WITH {INDEXED_CTE}, {diffusion_sql(_WEIGHTED_LATEST_INDEX)}
SELECT station_id, weight, pi_after FROM diffused"""


def passenger_flow_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the latest pollution index, weighting each station's influence by its mean passenger traffic."""
    propagated = spread_latest_index(
        load_network(spark, data_dir),
        load_for_station_aggregation(spark, data_dir),
        by_traffic=True,
    )
    return propagated.select("station_id", "weight", "pi_after")


_DAILY_INDEX = """
    SELECT scope, station_id, 1 AS weight, coalesce(mean, 0) AS pi_before
    FROM (SELECT station_id, unnest((SELECT list(DISTINCT ts::DATE) FROM clean)) AS scope FROM stations)
    LEFT JOIN (SELECT station_id, ts::DATE AS scope, avg(pollution_index) AS mean FROM indexed GROUP BY ALL)
    USING (scope, station_id)"""

DAILY_PROPAGATION_SQL = f"""WITH {INDEXED_CTE}, {diffusion_sql(_DAILY_INDEX)}
SELECT scope AS reading_date, station_id, pi_before, pi_after FROM diffused"""


def daily_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the daily mean pollution index for every day in the history."""
    readings_with_date = load_indexed_readings(spark, data_dir).withColumn(
        "reading_date", utc_date("ts")
    )
    return spread_mean_index(
        load_network(spark, data_dir), readings_with_date, "reading_date"
    )


_HOURLY_INDEX_AND_WIND = """
    SELECT hour_start AS scope, station_id, coalesce(mean, 0) AS pi_before, speed_ms, from_deg,
        radians(lat) AS lat, radians(lon) AS lon
    FROM (SELECT station_id, unnest((SELECT list(DISTINCT date_trunc('hour', ts)) FROM clean)) hour_start FROM stations)
    LEFT JOIN (
        SELECT station_id, date_trunc('hour', ts) AS hour_start, avg(pollution_index) AS mean FROM indexed GROUP BY ALL
    ) USING (hour_start, station_id)
    LEFT JOIN wind USING (hour_start, station_id) LEFT JOIN positions USING (station_id)"""

_DOWNWIND_WEIGHT = """CASE WHEN sent.speed_ms > 0 AND (sent.lat <> met.lat OR sent.lon <> met.lon)
    THEN 1 + sent.speed_ms * greatest(0, -cos(radians(sent.from_deg) - atan2(
        sin(met.lon - sent.lon) * cos(met.lat),
        cos(sent.lat) * sin(met.lat) - sin(sent.lat) * cos(met.lat) * cos(met.lon - sent.lon)))) ELSE 1 END"""

WIND_PROPAGATION_SQL = f"""WITH {INDEXED_CTE}, {WIND_CTE}, {diffusion_sql(_HOURLY_INDEX_AND_WIND, _DOWNWIND_WEIGHT)}
SELECT scope AS hour_start, station_id, pi_before, pi_after FROM diffused"""


def wind_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the hourly mean pollution index, giving more weight to downwind edges."""
    stations = tables.stations(spark, data_dir)
    return spread_with_wind(
        load_network(spark, data_dir),
        load_indexed_readings(spark, data_dir),
        stations,
        load_station_wind(spark, data_dir),
    )


def network_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies at neighbouring stations into incidents and report each one's origin, extent and duration."""
    with materialized_station_series(
        spark, data_dir, [*READING_KEY, *HISTORY_WEIGHTS]
    ) as readings:
        return find_incidents(
            load_network(spark, data_dir), episodes(with_anomaly_scores(readings))
        )


LINKED_ANOMALIES_SQL = f"""WITH {SCORED_CTE}, {NEIGHBOURS_CTE},
hours AS (
    SELECT station_id, date_trunc('hour', ts) AS hour_start, sum(is_anomaly)::BIGINT AS anomalies
    FROM scored GROUP BY ALL)
SELECT here.station_id, here.hour_start, here.anomalies, count(DISTINCT there.station_id) AS reporting_neighbours,
    count(DISTINCT there.station_id) FILTER (there.anomalies > 0) AS anomalous_neighbours
FROM hours here LEFT JOIN neighbours USING (station_id)
LEFT JOIN hours there ON there.station_id = other
    AND there.hour_start BETWEEN here.hour_start - INTERVAL 1 HOUR AND here.hour_start + INTERVAL 1 HOUR
WHERE here.anomalies > 0 GROUP BY ALL"""


def linked_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous neighbours for each anomalous station-hour to distinguish local faults from spreading events."""
    return analysis.anomalies_with_neighbours(
        load_network(spark, data_dir), load_scored_readings(spark, data_dir)
    )


LAGGED_CORRELATIONS_SQL = f"""WITH {HOURLY_CTE}, {VALID_EDGES_CTE},
links AS (
    SELECT src, dst, unnest([0, 1, 2, 3]) AS lag_hours
    FROM (SELECT DISTINCT src, dst FROM valid_edges WHERE src <> dst))
SELECT src AS src_station_id, dst AS dst_station_id, lag_hours, count(*) AS pairs,
    CASE WHEN max(a.pm25) - min(a.pm25) > 1e-9 AND max(b.pm25) - min(b.pm25) > 1e-9
        THEN corr(a.pm25, b.pm25) END AS correlation
FROM links JOIN hourly a ON a.station_id = src
JOIN hourly b ON b.station_id = dst AND b.hour_start = a.hour_start + to_hours(lag_hours)
GROUP BY 1, 2, 3 HAVING count(*) >= 24"""


def link_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate neighbouring stations' hourly PM2.5 at lags of 0 to 3 hours to detect propagation along edges."""
    return analysis.compute_lagged_correlations(
        load_network(spark, data_dir), load_station_series(spark, data_dir)
    )


def central_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by combined centrality and PM2.5 level, and compare each with its neighbours."""
    return analysis.compute_hotspot_priorities(
        load_network(spark, data_dir), load_for_station_aggregation(spark, data_dir)
    )


def distance_to_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's shortest-path distance to the nearest station with an anomaly in the last 24 hours."""
    return analysis.compute_hotspot_distances(
        load_network(spark, data_dir), load_scored_readings(spark, data_dir)
    )


def silent_station_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current PM2.5 per station, imputing non-reporting stations from their nearest reporting neighbours."""
    return analysis.estimate_current_dust(
        load_network(spark, data_dir), load_for_station_aggregation(spark, data_dir)
    )
