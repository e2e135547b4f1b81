"""Shared DuckDB CTEs and expressions used to build the SQL equivalent of each query."""

from __future__ import annotations


def parsed_time_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a timestamp, or yields NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') AND NOT starts_with(trim({expr}), '0000')
        THEN try_cast(trim({expr}, ' Z') AS TIMESTAMP) END"""


def scaled_sql(column: str, window: str) -> str:
    """Build SQL that min-max scales a column over a named window."""
    min_expr = f"min({column}) OVER {window}"
    max_expr = f"max({column}) OVER {window}"
    return f"coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0)"


def z_score_sql(column: str, window: str) -> str:
    """Build SQL for a column's z-score over a named window."""
    return f"""CASE WHEN max({column}) OVER {window} - min({column}) OVER {window} < 1e-14 THEN 0
        ELSE ({column} - avg({column}) OVER {window}) / stddev_pop({column}) OVER {window} END"""


def beyond_threshold_sql(*scores: str) -> str:
    """Build SQL for the anomaly flag: 1 if any absolute score exceeds the threshold, otherwise 0."""
    return f"CASE WHEN {' OR '.join(f'abs({score}) > 3 + 1e-9' for score in scores)} THEN 1 ELSE 0 END"


def window_scores_sql(readings_table: str) -> str:
    """Build the ``window_scored`` CTE, which scores clean readings per station and one-hour tumbling window."""
    return f"""window_scored AS (
    SELECT *, {beyond_threshold_sql("z_pm25")} AS is_anomaly FROM (
        SELECT *, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
            ({scaled_sql("co2", "w")} + {scaled_sql("pm25", "w")}) / 2 AS pollution_index,
            {z_score_sql("pm25", "w")} AS z_pm25
        FROM {readings_table} WINDOW w AS (PARTITION BY station_id, date_trunc('hour', ts))))"""


def diffusion_sql(initial_query: str, weight_expr: str = "sent.weight") -> str:
    """Build the ``diffused`` CTE from a query that returns ``scope``, ``station_id`` and ``pi_before``.

    ``weight_expr`` may reference that query's columns through the aliases ``sent`` (source) and ``met`` (target).
    """
    step_ctes = "".join(f"""
step{step + 1} AS (
    SELECT own.* REPLACE (coalesce(0.7::DOUBLE * own.pi_after + 0.3::DOUBLE * heard.mean, own.pi_after) AS pi_after)
    FROM step{step} own LEFT JOIN (
        SELECT sent.scope, target AS station_id, sum(({weight_expr}) * sent.pi_after) / nullif(sum({weight_expr}), 0) AS mean
        FROM channels JOIN step{step} sent ON source = sent.station_id
        JOIN step0 met ON target = met.station_id AND sent.scope = met.scope
        GROUP BY 1, 2) heard USING (scope, station_id)),""" for step in range(5))
    return f"""{VALID_EDGES_CTE},
channels AS (SELECT src AS source, dst AS target FROM valid_edges UNION ALL SELECT dst, src FROM valid_edges),
step0 AS (SELECT *, 0.7::DOUBLE * pi_before AS pi_after FROM ({initial_query})),{step_ctes}
diffused AS (SELECT * FROM step5)"""


FILLED_VALUE_EXPRS = """line_id,
    CASE WHEN isfinite(co2) THEN co2 ELSE 420 END AS co2, pm25,
    CASE WHEN isfinite(noise_db) THEN noise_db ELSE 40 END AS noise_db,
    CASE WHEN isfinite(humidity) THEN humidity ELSE 50 END AS humidity,
    CASE WHEN isfinite(temp_c) THEN temp_c ELSE 15 END AS temp_c,
    coalesce(passenger_traffic, 0) AS passenger_traffic,
    coalesce(is_holiday, 0) AS is_holiday, coalesce(event_level, 0) AS event_level"""

CALENDAR_EXPRS = """hour(ts)::INT AS hour, isodow(ts)::INT AS day_of_week, month(ts)::INT AS month,
    (hour(ts) IN (7, 8, 9, 17, 18, 19))::INT AS is_peak_hour"""

PARSED_CTE = f"""parsed AS (SELECT *, {parsed_time_sql('"timestamp"')} AS ts FROM measurements)"""

CLEAN_CTE = f"""{PARSED_CTE},
first_copies AS (
    SELECT * FROM parsed WHERE station_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id) = 1),
clean AS (SELECT station_id, ts, {FILLED_VALUE_EXPRS} FROM first_copies WHERE isfinite(pm25))"""

INDEXED_CTE = f"""{CLEAN_CTE},
indexed AS (
    SELECT *, pm25_n * 0.45 + co2_n * 0.35 + noise_n * 0.15 + humidity_n * 0.05 AS pollution_index FROM (
        SELECT *, {scaled_sql("co2", "s")} AS co2_n, {scaled_sql("pm25", "s")} AS pm25_n,
            {scaled_sql("noise_db", "s")} AS noise_n, {scaled_sql("humidity", "s")} AS humidity_n
        FROM clean WINDOW s AS (PARTITION BY station_id)))"""

SCORED_CTE = f"""{INDEXED_CTE},
scored AS (
    SELECT *, {beyond_threshold_sql("z_pm25", "z_pi")} AS is_anomaly FROM (
        SELECT *, {z_score_sql("pm25", "s")} AS z_pm25, {z_score_sql("pollution_index", "s")} AS z_pi
        FROM indexed WINDOW s AS (PARTITION BY station_id)))"""

VALID_EDGES_CTE = """valid_edges AS (
    SELECT src_station_id AS src, dst_station_id AS dst, distance_m FROM station_edges
    WHERE src_station_id IN (SELECT station_id FROM stations)
        AND dst_station_id IN (SELECT station_id FROM stations))"""

NEIGHBOURS_CTE = f"""{VALID_EDGES_CTE},
neighbours AS (
    SELECT src AS station_id, dst AS other FROM valid_edges WHERE src <> dst
    UNION SELECT dst, src FROM valid_edges WHERE src <> dst)"""

HOURLY_CTE = f"""{CLEAN_CTE},
hourly AS (
    SELECT station_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings, avg(pm25) AS pm25,
        avg(greatest(passenger_traffic, 0)) AS traffic
    FROM clean GROUP BY ALL)"""

WIND_CTE = """positions AS (SELECT station_id, lat, lon FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180),
wind AS (
    SELECT station_id, date_trunc('hour', observed_at) AS hour_start, speed_ms, from_deg
    FROM positions JOIN wind_grid ON grid_lat = floor(lat * 16) AND grid_lon = floor(lon * 16)
    WHERE isfinite(speed_ms) AND speed_ms >= 0 AND isfinite(from_deg) AND from_deg BETWEEN 0 AND 360
    QUALIFY row_number() OVER (PARTITION BY station_id, hour_start ORDER BY wind_id DESC) = 1)"""
