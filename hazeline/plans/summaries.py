"""Queries that aggregate PM2.5 by station, line, zone, location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs.batch import Reports
from hazeline.operators import hourly, statistics
from hazeline.operators.snapshots import last_indexed_readings
from hazeline.operators.wind import pm25_by_wind_direction
from hazeline.plans.inputs import (
    load_clean_readings,
    load_for_station_aggregation,
    resolve_output_dir,
    load_scored_readings,
    load_station_series,
    load_station_wind,
)
from hazeline.plans.shared_sql import (
    CALENDAR_EXPRS,
    CLEAN_CTE,
    HOURLY_CTE,
    INDEXED_CTE,
    SCORED_CTE,
    WIND_CTE,
)
from hazeline.sources import tables


def station_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return PM2.5 statistics (with approximate p95) and mean CO2 and noise per station; also write them to CSV."""
    return Reports(resolve_output_dir(spark, out_dir)).station_stats(
        load_for_station_aggregation(spark, data_dir)
    )


LINE_STATISTICS_SQL = f"""WITH {CLEAN_CTE}
SELECT line_id, avg(pm25) AS pm25_mean, max(pm25) AS pm25_max, avg(passenger_traffic) AS traffic_mean
FROM clean GROUP BY line_id"""


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and max PM2.5 and mean traffic per line, ordered by mean PM2.5 descending."""
    return statistics.line_statistics(load_clean_readings(spark, data_dir)).orderBy(
        F.desc("pm25_mean"), "line_id"
    )


def line_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 95th and 99th percentiles of PM2.5 per line and for the whole network."""
    return statistics.line_quantiles(load_clean_readings(spark, data_dir))


HOURLY_PEAKS_SQL = f"""WITH {CLEAN_CTE}
SELECT station_id, hour(ts)::INT AS hour, avg(pm25) AS pm25_mean_hour FROM clean GROUP BY 1, 2
ORDER BY round(pm25_mean_hour, 9) DESC, station_id, hour LIMIT 200"""


def hourly_peaks_top200(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top 200 (station, hour of day) pairs by mean PM2.5; also write them to CSV."""
    return Reports(resolve_output_dir(spark, out_dir)).peaks(
        load_for_station_aggregation(spark, data_dir)
    )


PEAK_PROFILES_SQL = f"""WITH {CLEAN_CTE},
timed AS (SELECT station_id, pm25, {CALENDAR_EXPRS} FROM clean),
worst AS (
    SELECT station_id, hour AS worst_hour, avg(pm25) AS worst_hour_mean FROM timed GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(avg(pm25), 9) DESC, hour) = 1)
SELECT * FROM worst JOIN (
    SELECT station_id, avg(pm25) FILTER (is_peak_hour = 1) AS peak_mean,
        avg(pm25) FILTER (is_peak_hour = 0) AS off_peak_mean
    FROM timed GROUP BY 1) USING (station_id)"""


def station_peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hour of day with the highest mean PM2.5, plus its rush-hour and off-peak means."""
    return statistics.peak_profiles(load_for_station_aggregation(spark, data_dir))


TYPICAL_WEEK_SQL = f"""WITH {CLEAN_CTE}
SELECT line_id, day_of_week, hour, count(*) AS station_count,
    avg(dust) AS pm25_mean, avg(gas) AS co2_mean, avg(traffic) AS traffic_mean
FROM (
    SELECT line_id, isodow(ts)::INT AS day_of_week, hour(ts)::INT AS hour, station_id,
        avg(pm25) AS dust, avg(co2) AS gas, avg(passenger_traffic) AS traffic
    FROM clean GROUP BY ALL)
GROUP BY ALL"""


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5, CO2 and traffic by line, day of week and hour."""
    return statistics.weekly_profiles(load_station_series(spark, data_dir))


ZONE_STATISTICS_SQL = f"""WITH {SCORED_CTE}
SELECT coalesce(nullif(lower(trim(zone, ' ')), ''), 'unknown') AS zone,
    coalesce(nullif(lower(trim(transport_type, ' ')), ''), 'unknown') AS transport_type,
    count(DISTINCT station_id) AS station_count, count(*) AS readings, avg(pm25) AS pm25_mean,
    avg(pollution_index) AS index_mean, avg(is_anomaly) AS anomaly_rate
FROM scored LEFT JOIN stations USING (station_id) GROUP BY 1, 2"""


def zone_transport_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5, mean pollution index and anomaly rate by zone and transport type."""
    return statistics.zone_statistics(
        load_scored_readings(spark, data_dir), tables.stations(spark, data_dir)
    )


OCCASION_EFFECTS_SQL = f"""WITH {CLEAN_CTE},
usual AS (
    SELECT station_id, hour(ts) AS usual_hour, avg(pm25) AS dust, avg(passenger_traffic) AS traffic
    FROM clean WHERE is_holiday = 0 AND event_level = 0 GROUP BY ALL)
SELECT is_holiday, event_level, count(*) AS readings, avg(pm25) AS pm25_mean,
    avg(pm25 - dust) AS pm25_excess, avg(passenger_traffic - traffic) AS traffic_excess
FROM clean JOIN usual ON clean.station_id = usual.station_id AND hour(ts) = usual_hour
WHERE is_holiday <> 0 OR event_level <> 0 GROUP BY ALL"""


def event_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PM2.5 and traffic during holidays and public events with a baseline of ordinary days."""
    return statistics.holiday_event_effects(
        load_for_station_aggregation(spark, data_dir)
    )


DUSTIEST_PER_DAY_SQL = f"""WITH {CLEAN_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reading_date ORDER BY round(pm25_mean, 9) DESC, station_id)::INT AS place
    FROM (SELECT ts::DATE AS reading_date, station_id, avg(pm25) AS pm25_mean FROM clean GROUP BY ALL))
SELECT today.reading_date, today.station_id, today.place, today.pm25_mean, eve.place AS previous_place
FROM ranked today
LEFT JOIN ranked eve ON eve.station_id = today.station_id AND eve.reading_date = today.reading_date - 1
WHERE today.place <= 10"""


def daily_worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten stations by mean PM2.5, with their rank on the previous day."""
    return statistics.top_stations_per_day(
        load_for_station_aggregation(spark, data_dir)
    )


DAILY_EXPOSURE_SQL = f"""WITH {HOURLY_CTE}
SELECT station_id, hour_start::DATE AS reading_date, count(*)::INT AS hours_covered, sum(traffic) AS passengers,
    sum(traffic * pm25) AS exposure, sum(traffic * pm25) / nullif(sum(traffic), 0) AS pm25_per_passenger
FROM hourly GROUP BY ALL"""


def passenger_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily passenger exposure to PM2.5 per station, weighting each hour by traffic."""
    return hourly.daily_exposure(load_station_series(spark, data_dir))


LIMIT_EXCEEDANCES_SQL = f"""WITH {HOURLY_CTE},
days AS (
    SELECT station_id, hour_start::DATE AS day, avg(pm25) AS mean, round(avg(pm25), 9) > {hourly.DAILY_LIMIT} AS exceeds
    FROM hourly GROUP BY 1, 2 HAVING count(*) >= {hourly.MIN_HOURS_PER_DAY}),
marked AS (
    SELECT *, if(lag(exceeds) OVER s AND lag(day) OVER s = day - 1, NULL, day) AS opened
    FROM days WINDOW s AS (PARTITION BY station_id ORDER BY day))
SELECT station_id, count(*) AS judged_days, count(*) FILTER (exceeds) AS days_over_limit,
    max(if(exceeds, day - since + 1, 0)) AS longest_streak, max(mean) AS worst_daily_mean
FROM (SELECT *, max(opened) OVER (PARTITION BY station_id ORDER BY day) AS since FROM marked) GROUP BY station_id"""


def daily_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's number of days over the daily PM2.5 limit and its longest streak of such days."""
    return hourly.limit_exceedances(load_station_series(spark, data_dir))


TRAFFIC_FITS_SQL = f"""WITH {CLEAN_CTE},
points AS (
    SELECT station_id, passenger_traffic AS x, pm25 AS y FROM first_copies
    WHERE isfinite(pm25) AND passenger_traffic IS NOT NULL)
SELECT station_id, count(*) AS readings,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM points GROUP BY station_id"""


def traffic_pollution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of PM2.5 on passenger traffic for each station."""
    return statistics.fit_traffic_regressions(
        load_for_station_aggregation(spark, data_dir, filled=False)
    )


MAP_GRID_SQL = f"""WITH {CLEAN_CTE},
days AS (SELECT station_id, ts::DATE AS reading_date, avg(pm25) AS mean, max(pm25) AS peak FROM clean GROUP BY ALL)
SELECT reading_date, floor(lat * 64)::INT AS cell_lat, floor(lon * 64)::INT AS cell_lon,
    count(*) AS station_count, avg(mean) AS pm25_mean, max(peak) AS pm25_max
FROM days JOIN stations USING (station_id) WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL"""


def pollution_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily PM2.5 on a map grid of 64 cells per degree."""
    return statistics.map_grid(
        load_for_station_aggregation(spark, data_dir), tables.stations(spark, data_dir)
    )


LATEST_SNAPSHOT_SQL = f"""WITH {INDEXED_CTE}
SELECT station_id, ts, pm25, pollution_index, ts = max(ts) OVER () AS is_current,
    (epoch_us(max(ts) OVER ()) - epoch_us(ts)) / 1e6 AS age_seconds
FROM indexed QUALIFY ts = max(ts) OVER (PARTITION BY station_id)"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading and its age, flagging those at the latest overall timestamp."""
    snapshot_df = last_indexed_readings(load_for_station_aggregation(spark, data_dir))
    return snapshot_df.select(
        "station_id", "ts", "pm25", "pollution_index", "is_current", "age_seconds"
    )


BRIDGED_SERIES_SQL = f"""WITH {HOURLY_CTE},
spans AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER s) AS width, lead(pm25) OVER s AS target
    FROM hourly WINDOW s AS (PARTITION BY station_id ORDER BY hour_start))
SELECT station_id, hour_start, readings, pm25 FROM hourly
UNION ALL
SELECT station_id, hour_start + to_hours(step), 0, pm25 + (target - pm25) * step / width
FROM (SELECT *, unnest(range(1, width)) AS step FROM spans WHERE width BETWEEN 2 AND 7)"""


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample PM2.5 to hourly intervals, linearly interpolating gaps of up to six hours."""
    return hourly.interpolate_hourly_gaps(load_station_series(spark, data_dir))


_LAGS = ", ".join(
    f"""(SELECT pm25 FROM hourly past WHERE past.station_id = this.station_id
        AND past.hour_start = this.hour_start - INTERVAL {lag} HOUR) AS pm25_lag_{lag}h"""
    for lag in (1, 24, 168)
)

NEXT_HOUR_EXAMPLES_SQL = f"""WITH {HOURLY_CTE},
smoothed AS (
    SELECT *, avg(pm25) OVER d AS pm25_mean_24h
    FROM hourly WINDOW d AS (PARTITION BY station_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING))
SELECT this.station_id, this.hour_start, this.pm25, {_LAGS}, pm25_mean_24h, later.pm25 AS pm25_next_hour
FROM smoothed this
JOIN hourly later ON later.station_id = this.station_id AND later.hour_start = this.hour_start + INTERVAL 1 HOUR"""


def next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-hour training examples with hourly, daily and weekly lags. Gaps never shift a label or a lag."""
    return hourly.build_next_hour_examples(load_station_series(spark, data_dir))


DUST_BY_DIRECTION_SQL = f"""WITH {HOURLY_CTE}, {WIND_CTE}
SELECT station_id,
    if(speed_ms = 0, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][1 + round(from_deg / 45)::INT])
        AS sector,
    count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS hour_share,
    avg(pm25) AS pm25_mean, avg(speed_ms) AS speed_mean
FROM hourly JOIN wind USING (station_id, hour_start) GROUP BY 1, 2"""


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's PM2.5 by wind direction to show where its pollution comes from."""
    return pm25_by_wind_direction(
        load_station_series(spark, data_dir), load_station_wind(spark, data_dir)
    )
