"""Data quality queries that clean historical readings and report on sensor health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import quality
from hazeline.operators.cleaning import (
    DEFAULTS,
    clean_most_complete,
    with_calendar_features,
)
from hazeline.plans.inputs import (
    load_clean_readings,
    load_for_station_aggregation,
    load_station_series,
)
from hazeline.plans.shared_sql import (
    CALENDAR_EXPRS,
    CLEAN_CTE,
    FILLED_VALUE_EXPRS,
    PARSED_CTE,
)
from hazeline.sources import tables
from hazeline.sources.schemas import (
    CALENDAR_COLUMNS,
    CLEAN_COLUMNS,
    READING_KEY,
    VALUE_COLUMNS,
)

_MISSING_COUNT_EXPR = " + ".join(
    f"CASE WHEN isfinite({name}) THEN 0 ELSE 1 END" for name in DEFAULTS
)

CLEAN_READINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per station and timestamp, drop those missing PM2.5, and fill other missing values."""
    return load_clean_readings(spark, data_dir).select(*CLEAN_COLUMNS)


MOST_COMPLETE_COPIES_SQL = f"""WITH {PARSED_CTE},
usable AS (
    SELECT *, {_MISSING_COUNT_EXPR} AS filled_values FROM parsed WHERE station_id IS NOT NULL AND ts IS NOT NULL AND isfinite(pm25))
SELECT station_id, ts, reading_id, {FILLED_VALUE_EXPRS}, filled_values FROM usable
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY filled_values, reading_id) = 1"""


def clean_prefer_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings, keeping the most complete duplicate to avoid data loss when the first record is incomplete."""
    readings = clean_most_complete(
        tables.read_measurements(spark, data_dir), in_lanes=False
    )
    return readings.select(*READING_KEY, "reading_id", *VALUE_COLUMNS, "filled_values")


CALENDAR_FEATURES_SQL = (
    f"WITH {CLEAN_CTE} SELECT station_id, ts, {CALENDAR_EXPRS} FROM clean"
)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC hour, day of week, month and peak-hour flag for every clean reading."""
    return with_calendar_features(load_clean_readings(spark, data_dir)).select(
        *READING_KEY, *CALENDAR_COLUMNS
    )


CLEANING_AUDIT_SQL = f"""WITH {PARSED_CTE},
fates AS (
    SELECT station_id, {_MISSING_COUNT_EXPR} AS holes, CASE
        WHEN station_id IS NULL OR ts IS NULL THEN 'no_key'
        WHEN row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id) > 1 THEN 'repeat'
        WHEN isfinite(pm25) THEN 'kept' ELSE 'no_pm25' END AS fate
    FROM parsed)
SELECT station_id, count(*) AS raw_rows, count(*) FILTER (fate = 'no_key') AS no_key,
    count(*) FILTER (fate = 'repeat') AS repeats, count(*) FILTER (fate = 'no_pm25') AS no_pm25,
    count(*) FILTER (fate = 'kept') AS kept, sum(if(fate = 'kept', holes, 0))::BIGINT AS filled_values
FROM fates GROUP BY station_id"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per station how many raw rows cleaning drops, by reason, and how many missing values it fills."""
    return quality.audit_cleaning(tables.read_measurements(spark, data_dir))


_NORMALIZED_VALUE_EXPRS = ", ".join(
    f"if(isfinite({name}), {name}, NULL)" for name in ("pm25", *DEFAULTS)
)

CONFLICTING_COPIES_SQL = f"""WITH {PARSED_CTE}
SELECT station_id, ts, count(DISTINCT reading_id) AS copies, count(DISTINCT row(line_id, {_NORMALIZED_VALUE_EXPRS})) AS versions,
    min(reading_id) AS first_reading_id,
    min(pm25) FILTER (isfinite(pm25)) AS pm25_min, max(pm25) FILTER (isfinite(pm25)) AS pm25_max
FROM parsed WHERE station_id IS NOT NULL AND ts IS NOT NULL GROUP BY station_id, ts HAVING versions > 1"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values, where the deduplication rule affects downstream results."""
    return quality.find_conflicting_duplicates(
        tables.read_measurements(spark, data_dir)
    )


ARRIVAL_DELAYS_SQL = f"""WITH {PARSED_CTE},
arrivals AS (
    SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
        max(ts) OVER (PARTITION BY station_id ORDER BY reading_id) AS newest
    FROM (SELECT DISTINCT reading_id, station_id, ts, received_at FROM parsed)
    WHERE station_id IS NOT NULL AND ts IS NOT NULL)
SELECT station_id, count(*) AS arrivals, count(*) FILTER (delay > 7200) AS late,
    count(*) FILTER (ts < newest) AS out_of_order, avg(delay) AS delay_mean, max(delay) AS delay_max
FROM arrivals GROUP BY station_id"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order arrivals per station, using the streaming monitor's two-hour lateness threshold."""
    return quality.arrival_delays(tables.read_measurements(spark, data_dir))


OUTAGES_SQL = f"""WITH {CLEAN_CTE},
pauses AS (
    SELECT station_id, ts AS gap_start, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_end FROM clean)
SELECT *, (epoch_us(coalesce(gap_end, (SELECT max(ts) FROM clean))) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM pauses WHERE coalesce(gap_end, (SELECT max(ts) FROM clean)) > gap_start + INTERVAL 2 HOUR"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor outages longer than two hours, including ongoing ones."""
    return quality.find_outages(load_station_series(spark, data_dir))


STUCK_RUNS_SQL = f"""WITH {CLEAN_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts)
        - row_number() OVER (PARTITION BY station_id, pm25 ORDER BY ts) AS island
    FROM clean)
SELECT station_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings, pm25
FROM islands GROUP BY station_id, pm25, island HAVING count(*) >= 6"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more identical PM2.5 values, a sensor fault that z-scores cannot detect."""
    return quality.find_stuck_runs(load_station_series(spark, data_dir))


_RANGE_CHECKS = " UNION ALL ".join(
    f"""SELECT station_id, ts, '{name}' AS measure, {name} AS value, {name} BETWEEN {lower_bound} AND {upper_bound} AS fits
    FROM first_copies WHERE isfinite(pm25) AND isfinite({name})"""
    for name, (lower_bound, upper_bound) in quality.PLAUSIBLE_RANGES.items()
)

IMPLAUSIBLE_VALUES_SQL = f"""WITH {CLEAN_CTE}
SELECT station_id, measure, count(*) AS readings, count(*) FILTER (NOT fits) AS implausible,
    min(ts) FILTER (NOT fits) AS first_ts, max(ts) FILTER (NOT fits) AS last_ts,
    1 - coalesce(max(value) FILTER (fits) - min(value) FILTER (fits), 0) / nullif(max(value) - min(value), 0)
        AS range_share
FROM ({_RANGE_CHECKS}) GROUP BY station_id, measure HAVING implausible > 0"""


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors with out-of-range values and how much those values widen the pollution index's scaling bounds."""
    return quality.find_out_of_range_values(
        load_for_station_aggregation(spark, data_dir, filled=False)
    )


def reporting_stations_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reporting stations per hour and trailing day from the raw rows."""
    return quality.estimate_reporting_stations(
        tables.read_measurements(spark, data_dir)
    )
