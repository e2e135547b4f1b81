"""Anomaly scoring and detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.batch import Reports
from hazeline.operators import anomalies
from hazeline.operators.scoring import with_window_scores
from hazeline.operators.trailing import trailing_scores
from hazeline.plans.inputs import (
    load_clean_readings,
    load_indexed_readings,
    resolve_output_dir,
    load_scored_readings,
    load_station_series,
)
from hazeline.plans.shared_sql import (
    CLEAN_CTE,
    INDEXED_CTE,
    SCORED_CTE,
    beyond_threshold_sql,
    window_scores_sql,
)
from hazeline.sources import tables
from hazeline.sources.schemas import READING_KEY

POLLUTION_INDEX_SQL = f"""WITH {INDEXED_CTE}
SELECT station_id, ts, co2_n, pm25_n, noise_n, humidity_n, pollution_index FROM indexed"""


def station_pollution_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale four measures per station and combine them into a pollution index between 0 and 1."""
    return load_indexed_readings(spark, data_dir).select(
        *READING_KEY, "co2_n", "pm25_n", "noise_n", "humidity_n", "pollution_index"
    )


ANOMALY_SCORES_SQL = f"WITH {SCORED_CTE} SELECT station_id, ts, pm25, pollution_index, z_pm25, z_pi, is_anomaly FROM scored"


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores over each station's full history and flag readings beyond three standard deviations."""
    return load_scored_readings(spark, data_dir).select(
        *READING_KEY, "pm25", "pollution_index", "z_pm25", "z_pi", "is_anomaly"
    )


FLAGGED_READINGS_SQL = f"""WITH {SCORED_CTE}
SELECT ts, station_id, pm25, pollution_index, z_pm25, z_pi FROM scored WHERE is_anomaly = 1"""


def anomaly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return readings whose PM2.5 or pollution index is anomalous for their station, and write them to CSV."""
    return Reports(resolve_output_dir(spark, out_dir)).anomalies(
        load_scored_readings(spark, data_dir)
    )


FLAGS_PER_STATION_SQL = f"""WITH {SCORED_CTE}
SELECT station_id, count(*) AS anomaly_count FROM scored WHERE is_anomaly = 1 GROUP BY station_id"""


def anomaly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count anomalous readings per station and write the counts to CSV."""
    return Reports(resolve_output_dir(spark, out_dir)).anomaly_counts(
        load_scored_readings(spark, data_dir)
    )


EPISODES_SQL = f"""WITH {SCORED_CTE},
marked AS (
    SELECT *, CASE WHEN lag(is_anomaly) OVER s = 1 AND ts <= lag(ts) OVER s + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
    FROM scored WINDOW s AS (PARTITION BY station_id ORDER BY ts))
SELECT station_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS readings,
    max(pm25) AS pm25_max, max(pollution_index) AS index_max
FROM (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY ts) AS episode FROM marked WHERE is_anomaly = 1)
GROUP BY station_id, episode"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous readings into episodes so that each pollution event is reported once."""
    return anomalies.episodes(load_scored_readings(spark, data_dir))


FLAG_REVISIONS_SQL = f"""WITH
known_before AS (
    SELECT * FROM measurements WHERE received_at::DATE < (SELECT max(received_at)::DATE FROM measurements)),
earlier AS (
    WITH {SCORED_CTE.replace("FROM measurements", "FROM known_before")}
    SELECT station_id, ts, is_anomaly AS was FROM scored),
later AS (WITH {SCORED_CTE} SELECT station_id, ts, is_anomaly AS flagged FROM scored)
SELECT station_id, ts, CASE WHEN was = 1 AND flagged = 1 THEN 'kept' WHEN was = 1 THEN 'withdrawn'
    WHEN was = 0 THEN 'raised' ELSE 'new' END AS revision
FROM earlier FULL JOIN later USING (station_id, ts) WHERE was = 1 OR flagged = 1"""


def anomaly_flag_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomaly flags before and after the latest day's arrivals shift each station's bounds and means."""
    return anomalies.flag_revisions(tables.read_measurements(spark, data_dir))


WINDOW_SCORES_SQL = f"""WITH {CLEAN_CTE}, {window_scores_sql("clean")}
SELECT station_id, ts, window_start, pollution_index, z_pm25, is_anomaly FROM window_scored"""


def window_scores_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming monitor's hourly pollution index and anomaly flag over historical readings."""
    windowed = with_window_scores(load_station_series(spark, data_dir))
    return windowed.select(
        *READING_KEY, "window_start", "pollution_index", "z_pm25", "is_anomaly"
    )


TRAILING_SCORES_SQL = f"""WITH {CLEAN_CTE}
SELECT *, {beyond_threshold_sql("z_pm25")} AS is_anomaly FROM (
    SELECT station_id, ts, pm25, count(*) OVER b AS baseline_count, avg(pm25) OVER b AS baseline_mean,
        CASE WHEN count(*) OVER b >= 12 THEN
            (pm25 - avg(pm25) OVER b) / if(min(pm25) OVER b = max(pm25) OVER b, 1, stddev_pop(pm25) OVER b)
        END AS z_pm25
    FROM clean WINDOW b AS (
        PARTITION BY station_id ORDER BY epoch_us(ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING))"""


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against a trailing 24-hour window so that later readings never change its flag."""
    return trailing_scores(load_clean_readings(spark, data_dir))


UNUSUAL_FOR_THE_HOUR_SQL = f"""WITH {CLEAN_CTE},
centred AS (
    SELECT station_id, ts, pm25, median(pm25) OVER h AS pm25_median FROM clean
    WINDOW h AS (PARTITION BY station_id, hour(ts)) QUALIFY count(*) OVER h > 10),
spread AS (SELECT *, median(abs(pm25 - pm25_median)) OVER (PARTITION BY station_id, hour(ts)) AS pm25_mad FROM centred)
SELECT *, (pm25 - pm25_median) / if(pm25_mad = 0, 1, pm25_mad * 1.4826) AS score FROM spread WHERE abs(score) > 3"""


def hour_of_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers per station and hour of day using the median absolute deviation (MAD)."""
    return anomalies.unusual_for_the_hour(load_station_series(spark, data_dir))
