"""Queries that replay stored data through a streaming job and return the job's output.

The feed is replayed one delivery per micro-batch. Historical data is available from the start, so none of it is late.
Rerunning a query with the same ``out_dir`` resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.forecast.examples import (
    prepare_forecast_readings,
    build_labelled_examples,
)
from hazeline.forecast.models import fit_one, random_forest
from hazeline.operators.lanes import plan_station_buckets
from hazeline.operators.scoring import HISTORY_WEIGHTS, station_profiles
from hazeline.plans.ingest import FEED_CTE
from hazeline.plans.inputs import (
    materialized_station_series,
    load_network,
    resolve_output_dir,
    load_station_series,
)
from hazeline.plans.shared_sql import (
    CALENDAR_EXPRS,
    CLEAN_CTE,
    FILLED_VALUE_EXPRS,
    INDEXED_CTE,
    beyond_threshold_sql,
    diffusion_sql,
    window_scores_sql,
)
from hazeline.scratch import materialize
from hazeline.sources import tables
from hazeline.sources.schemas import CALENDAR_COLUMNS, READING_KEY, VALUE_COLUMNS
from hazeline.streaming import live, windows
from hazeline.streaming.feed import Feed, FeedReplay
from hazeline.streaming.forecasting import (
    RetrainingForecaster,
    load_or_train_model,
    start_forecasts,
)
from hazeline.streaming.gate import LateDataRouter
from hazeline.streaming.monitor import (
    run_monitor,
    start_alerts,
    start_monitor,
    start_window_statistics,
)
from hazeline.streaming.running import StreamJob

_WATERMARKED_FEED_CTE = f"""{FEED_CTE},
limits AS (
    SELECT drop_no, max(max(ts)) OVER (ORDER BY drop_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 2 HOUR AS oldest_allowed
    FROM feed GROUP BY drop_no),
judged AS (SELECT *, coalesce(ts < oldest_allowed, false) AS is_late FROM feed JOIN limits USING (drop_no)),
signs AS (
    SELECT * FROM judged WHERE NOT is_late AND station_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY drop_no, line_seq) = 1),
live AS (SELECT station_id, ts, {FILLED_VALUE_EXPRS}, {CALENDAR_EXPRS} FROM signs WHERE isfinite(pm25))"""

_FEED_WATERMARK = "(SELECT max(ts) - INTERVAL 2 HOUR FROM feed)"
_HISTORY_WATERMARK = "(SELECT max(ts) - INTERVAL 2 HOUR FROM parsed)"

_MONITORED_CTE = f"""{_WATERMARKED_FEED_CTE}, {window_scores_sql("live")},
monitored AS (SELECT * FROM window_scored WHERE window_end <= {_FEED_WATERMARK})"""

MONITORED_READINGS_SQL = f"WITH {_MONITORED_CTE} SELECT * FROM monitored"


def stream_monitor_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed as CSV files through the live monitor and return the scored readings."""
    archive = tables.feed_lines(spark, data_dir)
    with _create_stream_job(archive, out_dir) as job:
        replay = FeedReplay(archive, job.out_dir, as_csv=True)
        scored_sink = start_monitor(job, replay.in_dir)
        replay.play(job)
    return scored_sink.read()


MONITORED_WINDOWS_SQL = f"""WITH {_MONITORED_CTE}
SELECT station_id, window_start, count(*) AS readings, sum(is_anomaly)::BIGINT AS anomalies,
    avg(pm25) AS pm25_mean, avg(pollution_index) AS index_mean
FROM monitored GROUP BY ALL"""


def stream_monitor_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Exercise the monitor's restart recovery and aggregate its output by station and hour.

    The monitor is stopped halfway, the remaining deliveries arrive while it is down, and it is restarted twice.
    """
    archive = tables.feed_lines(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    replay = FeedReplay(archive, out_dir, as_csv=True)
    with _create_stream_job(archive, out_dir) as job:
        start_monitor(job, replay.in_dir)
        replay.play(job, deliveries=len(replay.waiting) // 2)
    while replay.waiting:
        replay.land_next()
    run_monitor(spark, replay.in_dir, out_dir, poll_every=None)
    scored_df = run_monitor(spark, replay.in_dir, out_dir, poll_every=None)
    return scored_df.groupBy("station_id", "window_start").agg(
        F.count("*").alias("readings"),
        F.sum("is_anomaly").alias("anomalies"),
        F.avg("pm25").alias("pm25_mean"),
        F.avg("pollution_index").alias("index_mean"),
    )


def stream_clean_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the history as a stream: drop invalid rows, deduplicate, fill defaults and add calendar features."""
    columns = [*READING_KEY, "reading_id", *VALUE_COLUMNS, *CALENDAR_COLUMNS]
    with _history_replay(spark, data_dir, out_dir) as (job, history):
        is_skewed = job.decide_once(
            "flooded",
            lambda: plan_station_buckets(
                tables.read_measurements(spark, data_dir)
            ).has_flood,
        )
        read_output = job.append_parquet(
            "clean",
            windows.deduplicate_stream(history, salted=is_skewed).select(*columns),
        )
    return read_output()


WINDOW_STATISTICS_SQL = f"""WITH {CLEAN_CTE}
SELECT station_id, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(*) AS readings, min(co2) AS co2_min, max(co2) AS co2_max, min(pm25) AS pm25_min, max(pm25) AS pm25_max,
    avg(pm25) AS pm25_mean, stddev_pop(pm25) AS pm25_std
FROM clean WHERE window_end <= {_HISTORY_WATERMARK} GROUP BY ALL"""


def stream_window_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly min, max, mean and standard deviation per station, emitted once each window closes."""
    with _history_replay(spark, data_dir, out_dir) as (job, history):
        stats_sink = start_window_statistics(job, history, "reading_id")
    return stats_sink.read()


WINDOW_ALERTS_SQL = f"""WITH {CLEAN_CTE}, {window_scores_sql("clean")}
SELECT ts, station_id, pm25, pollution_index, z_pm25 FROM window_scored
WHERE is_anomaly = 1 AND window_end <= {_HISTORY_WATERMARK}"""


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the history through the live monitor and return its anomaly alerts."""
    with _history_replay(spark, data_dir, out_dir) as (job, history):
        alerts_sink = start_alerts(job, history, "reading_id")
    return alerts_sink.read()


LATE_LINES_SQL = f"""WITH {_WATERMARKED_FEED_CTE}
SELECT line_seq, drop_no, station_id, ts, (epoch_us(oldest_allowed) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM judged WHERE is_late"""


def stream_late_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the lines that arrive behind the live monitor's watermark, from the ``late`` side output."""
    with _feed_replay(tables.feed_lines(spark, data_dir), out_dir) as (job, feed):
        router = LateDataRouter(job, feed)
    return router.late.read().select(
        "line_seq", "drop_no", "station_id", "ts", "behind_seconds"
    )


_VALID_LINES_CTE = f"""{FEED_CTE},
usable AS (
    SELECT line_seq, drop_no, station_id, ts, {FILLED_VALUE_EXPRS} FROM feed
    WHERE station_id IS NOT NULL AND ts IS NOT NULL AND isfinite(pm25))"""

LATEST_STATE_SQL = f"""WITH {_VALID_LINES_CTE}
SELECT station_id, ts, line_seq, drop_no, pm25, co2 FROM usable
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, drop_no, line_seq) = 1"""


def stream_latest_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each station's latest reading from the feed and return its contents."""
    with _feed_replay(tables.feed_lines(spark, data_dir), out_dir) as (job, feed):
        state_table = live.start_latest_state(job, feed.lines)
    return state_table.read()


_PROFILES_CTE = f"""{INDEXED_CTE},
profiles AS (
    SELECT station_id, {", ".join(f"min({name}) AS {name}_min, max({name}) AS {name}_max" for name in HISTORY_WEIGHTS)},
        avg(pm25) AS pm25_mean, if(min(pm25) = max(pm25), 1, stddev_pop(pm25)) AS pm25_std,
        avg(pollution_index) AS index_mean,
        if(max(pollution_index) - min(pollution_index) < 1e-14, 1, stddev_pop(pollution_index)) AS index_std
    FROM indexed GROUP BY station_id)"""

_PROFILE_INDEX_EXPR = " + ".join(
    f"if({name}_min = {name}_max, 0, ({name} - {name}_min) / ({name}_max - {name}_min)) * {weight}"
    for name, weight in HISTORY_WEIGHTS.items()
)

INSTANT_SCORES_SQL = f"""WITH {_VALID_LINES_CTE}, {_PROFILES_CTE}
SELECT line_seq, station_id, ts, pm25, {_PROFILE_INDEX_EXPR} AS pollution_index, (pm25 - pm25_mean) / pm25_std AS z_pm25,
    (pollution_index - index_mean) / index_std AS z_pi, {beyond_threshold_sql("z_pm25", "z_pi")} AS is_anomaly
FROM usable LEFT JOIN profiles USING (station_id)"""


def stream_history_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each live reading on arrival against its station's historical profile."""
    profiles = materialize(
        station_profiles(load_station_series(spark, data_dir)), "profiles"
    )
    with _feed_replay(tables.feed_lines(spark, data_dir), out_dir) as (job, feed):
        scores_sink = live.start_instant_scores(job, feed.lines, profiles)
    return scores_sink.read()


ZONE_TREND_SQL = f"""WITH {_WATERMARKED_FEED_CTE},
windowed AS (
    SELECT station_id, pm25, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM live)
SELECT coalesce(nullif(lower(trim(zone, ' ')), ''), 'unknown') AS zone, window_start,
    count(*) AS readings, avg(pm25) AS pm25_mean, max(pm25) AS pm25_max
FROM windowed LEFT JOIN stations USING (station_id)
WHERE window_start + INTERVAL 1 HOUR <= {_FEED_WATERMARK} GROUP BY 1, 2"""


def stream_zone_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate live PM2.5 per zone over one-hour windows that slide every 15 minutes."""
    with _feed_replay(tables.feed_lines(spark, data_dir), out_dir) as (job, feed):
        trend_df = windows.zone_trend(
            LateDataRouter(job, feed).on_time.read_stream(),
            "arrival",
            tables.stations(spark, data_dir),
        )
        read_output = job.append_parquet("zone_trend", trend_df)
    return read_output()


SILENCES_SQL = f"""WITH {_WATERMARKED_FEED_CTE},
marked AS (
    SELECT station_id, ts, if(ts <= lag(ts) OVER s + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM signs WINDOW s AS (PARTITION BY station_id ORDER BY ts))
SELECT station_id, min(ts) AS active_since, max(ts) AS silent_since
FROM (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY ts) AS spell FROM marked)
GROUP BY station_id, spell HAVING max(ts) + INTERVAL 30 MINUTE <= {_FEED_WATERMARK}"""


def stream_silent_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a live station stops reporting for more than 30 minutes."""
    with _feed_replay(tables.feed_lines(spark, data_dir), out_dir) as (job, feed):
        read_output = job.append_parquet(
            "silences",
            windows.detect_silences(LateDataRouter(job, feed).on_time.read_stream()),
        )
    return read_output()


_HOURLY_INDEX = """
    SELECT scope, station_id, 1 AS weight, coalesce(mean, 0) AS pi_before
    FROM (SELECT station_id, unnest((SELECT list(DISTINCT window_start) FROM monitored)) AS scope FROM stations)
    LEFT JOIN (SELECT station_id, window_start AS scope, avg(pollution_index) AS mean FROM monitored GROUP BY ALL)
    USING (scope, station_id)"""

HOURLY_PROPAGATION_SQL = f"""WITH {_MONITORED_CTE}, {diffusion_sql(_HOURLY_INDEX)}
SELECT scope AS window_start, station_id, pi_before, pi_after FROM diffused"""


def stream_hourly_propagation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate the live pollution index across the network as each hourly window closes."""
    with _feed_replay(tables.feed_lines(spark, data_dir), out_dir) as (job, feed):
        propagation_sink = live.start_propagation(
            job, feed, load_network(spark, data_dir)
        )
    return propagation_sink.read()


LIVE_LAGS_SQL = f"""WITH {_MONITORED_CTE}, {_PROFILES_CTE}
SELECT station_id, ts, pm25, lag(pm25) OVER s AS pm25_lag1, lag(coalesce({_PROFILE_INDEX_EXPR}, 0)) OVER s AS pi_lag1
FROM monitored LEFT JOIN profiles USING (station_id)
WINDOW s AS (PARTITION BY station_id ORDER BY ts) QUALIFY pm25_lag1 IS NOT NULL"""


def stream_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a random forest on the history, save it, and apply it to each finalised reading in the feed."""
    out_dir = resolve_output_dir(spark, out_dir)
    profiles, model_dir = _train_on_history(spark, data_dir, out_dir)
    with _feed_replay(tables.feed_lines(spark, data_dir), out_dir) as (job, feed):
        forecasts_sink = start_forecasts(job, feed, profiles, model_dir)
    return forecasts_sink.read()


def stream_model_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the hourly checks of a live forecaster that retrains and replaces its model when the error drifts.

    Drift takes time to appear, so the replay also includes the later deliveries if the data directory has them.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    profiles, model_dir = _train_on_history(spark, data_dir, out_dir)
    with _feed_replay(tables.read_all_feed_lines(spark, data_dir), out_dir) as (
        job,
        feed,
    ):
        forecaster = RetrainingForecaster(
            job, feed, profiles, model_dir, random_forest()
        )
    return forecaster.checks.read()


def _create_stream_job(source_df: DataFrame, out_dir: str | None) -> StreamJob:
    return StreamJob.sized_for(
        source_df, resolve_output_dir(source_df.sparkSession, out_dir)
    )


@contextmanager
def _feed_replay(
    archive: DataFrame, out_dir: str | None
) -> Iterator[tuple[StreamJob, Feed]]:
    """Yield a job and the feed, then replay all deliveries in ``archive`` through the queries started in the block."""
    with _create_stream_job(archive, out_dir) as job:
        replay = FeedReplay(archive, job.out_dir)
        yield job, replay.feed()
        replay.play(job)


@contextmanager
def _history_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Iterator[tuple[StreamJob, DataFrame]]:
    """Yield a job and the history as a stream, then run the queries started in the block to completion."""
    with _create_stream_job(
        tables.read_raw_measurements(spark, data_dir), out_dir
    ) as job:
        yield job, tables.read_measurements_stream(spark, data_dir)
        job.catch_up()


def _train_on_history(
    spark: SparkSession, data_dir: str, out_dir: str
) -> tuple[DataFrame, str | None]:
    @cache
    def prepare_training_data() -> list[DataFrame]:
        """Return the station profiles and labelled examples, cleaning the readings only once."""
        with materialized_station_series(spark, data_dir) as readings:
            profiles = materialize(station_profiles(readings), "profiles")
            return [
                profiles,
                build_labelled_examples(prepare_forecast_readings(readings, profiles)),
            ]

    return load_or_train_model(
        spark,
        f"{out_dir}/model",
        profiles=lambda: prepare_training_data()[0],
        model=lambda: fit_one(prepare_training_data()[1], random_forest()),
    )
