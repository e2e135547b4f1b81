"""The streaming monitor: score readings in tumbling windows, write them all, and report anomalies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.numbers import Z_THRESHOLD
from hazeline.functions.timestamps import HOUR
from hazeline.operators.cleaning import with_calendar_features
from hazeline.operators.scoring import with_window_scores
from hazeline.scratch import materialize
from hazeline.sources import folders
from hazeline.sources.schemas import CLEAN_READING_SCHEMA, VALUE_COLUMNS
from hazeline.streaming.feed import Feed, watch_csv_files
from hazeline.streaming.gate import ALLOWED_LATENESS, LateDataRouter
from hazeline.streaming.running import StreamJob
from hazeline.streaming.sinks import AppendSink, BatchNotifier
from hazeline.streaming.windows import (
    deduplicate_and_clean,
    finalized_readings_with_duplicates,
    window_statistics,
)

POLL_INTERVAL = timedelta(seconds=10)

_SCORES_SCHEMA = (
    "hour int, day_of_week int, month int, is_peak_hour int, window_start timestamp, window_end timestamp, "
    "pollution_index double, z_pm25 double, is_anomaly int"
)
_ALERT_SCHEMA = "ts timestamp, station_id string, pm25 double, pollution_index double, z_pm25 double"
_WINDOW_STATISTICS_SCHEMA = (
    "station_id string, window_start timestamp, window_end timestamp, readings bigint, co2_min double, "
    "co2_max double, pm25_min double, pm25_max double, pm25_mean double, pm25_std double"
)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class WindowConfig:
    """Tumbling window duration, allowed lateness, and z-score threshold for anomalies."""

    window: timedelta = HOUR
    allowance: timedelta = ALLOWED_LATENESS
    threshold: float = Z_THRESHOLD

    def score(self, readings: DataFrame) -> DataFrame:
        """Score the readings of complete windows."""
        return with_window_scores(readings, self.window, threshold=self.threshold)


def on_final_windows(
    job: StreamJob,
    readings: DataFrame,
    arrival: str,
    handler: BatchHandler,
    windowing: WindowConfig = WindowConfig(),
    columns: Sequence[str] = VALUE_COLUMNS,
) -> None:
    """Call ``handler`` with the deduplicated, cleaned and materialized readings whenever windows are finalized."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean_df = materialize(
            deduplicate_and_clean(batch_df, arrival, columns), "final-windows"
        )
        if not clean_df.isEmpty():
            handler(clean_df, batch_id)

    finalized_df = finalized_readings_with_duplicates(
        readings,
        arrival,
        job.partitions,
        columns,
        windowing.window,
        windowing.allowance,
    )
    job.for_each_batch("windows", finalized_df, process_batch)


def on_final_feed_windows(
    job: StreamJob,
    feed: Feed,
    handler: BatchHandler,
    windowing: WindowConfig = WindowConfig(),
    columns: Sequence[str] = VALUE_COLUMNS,
) -> None:
    """Apply :func:`on_final_windows` to the on-time lines of a feed."""
    on_time_df = LateDataRouter(job, feed, windowing.allowance).on_time.read_stream()
    on_final_windows(job, on_time_df, "arrival", handler, windowing, columns)


def start_monitor(
    job: StreamJob, in_dir: str, windowing: WindowConfig = WindowConfig()
) -> AppendSink:
    """Stream CSV files from ``in_dir``, append the scored readings to ``data``, and print the anomalies.

    Console output is a separate query over the written data, so window state is not duplicated and a slow terminal
    never blocks writes. Late lines are written to ``late``.
    """
    schema = StructType([*CLEAN_READING_SCHEMA, *StructType.fromDDL(_SCORES_SCHEMA)])
    sink = AppendSink(job.spark, f"{job.out_dir}/data", schema)
    notifier = BatchNotifier(job.spark, job.progress_dir("stored"))

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, with_calendar_features(windowing.score(readings)))
        notifier.post(batch_id)

    def report_anomalies(notifications: DataFrame, _: int) -> None:
        _print_alerts(
            sink.read(row.batch_id for row in notifications.collect()).filter(
                "is_anomaly = 1"
            )
        )

    on_final_feed_windows(
        job, watch_csv_files(job.spark, in_dir), write_batch, windowing
    )
    job.for_each_batch("console", notifier.read_stream(), report_anomalies)
    return sink


def run_monitor(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    windowing: WindowConfig = WindowConfig(),
    partitions: int | None = None,
    poll_every: timedelta | None = POLL_INTERVAL,
) -> DataFrame:
    """Run the monitor, resuming from the checkpoints under ``out_dir``, and return all readings written so far.

    Args:
        spark: The Spark session.
        in_dir: The directory to watch for CSV files.
        out_dir: The directory for scored readings, late lines and checkpoints.
        windowing: The windowing and anomaly detection settings.
        partitions: The number of state partitions, which is fixed on the first run.
        poll_every: The trigger interval for discovering new files. The monitor runs until writing or printing
            fails. If ``None``, it processes all available input and stops.
    """
    folders.make_dirs(spark, in_dir)
    with StreamJob(spark, out_dir, partitions, poll_every or timedelta(0)) as job:
        sink = start_monitor(job, in_dir, windowing)
        if poll_every is None:
            job.catch_up()
        else:
            job.run_until_failure()
    return sink.read()


def start_alerts(
    job: StreamJob,
    readings: DataFrame,
    arrival: str,
    windowing: WindowConfig = WindowConfig(),
) -> AppendSink:
    """Score a stream of readings as the monitor does, and append only the anomalies to ``alerts``."""
    sink = AppendSink(job.spark, f"{job.out_dir}/alerts", _ALERT_SCHEMA)

    def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, windowing.score(finalized_df).filter("is_anomaly = 1"))

    on_final_windows(job, readings, arrival, write_batch, windowing, ["co2", "pm25"])
    return sink


def start_window_statistics(
    job: StreamJob,
    readings: DataFrame,
    arrival: str,
    windowing: WindowConfig = WindowConfig(),
) -> AppendSink:
    """Append per-station statistics to ``window_stats`` as each window is finalized."""
    sink = AppendSink(
        job.spark, f"{job.out_dir}/window_stats", _WINDOW_STATISTICS_SCHEMA
    )

    def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, window_statistics(finalized_df, windowing.window))

    on_final_windows(job, readings, arrival, write_batch, windowing, ["co2", "pm25"])
    return sink


def _print_alerts(anomalies: DataFrame) -> None:
    """Print every anomaly as JSON. Spark's console sink would collect all rows to the driver and show only 20."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    lines = anomalies.select(
        F.to_json(F.struct(*StructType.fromDDL(_ALERT_SCHEMA).names), options)
    )
    for (line,) in lines.toLocalIterator():
        print("anomaly", line, flush=True)
