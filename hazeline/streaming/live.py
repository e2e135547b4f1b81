"""Additional streaming jobs: latest state per station, real-time scoring, and hourly propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.graph.diffusion import spread_mean_index
from hazeline.graph.network import Network
from hazeline.operators.cleaning import fill_defaults, has_valid_pm25, has_key
from hazeline.operators.scoring import score_against_profiles
from hazeline.sources.csv_lines import parse_lines
from hazeline.streaming.feed import Feed
from hazeline.streaming.monitor import WindowConfig, on_final_feed_windows
from hazeline.streaming.running import StreamJob
from hazeline.streaming.sinks import AppendSink, VersionedTable

_LATEST_STATE_SCHEMA = "station_id string, ts timestamp, line_seq bigint, drop_no int, pm25 double, co2 double"
_SCORES_SCHEMA = (
    "line_seq bigint, station_id string, ts timestamp, pm25 double, "
    "pollution_index double, z_pm25 double, z_pi double, is_anomaly int"
)
_PROPAGATION_SCHEMA = (
    "window_start timestamp, station_id string, pi_before double, pi_after double"
)


def extract_valid_readings(lines: DataFrame) -> DataFrame:
    """Parse lines, keep those with a station ID, timestamp and valid PM2.5, and fill other missing values."""
    return fill_defaults(parse_lines(lines).filter(has_key() & has_valid_pm25()))


def start_latest_state(job: StreamJob, numbered_lines: DataFrame) -> VersionedTable:
    """Upsert each station's latest reading into the ``latest`` table.

    Each delivery is merged with the previous table version to produce the next. Ties go to the first arrival, so
    neither out-of-order nor duplicate readings overwrite a stored one.
    """
    table = VersionedTable(job.spark, f"{job.out_dir}/latest", _LATEST_STATE_SCHEMA)
    latest_row = F.min_by(
        F.struct(*table.schema.names),
        F.expr("struct(-unix_micros(ts), drop_no, line_seq)"),
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.union(table.read(before=batch_id))
        table.write(
            batch_id,
            candidates.groupBy("station_id")
            .agg(latest_row.alias("row"))
            .select("row.*"),
        )

    job.for_each_batch(
        "latest",
        extract_valid_readings(numbered_lines).select(*table.schema.names),
        upsert,
    )
    return table


def start_instant_scores(
    job: StreamJob, numbered_lines: DataFrame, profiles: DataFrame
) -> AppendSink:
    """Start a stateless query that scores valid readings against stored station profiles and appends to ``scores``."""
    sink = AppendSink(job.spark, f"{job.out_dir}/scores", _SCORES_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, score_against_profiles(batch_df, profiles))

    job.for_each_batch("scores", extract_valid_readings(numbered_lines), write_batch)
    return sink


def start_propagation(
    job: StreamJob,
    feed: Feed,
    network: Network,
    windowing: WindowConfig = WindowConfig(),
) -> AppendSink:
    """Propagate each finalized window's mean pollution index over the network and append to ``propagation``."""
    sink = AppendSink(job.spark, f"{job.out_dir}/propagation", _PROPAGATION_SCHEMA)

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        sink.write(
            batch_id,
            spread_mean_index(network, windowing.score(readings), "window_start"),
        )

    on_final_feed_windows(job, feed, write_batch, windowing, ["co2", "pm25"])
    return sink
