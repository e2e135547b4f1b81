"""Stateful operators on streams of readings. All state is bounded by a watermark.

State holds individual readings, partial aggregates, or hash-assigned bundles of readings. Rows are never collected
into one entry per station, so even the busiest station is distributed across all partitions without skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hazeline.functions.frames import alias_columns, with_expensive_columns
from hazeline.functions.labels import normalize_label
from hazeline.functions.numbers import stable_stddev
from hazeline.functions.timestamps import (
    DAY,
    HOUR,
    to_interval_string,
    period_number,
    period_start,
    shift_timestamp,
)
from hazeline.operators.cleaning import (
    DEFAULTS,
    fill_defaults,
    has_valid_pm25,
    with_calendar_features,
)
from hazeline.operators.scoring import min_max_aggregates
from hazeline.sources.schemas import READING_KEY, VALUE_COLUMNS
from hazeline.streaming.gate import ALLOWED_LATENESS

# Spark's watermark starts in 1970, so readings from a sensor with a reset clock would be late immediately. Sliding
# and session windows therefore shift event time forward by 2000 years, which is visible in query progress reports.
_EVENT_TIME_OFFSET = 730_485 * DAY

# Limit each bundle's time span so that a live feed rewrites only its latest bundles, not all bundles in the window.
_BUNDLE_SPAN = timedelta(minutes=5)
_BUNDLES_PER_PARTITION = 4


def deduplicate_stream(
    stream: DataFrame,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    salted: bool = False,
) -> DataFrame:
    """Emit cleaned readings with calendar features immediately, keeping an arbitrary valid row among duplicates.

    In a streaming query, Spark shuffles all duplicates of a reading to one task. If a single reading can become a
    hot key, ``salted`` first deduplicates within each input partition, at the cost of doubling the state.
    """
    dedup_key = [*READING_KEY, "event_time"]
    valid_df = _with_watermark(
        stream.filter(F.isnotnull("station_id") & has_valid_pm25()), allowed_lateness
    )
    if salted:
        valid_df = (
            valid_df.withColumn("salt", F.spark_partition_id())
            .dropDuplicates([*dedup_key, "salt"])
            .drop("salt")
        )
    return with_calendar_features(
        fill_defaults(valid_df.dropDuplicates(dedup_key).drop("event_time"))
    )


def finalized_readings(
    stream: DataFrame,
    arrival_col: str,
    columns: Sequence[str] = VALUE_COLUMNS,
    window: timedelta = HOUR,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Buffer the first arrival of each reading until its tumbling ``window`` is finalized, then clean and emit it.

    All readings of a window are emitted in the same micro-batch, so batch operators can process complete windows.

    Args:
        stream: Readings with ``station_id`` and ``ts``.
        arrival_col: The column that orders duplicates; the earliest is kept.
        columns: The value columns to keep. Must include ``pm25``.
        window: The tumbling window duration.
        allowed_lateness: The watermark delay. A window is finalized once it ends this long before the maximum ``ts`` seen.
    """
    # Rows with a null station_id must still advance the watermark, so null out their pm25 here and drop them later.
    watermarked_df = _with_watermark(stream, allowed_lateness).withColumn(
        "pm25", F.expr("if(station_id IS NULL, NULL, pm25)")
    )
    return deduplicate_and_clean(
        watermarked_df,
        arrival_col,
        columns,
        F.window("event_time", to_interval_string(window)),
    )


def finalized_readings_with_duplicates(
    stream: DataFrame,
    arrival_col: str,
    num_partitions: int,
    columns: Sequence[str] = VALUE_COLUMNS,
    window: timedelta = HOUR,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Like :func:`finalized_readings`, but leave duplicates for :func:`deduplicate_and_clean` on each micro-batch.

    State costs far more per entry than per byte, so rows are buffered in bundles. Hashing distributes them evenly over
    several bundles for each of the ``num_partitions`` state partitions, even if one station or reading is a hot key.
    """
    num_bundles = _BUNDLES_PER_PARTITION * num_partitions
    record = F.struct(*READING_KEY, arrival_col, *columns)
    bundle_id = period_number("ts", _BUNDLE_SPAN) * num_bundles + F.pmod(
        F.xxhash64(record), F.lit(num_bundles)
    )
    return (
        _with_watermark(stream, allowed_lateness)
        .groupBy(
            bundle_id.alias("bundle"),
            F.window("event_time", to_interval_string(window)),
        )
        .agg(F.collect_set(F.when(F.isnotnull("station_id"), record)).alias("copies"))
        .select(F.inline("copies"))
    )


def deduplicate_and_clean(
    readings: DataFrame, arrival_col: str, columns: Sequence[str], *extra_keys: Column
) -> DataFrame:
    """Keep ``columns`` from each reading's first row by ``arrival_col``, then drop invalid PM2.5 and fill defaults."""
    # Put the station first in the grouping key: a sort key that starts with a struct forces full-row comparisons.
    grouped = readings.groupBy(*READING_KEY, *extra_keys)
    if all(
        isinstance(field.dataType, NumericType)
        for field in readings.select(arrival_col, *columns).schema
    ):
        # Numeric columns allow hash aggregation; a struct makes Spark sort all readings at every aggregation step.
        deduplicated_df = grouped.agg(
            *alias_columns({name: F.min_by(name, arrival_col) for name in columns})
        )
    else:
        deduplicated_df = (
            grouped.agg(F.min_by(F.struct(*columns), arrival_col).alias("first"))
            .select("*", "first.*")
            .drop("first")
        )
    defaults = {name: value for name, value in DEFAULTS.items() if name in columns}
    return fill_defaults(deduplicated_df.filter(has_valid_pm25()), defaults)


def window_statistics(finalized_df: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of cleaned readings per station and window.

    A micro-batch of finalized readings holds complete windows, so this is stateless when applied to each micro-batch
    rather than to the stream.
    """
    aggregates = {
        "readings": F.count("*"),
        **min_max_aggregates(["co2", "pm25"]),
        "pm25_mean": F.avg("pm25"),
        "pm25_std": stable_stddev("pm25"),
    }
    return (
        finalized_df.groupBy(
            "station_id", period_start("ts", window).alias("window_start")
        )
        .agg(*alias_columns(aggregates))
        .select(
            "station_id",
            "window_start",
            shift_timestamp("window_start", window).alias("window_end"),
            *aggregates,
        )
    )


def zone_trend(
    stream: DataFrame,
    arrival_col: str,
    stations: DataFrame,
    window: timedelta = HOUR,
    slide: timedelta = HOUR / 4,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate PM2.5 per zone over sliding windows, emitting each window once it is finalized.

    Readings are pre-aggregated per station and slide before the join with ``stations``, so only the partial
    aggregates are replicated into the overlapping windows.
    """
    if window % slide:
        raise ValueError("the window must be a whole number of slides")
    offset = _EVENT_TIME_OFFSET - _EVENT_TIME_OFFSET % slide
    station_aggregates = (
        finalized_readings(
            stream.withColumn("ts", shift_timestamp("ts", offset)),
            arrival_col,
            ["pm25"],
            slide,
            allowed_lateness,
        )
        .groupBy("window", "station_id")
        .agg(
            F.count("*").alias("count"),
            F.sum("pm25").alias("dust"),
            F.max("pm25").alias("peak"),
        )
    )
    return (
        station_aggregates.join(
            stations.select("station_id", "zone"), "station_id", "left"
        )
        .groupBy(
            F.window("window", to_interval_string(window), to_interval_string(slide)),
            normalize_label("zone").alias("zone"),
        )
        .agg(
            F.sum("count").alias("readings"),
            F.sum("dust").alias("dust"),
            F.max("peak").alias("pm25_max"),
        )
        .withColumn("window_start", shift_timestamp("window.start", -offset))
        .selectExpr(
            "zone",
            "window_start",
            "readings",
            "dust / readings AS pm25_mean",
            "pm25_max",
        )
    )


def detect_silences(
    stream: DataFrame,
    gap_duration: timedelta = HOUR / 2,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit an alert for each station session closed by an inactivity gap, once no late reading can extend it."""
    # As above, rows with a null station_id are dropped only after they have advanced the watermark.
    return (
        stream.filter("ts IS NOT NULL")
        .withColumn("event_time", shift_timestamp("ts", _EVENT_TIME_OFFSET))
        .withWatermark("event_time", to_interval_string(allowed_lateness))
        .groupBy(
            F.session_window("event_time", to_interval_string(gap_duration)),
            "station_id",
        )
        .agg(
            F.expr("min(ts) AS active_since"),
            F.expr("max(if(station_id IS NULL, NULL, ts)) AS silent_since"),
        )
        .filter("silent_since IS NOT NULL")
        .drop("session_window")
    )


def _with_watermark(stream: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Add a watermarked ``event_time``, clamping pre-1970 times to 1970. Only for state that is also keyed by ``ts``."""
    timestamped_df = with_expensive_columns(stream, {"ts": F.col("ts")}).filter(
        "ts IS NOT NULL"
    )
    event_time = F.expr("greatest(ts, timestamp_seconds(1))")
    return timestamped_df.withColumn("event_time", event_time).withWatermark(
        "event_time", to_interval_string(allowed_lateness)
    )
