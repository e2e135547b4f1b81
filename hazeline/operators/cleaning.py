"""Clean and deduplicate raw rows into one valid reading per station and timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.frames import with_expensive_columns
from hazeline.functions.numbers import finite_or_null, is_finite
from hazeline.functions.timestamps import PEAK_HOURS, calendar_features
from hazeline.operators.lanes import plan_station_buckets
from hazeline.operators.sequences import (
    deduplicate_in_date_partitions,
    first_per_key,
    deduplicate_in_buckets,
)

# Fill values for missing data. PM2.5 has no default because a reading without it is unusable.
DEFAULTS = {
    "co2": 420.0,
    "noise_db": 40.0,
    "humidity": 50.0,
    "temp_c": 15.0,
    "passenger_traffic": 0,
    "is_holiday": 0,
    "event_level": 0,
}

# Optional flag column: true for corrections, which supersede all other duplicates of a reading, and null otherwise.
IS_CORRECTION = "is_correction"


def has_key() -> Column:
    """Check that both the station id and the timestamp are non-null."""
    return F.expr("station_id IS NOT NULL AND ts IS NOT NULL")


def has_valid_pm25() -> Column:
    """Check that a row has a finite PM2.5 value."""
    return is_finite("pm25")


def drop_null_keys(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null key, without parsing the timestamp twice (in the filter and in the projection)."""
    return with_expensive_columns(raw_df, {"ts": F.col("ts")}).filter(has_key())


def count_missing_values(columns: Sequence[str] = tuple(DEFAULTS)) -> Column:
    """Count how many of ``columns`` are null, NaN or infinite in each row."""
    return sum(
        (finite_or_null(name).isNull().cast("int") for name in columns), F.lit(0)
    )


def fill_defaults(
    readings: DataFrame, defaults: Mapping[str, float] = DEFAULTS
) -> DataFrame:
    """Replace null, NaN and infinite values with their defaults."""
    fill_exprs = {
        name: F.coalesce(finite_or_null(name), F.lit(value))
        for name, value in defaults.items()
    }
    return readings.withColumns(fill_exprs) if fill_exprs else readings


def deduplicate_readings(
    raw_df: DataFrame,
    precedence: Sequence[Column | str] = (),
    in_lanes: bool = True,
    by_date: bool = False,
) -> DataFrame:
    """Keep one row per station and timestamp, dropping rows where either is null.

    Corrections take priority, with ties broken by ``precedence`` and then by the lowest ``reading_id``. If that
    column is absent, a content hash is used instead, which is arbitrary but deterministic.
    """
    order_by = [
        *precedence,
        (
            "reading_id"
            if "reading_id" in raw_df.columns
            else _content_hash(raw_df.drop(IS_CORRECTION))
        ),
    ]
    if IS_CORRECTION in raw_df.columns:
        order_by.insert(0, F.isnull(IS_CORRECTION))
    if by_date:
        return deduplicate_in_date_partitions(
            drop_null_keys(raw_df), plan_station_buckets(raw_df), order_by
        )
    if in_lanes:
        return deduplicate_in_buckets(
            drop_null_keys(raw_df), plan_station_buckets(raw_df), "ts", order_by
        )
    return first_per_key(drop_null_keys(raw_df), ["ts", "station_id"], order_by)


def clean_readings(
    raw_df: DataFrame,
    defaults: Mapping[str, float] = DEFAULTS,
    in_lanes: bool = True,
    by_date: bool = False,
) -> DataFrame:
    """Deduplicate readings, then drop those without a valid PM2.5 value and fill other missing values.

    Args:
        raw_df: Materialized measurements with a parsed ``ts`` column.
        defaults: Fill value for each column.
        in_lanes: Partition the result by station bucket, so that scores, lags and runs need no further shuffle. This
            requires hot-key detection, which is wasted if no downstream step processes per-station series.
        by_date: Partition the result by date instead, so that a date-partitioned write needs no further shuffle.
    """
    return fill_defaults(
        deduplicate_readings(raw_df, in_lanes=in_lanes, by_date=by_date).filter(
            has_valid_pm25()
        ),
        defaults,
    )


def clean_most_complete(
    raw_df: DataFrame, defaults: Mapping[str, float] = DEFAULTS, in_lanes: bool = True
) -> DataFrame:
    """Like :func:`clean_readings`, but prefer the valid duplicate with the fewest missing values.

    Adds ``filled_values``, the number of values replaced with defaults.
    """
    valid_df = raw_df.filter(has_valid_pm25()).withColumn(
        "filled_values", count_missing_values(tuple(defaults))
    )
    return fill_defaults(
        deduplicate_readings(valid_df, ["filled_values"], in_lanes), defaults
    )


def with_calendar_features(
    readings: DataFrame, ts_col: str = "ts", peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Add ``hour``, ``day_of_week``, ``month`` and ``is_peak_hour``. Supports streaming DataFrames."""
    return readings.withColumns(calendar_features(ts_col, peak_hours))


def _content_hash(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
