"""Pollution index and z-score anomaly flags, computed over a station's full history or within tumbling windows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.frames import alias_columns
from hazeline.functions.numbers import Z_THRESHOLD, anomaly_flag, stable_mean, z_score
from hazeline.functions.timestamps import HOUR, period_start, shift_timestamp
from hazeline.operators.joins import join_key_aggregates, lookup
from hazeline.operators.lanes import (
    BUCKET_COLUMN,
    BUCKET_COUNT_COLUMN,
    BucketLayout,
    bucket_by_station,
)
from hazeline.operators.sequences import with_period_aggregates

# The weight of each measure in the full-history index and in the live, windowed index.
HISTORY_WEIGHTS = {"pm25": 0.45, "co2": 0.35, "noise_db": 0.15, "humidity": 0.05}
WINDOW_WEIGHTS = {"co2": 0.5, "pm25": 0.5}

# An index with a smaller range than this is treated as constant: its terms cancel, apart from rounding error.
_CANCELLATION_TOLERANCE = 1e-14


def scaled_column_name(measure: str) -> str:
    """Return the name of a measure's min-max scaled column, such as ``pm25_n`` or ``noise_n``."""
    return f"{measure.removesuffix('_db')}_n"


def min_max_aggregates(measures: Iterable[str] = HISTORY_WEIGHTS) -> dict[str, Column]:
    """Build the ``<measure>_min`` and ``<measure>_max`` aggregates that :func:`pollution_index_expr` scales by."""
    return {
        f"{name}_{suffix}": agg_fn(name)
        for name in measures
        for suffix, agg_fn in (("min", F.min), ("max", F.max))
    }


def pollution_index_expr(weights: Mapping[str, float] = HISTORY_WEIGHTS) -> Column:
    """Return the weighted sum of the scaled measures. Requires the measures and their min and max columns."""
    return F.expr(
        " + ".join(
            f"{weight}D * {_scaled_sql(name)}" for name, weight in weights.items()
        )
    )


def with_pollution_index(
    readings: DataFrame,
    weights: Mapping[str, float] = HISTORY_WEIGHTS,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Add each measure min-max scaled per station (0 if constant), and their weighted sum ``pollution_index``.

    Pass precomputed ``profiles`` of the same readings, with the same bucket layout, to skip computing the bounds.
    """
    bucketed_df = bucket_by_station(readings)
    bounds = min_max_aggregates(weights)
    if profiles is None:
        station_bounds = bucketed_df.groupBy("station_id", BUCKET_COUNT_COLUMN).agg(
            *alias_columns(bounds)
        )
    else:
        station_bounds = profiles.select("station_id", BUCKET_COUNT_COLUMN, *bounds)
    scaled_cols = {
        scaled_column_name(name): F.expr(_scaled_sql(name)) for name in weights
    }
    return (
        join_key_aggregates(bucketed_df, station_bounds, ["station_id"])
        .withColumns({**scaled_cols, "pollution_index": pollution_index_expr(weights)})
        .drop(*bounds)
    )


def station_profiles(
    readings: DataFrame, weights: Mapping[str, float] = HISTORY_WEIGHTS
) -> DataFrame:
    """Compute each station's scoring profile: bounds, plus the mean and standard deviation of PM2.5 and the index.

    The moments are computed from scaled values, so squaring cannot overflow however large a reading is.
    """
    bucketed_df = bucket_by_station(readings)
    bounds = min_max_aggregates({"pm25": 0, **weights})
    with_bounds = join_key_aggregates(
        bucketed_df,
        bucketed_df.groupBy("station_id", BUCKET_COUNT_COLUMN).agg(
            *alias_columns(bounds)
        ),
        ["station_id"],
    )
    agg_exprs = [
        *(f"first({name}) AS {name}" for name in bounds),
        f"first(pm25_max - pm25_min) * stddev_pop({_scaled_sql('pm25')}) AS pm25_std",
        "avg(index) AS index_mean",
        f"if(max(index) - min(index) < {_CANCELLATION_TOLERANCE}D, 0D, stddev_pop(index)) AS index_std",
    ]
    return (
        with_bounds.withColumn("index", pollution_index_expr(weights))
        .groupBy("station_id", BUCKET_COUNT_COLUMN)
        .agg(stable_mean("pm25").alias("pm25_mean"), *map(F.expr, agg_exprs))
    )


def with_anomaly_scores(
    readings: DataFrame,
    weights: Mapping[str, float] = HISTORY_WEIGHTS,
    threshold: float = Z_THRESHOLD,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``pollution_index``, ``z_pm25``, ``z_pi`` and ``is_anomaly``, scored against the station's full history.

    The history defaults to ``readings``. If given, ``history`` must use the same bucket layout.
    """
    bucketed_df = bucket_by_station(readings)
    profiles = station_profiles(bucketed_df if history is None else history, weights)
    joined_df = join_key_aggregates(
        bucketed_df, profiles, ["station_id"], "inner" if history is None else "left"
    )
    return _score(joined_df, bucketed_df.columns, weights, threshold)


def score_against_profiles(
    readings: DataFrame,
    profiles: DataFrame,
    weights: Mapping[str, float] = HISTORY_WEIGHTS,
    threshold: float = Z_THRESHOLD,
    layout: BucketLayout | None = None,
) -> DataFrame:
    """Score new readings against stored :func:`station_profiles`. A station without a profile gets null scores.

    If ``layout`` is given, the result is bucketed by it, so scoring and downstream windows share one shuffle.
    """
    readings = readings.drop(BUCKET_COLUMN, BUCKET_COUNT_COLUMN)
    if layout is None:
        joined_df = lookup(
            readings, profiles.drop(BUCKET_COUNT_COLUMN), ["station_id"], "left"
        )
    else:
        readings = layout.distribute(readings)
        joined_df = join_key_aggregates(
            readings, layout.with_lane_count(profiles), ["station_id"], "left"
        )
    return _score(joined_df, readings.columns, weights, threshold)


def with_window_scores(
    readings: DataFrame,
    window_duration: timedelta = HOUR,
    weights: Mapping[str, float] = WINDOW_WEIGHTS,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Score each reading against its station's readings in the same tumbling window, as the live monitor does.

    Adds ``window_start``, ``window_end``, ``pollution_index``, ``z_pm25`` and ``is_anomaly``.
    """
    bucketed_df = bucket_by_station(readings).withColumn(
        "window_start", period_start("ts", window_duration)
    )
    aggregates = {
        **min_max_aggregates([*weights, "pm25"]),
        "pm25_mean": F.avg("pm25"),
        "pm25_std": F.stddev_pop("pm25"),
    }
    scores = {
        "window_end": shift_timestamp("window_start", window_duration),
        "pollution_index": pollution_index_expr(weights),
        "z_pm25": F.when(F.expr("pm25_min = pm25_max"), 0.0).otherwise(
            z_score("pm25", "pm25_mean", "pm25_std")
        ),
    }
    return (
        with_period_aggregates(
            bucketed_df,
            "window_start",
            aggregates,
            is_sorted=BUCKET_COLUMN in readings.columns,
        )
        .withColumns(scores)
        .withColumn("is_anomaly", anomaly_flag("z_pm25", threshold=threshold))
        .drop(*aggregates)
    )


def _scaled_sql(name: str) -> str:
    return f"if({name}_max = {name}_min, 0D, try_divide({name} - {name}_min, {name}_max - {name}_min))"


def _score(
    joined_df: DataFrame,
    columns: list[str],
    weights: Mapping[str, float],
    threshold: float,
) -> DataFrame:
    return (
        joined_df.withColumn("pollution_index", pollution_index_expr(weights))
        .select(
            *columns,
            "pollution_index",
            z_score("pm25", "pm25_mean", "pm25_std").alias("z_pm25"),
            z_score("pollution_index", "index_mean", "index_std").alias("z_pi"),
        )
        .withColumn("is_anomaly", anomaly_flag("z_pm25", "z_pi", threshold=threshold))
    )
