"""Operators on readings resampled to hourly intervals.

Each station has one row per hour regardless of its reporting frequency, so a window partitioned by station is bounded
by the length of the history (8,760 rows a year) rather than by the volume of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import round_for_ranking
from hazeline.functions.timestamps import (
    HOUR,
    period_start_from_number,
    period_number,
    utc_date,
)
from hazeline.operators.lanes import (
    BUCKET_COLUMN,
    repartition_by_keys,
    bucket_by_station,
    get_partition_count,
)

# Daily PM2.5 limit in micrograms per cubic meter, and the minimum hours with readings for a day to be evaluated.
DAILY_LIMIT = 25.0
MIN_HOURS_PER_DAY = 18


def hourly_means(
    readings: DataFrame,
    measures: Sequence[str] = ("pm25",),
    place: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Compute the ``readings`` count and the mean of each measure per station and ``hour_no`` (hours since the epoch).

    Partial sums are computed within each bucket, then shuffled once by the partition columns in ``place``: either
    station, or station and hour. Downstream windows and joins on those columns reuse this partitioning.
    """
    bucketed_df = bucket_by_station(readings)
    partial_sums = bucketed_df.groupBy(
        "station_id", BUCKET_COLUMN, period_number("ts", HOUR).alias("hour_no")
    ).agg(F.count("*").alias("count"), *(F.sum(name).alias(name) for name in measures))
    return (
        repartition_by_keys(partial_sums, get_partition_count(bucketed_df), place)
        .groupBy("station_id", "hour_no")
        .agg(
            F.sum("count").alias("readings"),
            *(F.expr(f"sum({name}) / sum(count) AS {name}") for name in measures),
        )
    )


def interpolate_hourly_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly PM2.5, filling gaps of up to ``max_gap_hours`` by linear interpolation."""
    station_window = Window.partitionBy("station_id").orderBy("hour_no")
    deltas_to_next = {
        "distance": F.lead("hour_no").over(station_window) - F.col("hour_no"),
        "rise": F.lead("pm25").over(station_window) - F.col("pm25"),
    }
    return (
        hourly_means(readings)
        .withColumns(deltas_to_next)
        .withColumn(
            "step",
            F.expr(
                f"explode(sequence(0, if(distance - 1 <= {max_gap_hours}, distance - 1, 0)))"
            ),
        )
        .select(
            "station_id",
            period_start_from_number("hour_no + step", HOUR).alias("hour_start"),
            F.expr("if(step = 0, readings, 0) AS readings"),
            F.expr("if(step = 0, pm25, pm25 + rise * step / distance) AS pm25"),
        )
    )


def build_next_hour_examples(
    readings: DataFrame, lags: Sequence[int] = (1, 24, 168)
) -> DataFrame:
    """Return hourly PM2.5 with lag features, a trailing 24-hour mean and the next hour's value.

    Offsets are based on time rather than row position.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour_no")

    def average_over_hours(start_offset: int, end_offset: int) -> Column:
        return F.avg("pm25").over(station_window.rangeBetween(start_offset, end_offset))

    examples = hourly_means(readings).select(
        "station_id",
        period_start_from_number("hour_no", HOUR).alias("hour_start"),
        "pm25",
        *(average_over_hours(-lag, -lag).alias(f"pm25_lag_{lag}h") for lag in lags),
        average_over_hours(-23, 0).alias("pm25_mean_24h"),
        average_over_hours(1, 1).alias("pm25_next_hour"),
    )
    return examples.filter("pm25_next_hour IS NOT NULL")


def daily_exposure(readings: DataFrame) -> DataFrame:
    """Compute daily passenger exposure to PM2.5 per station, weighting each hour by its mean traffic."""
    traffic_df = readings.withColumn(
        "traffic", F.expr("greatest(passenger_traffic, 0)")
    )
    return (
        hourly_means(traffic_df, ["pm25", "traffic"])
        .withColumn("hour_start", period_start_from_number("hour_no", HOUR))
        .groupBy("station_id", utc_date("hour_start").alias("reading_date"))
        .agg(
            F.expr("int(count(*)) AS hours_covered"),
            F.sum("traffic").alias("passengers"),
            F.expr("sum(traffic * pm25) AS exposure"),
        )
        .withColumn("pm25_per_passenger", F.try_divide("exposure", "passengers"))
    )


def limit_exceedances(
    readings: DataFrame, limit: float = DAILY_LIMIT, min_hours: int = MIN_HOURS_PER_DAY
) -> DataFrame:
    """Count each station's days above the daily PM2.5 limit and find its longest streak of such days.

    The daily value is the mean of the hourly means, so that more frequent readings during a plume do not inflate it.
    Days with fewer than ``min_hours`` hours of data are excluded and break a streak.
    """
    daily_df = (
        hourly_means(readings)
        .groupBy("station_id", F.expr("floor(hour_no / 24) AS day_no"))
        .agg(F.count("*").alias("hours"), F.avg("pm25").alias("mean"))
        .filter(f"hours >= {min_hours}")
        .withColumn("exceeds", round_for_ranking("mean") > limit)
    )
    streak_window = Window.partitionBy("station_id", "exceeds").orderBy("day_no")
    return (
        daily_df.withColumn(
            "streak", F.col("day_no") - F.row_number().over(streak_window)
        )
        .groupBy("station_id", "exceeds", "streak")
        .agg(F.count("*").alias("days"), F.max("mean").alias("worst"))
        .groupBy("station_id")
        .agg(
            F.expr("sum(days) AS judged_days"),
            F.expr("sum(if(exceeds, days, 0)) AS days_over_limit"),
            F.expr("max(if(exceeds, days, 0)) AS longest_streak"),
            F.expr("max(worst) AS worst_daily_mean"),
        )
    )
