"""Aggregations of cleaned readings by station, line, zone, hour and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.labels import normalize_label
from hazeline.functions.numbers import round_for_ranking, correlation, stable_mean
from hazeline.functions.timestamps import hour_of_day, utc_date
from hazeline.operators.cleaning import with_calendar_features
from hazeline.operators.joins import lookup
from hazeline.operators.register import has_valid_coordinates
from hazeline.scratch import materialize

# An approximate percentile of n values has a rank error of at most n / accuracy.
PERCENTILE_ACCURACY = 20_000


def station_statistics(readings: DataFrame) -> DataFrame:
    """Compute each station's mean, min, max and approximate 95th percentile of PM2.5, and its mean CO2 and noise."""
    return readings.groupBy("station_id").agg(
        F.avg("pm25").alias("pm25_mean"),
        F.min("pm25").alias("pm25_min"),
        F.max("pm25").alias("pm25_max"),
        F.percentile_approx("pm25", 0.95, PERCENTILE_ACCURACY).alias("pm25_p95"),
        F.avg("co2").alias("co2_mean"),
        F.avg("noise_db").alias("noise_mean"),
    )


def line_statistics(readings: DataFrame) -> DataFrame:
    """Compute each line's mean and max PM2.5 and mean traffic. Readings with a null line form their own group."""
    return readings.groupBy("line_id").agg(
        F.avg("pm25").alias("pm25_mean"),
        F.max("pm25").alias("pm25_max"),
        F.avg("passenger_traffic").alias("traffic_mean"),
    )


def line_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 of PM2.5 per line and for the whole network, using mergeable sketches."""
    quantiles = readings.rollup("line_id").agg(
        F.expr("if(grouping(line_id) = 0, 'line', 'network') AS scope"),
        F.count("*").alias("readings"),
        F.percentile_approx("pm25", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("at"),
    )
    return quantiles.selectExpr(
        "scope",
        "line_id",
        "readings",
        "at[0] AS pm25_p50",
        "at[1] AS pm25_p95",
        "at[2] AS pm25_p99",
    )


def hourly_peaks(readings: DataFrame, top: int | None = 200) -> DataFrame:
    """Return mean PM2.5 by station and hour of day, highest first, limited to ``top`` rows unless it is ``None``."""
    means = readings.groupBy("station_id", hour_of_day("ts").alias("hour")).agg(
        F.avg("pm25").alias("pm25_mean_hour")
    )
    ranked_df = means.orderBy(
        round_for_ranking("pm25_mean_hour").desc(), "station_id", "hour"
    )
    return ranked_df if top is None else ranked_df.limit(top)


def peak_profiles(readings: DataFrame) -> DataFrame:
    """Find each station's hour of day with the highest mean PM2.5, and its peak and off-peak means."""
    hourly_stats = (
        with_calendar_features(readings)
        .groupBy("station_id", "hour", "is_peak_hour")
        .agg(F.sum("pm25").alias("dust"), F.count("*").alias("readings"))
        .withColumn("mean", F.expr("dust / readings"))
    )
    ranking_key = F.struct(round_for_ranking("mean"), F.negative("hour"))

    def mean_where(condition: str) -> Column:
        return F.expr(
            f"sum(dust) FILTER (WHERE {condition}) / sum(readings) FILTER (WHERE {condition})"
        )

    return hourly_stats.groupBy("station_id").agg(
        F.max_by("hour", ranking_key).alias("worst_hour"),
        F.max_by("mean", ranking_key).alias("worst_hour_mean"),
        mean_where("is_peak_hour = 1").alias("peak_mean"),
        mean_where("is_peak_hour = 0").alias("off_peak_mean"),
    )


def weekly_profiles(readings: DataFrame) -> DataFrame:
    """Compute each line's mean PM2.5, CO2 and traffic by day of week and hour, weighting stations equally."""
    group_keys = ["line_id", "day_of_week", "hour"]
    mean_cols = {
        "pm25_mean": "pm25",
        "co2_mean": "co2",
        "traffic_mean": "passenger_traffic",
    }
    return (
        with_calendar_features(readings)
        .groupBy(*group_keys, "station_id")
        .agg(*(F.avg(measure).alias(name) for name, measure in mean_cols.items()))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("station_count"),
            *(F.avg(name).alias(name) for name in mean_cols),
        )
    )


def zone_statistics(scored_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean PM2.5, mean pollution index and anomaly rate by zone and transport type.

    Readings are pre-aggregated, so the station registry is joined to only one row per station.
    """
    station_totals = scored_df.groupBy("station_id").agg(
        F.count("*").alias("count"),
        *(
            F.sum(name).alias(name)
            for name in ("pm25", "pollution_index", "is_anomaly")
        ),
    )
    return (
        station_totals.join(stations, "station_id", "left")
        .groupBy(
            *(
                normalize_label(label).alias(label)
                for label in ("zone", "transport_type")
            )
        )
        .agg(
            F.count("*").alias("station_count"),
            F.sum("count").alias("readings"),
            F.expr("sum(pm25) / sum(count) AS pm25_mean"),
            F.expr("sum(pollution_index) / sum(count) AS index_mean"),
            F.expr("sum(is_anomaly) / sum(count) AS anomaly_rate"),
        )
    )


def holiday_event_effects(readings: DataFrame) -> DataFrame:
    """Compare PM2.5 and traffic during holidays and events with the same station and hour on ordinary days."""
    hourly_stats = readings.groupBy(
        "station_id", hour_of_day("ts").alias("hour"), "is_holiday", "event_level"
    ).agg(
        F.count("*").alias("count"),
        F.avg("pm25").alias("pm25"),
        F.avg("passenger_traffic").alias("traffic"),
    )
    is_baseline = F.expr("is_holiday = 0 AND event_level = 0")
    hour_window = Window.partitionBy("station_id", "hour")
    baseline_cols = {
        f"usual_{name}": F.max(F.when(is_baseline, F.col(name))).over(hour_window)
        for name in ("pm25", "traffic")
    }
    return (
        hourly_stats.withColumns(baseline_cols)
        .filter(~is_baseline & F.col("usual_pm25").isNotNull())
        .groupBy("is_holiday", "event_level")
        .agg(
            F.sum("count").alias("readings"),
            F.expr("sum(count * pm25) / sum(count) AS pm25_mean"),
            F.expr("sum(count * (pm25 - usual_pm25)) / sum(count) AS pm25_excess"),
            F.expr(
                "sum(count * (traffic - usual_traffic)) / sum(count) AS traffic_excess"
            ),
        )
    )


def fit_traffic_regressions(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of PM2.5 on passenger traffic per station, excluding rows with null traffic."""
    slope_sql = """
        CASE WHEN min(passenger_traffic) = max(passenger_traffic) THEN NULL
             WHEN min(pm25) = max(pm25) THEN 0D
             ELSE regr_slope(pm25, passenger_traffic) END
    """
    return (
        readings.filter("passenger_traffic IS NOT NULL")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("readings"),
            F.expr(slope_sql).alias("slope"),
            (
                stable_mean("pm25") - F.expr(slope_sql) * F.avg("passenger_traffic")
            ).alias("intercept"),
            correlation("passenger_traffic", "pm25").alias("correlation"),
        )
    )


def daily_station_statistics(readings: DataFrame) -> DataFrame:
    """Compute mean and max PM2.5 per station and date."""
    return readings.groupBy(utc_date("ts").alias("reading_date"), "station_id").agg(
        F.avg("pm25").alias("pm25_mean"), F.max("pm25").alias("pm25_max")
    )


def top_stations_per_day(readings: DataFrame, top: int = 10) -> DataFrame:
    """Return each date's ``top`` stations by mean PM2.5, with their rank among all stations on the previous day.

    This avoids ranking any date in full. Spark applies the top-N limit before the shuffle, and the previous rank
    is one plus the number of stations that ranked higher that day.
    """
    daily_stats = materialize(
        daily_station_statistics(readings).withColumn(
            "level", round_for_ranking("pm25_mean")
        ),
        "station-days",
    )
    rank_window = Window.partitionBy("reading_date").orderBy(
        F.desc("level"), "station_id"
    )
    top_stations = materialize(
        daily_stats.withColumn("place", F.row_number().over(rank_window)).filter(
            f"place <= {top}"
        ),
        "leaders",
    )

    join_keys = ["reading_date", "station_id"]
    previous_day = daily_stats.selectExpr(
        "date_add(reading_date, 1) AS reading_date", "station_id", "level"
    )
    previous_levels = previous_day.join(
        top_stations, join_keys, "left_semi"
    ).withColumnsRenamed({"station_id": "leader", "level": "mark"})
    previous_ranks = (
        lookup(previous_day, materialize(previous_levels, "marks"), ["reading_date"])
        .groupBy("reading_date", "leader")
        .agg(
            F.expr(
                "int(count_if(level > mark OR (level = mark AND station_id <= leader))) AS previous_place"
            )
        )
        .withColumnRenamed("leader", "station_id")
    )
    return top_stations.join(previous_ranks, join_keys, "left").select(
        *join_keys, "place", "pm25_mean", "previous_place"
    )


def map_grid(
    readings: DataFrame, stations: DataFrame, cells_per_degree: int = 64
) -> DataFrame:
    """Aggregate daily PM2.5 per grid cell, weighting all stations with valid coordinates equally."""
    station_cells = stations.filter(has_valid_coordinates()).selectExpr(
        "station_id",
        *(
            f"int(floor({axis} * {cells_per_degree})) AS cell_{axis}"
            for axis in ("lat", "lon")
        ),
    )
    return (
        daily_station_statistics(readings)
        .join(station_cells, "station_id")
        .groupBy("reading_date", "cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("station_count"),
            F.avg("pm25_mean").alias("pm25_mean"),
            F.max("pm25_max").alias("pm25_max"),
        )
    )
