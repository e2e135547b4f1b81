"""Hourly wind conditions per station, and PM2.5 by wind direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.timestamps import HOUR, from_utc_wall_clock, period_number
from hazeline.operators.hourly import hourly_means
from hazeline.operators.joins import lookup
from hazeline.operators.lanes import (
    repartition_by_keys,
    bucket_by_station,
    get_partition_count,
)
from hazeline.scratch import materialize

_CELLS_PER_DEGREE = 16
_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def positions(stations: DataFrame) -> DataFrame:
    """Return the ``lat`` and ``lon`` of each station with valid coordinates."""
    return stations.filter("abs(lat) <= 90 AND abs(lon) <= 180").select(
        "station_id", "lat", "lon"
    )


def station_wind(stations: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``speed_ms`` and ``from_deg`` per station and ``hour_no``, from its grid cell's latest valid report."""
    cell_keys = ["grid_lat", "grid_lon"]
    latest_reports = (
        reports.filter(
            "speed_ms >= 0 AND speed_ms < double('Infinity') AND from_deg BETWEEN 0 AND 360"
        )
        .dropna(subset=[*cell_keys, "observed_at"])
        .withColumn("observed", from_utc_wall_clock("observed_at"))
        .groupBy(*cell_keys, period_number("observed", HOUR).alias("hour_no"))
        .agg(F.max_by(F.struct("speed_ms", "from_deg"), "wind_id").alias("wind"))
    )
    station_cells = positions(stations).selectExpr(
        "station_id",
        *(
            f"int(floor({axis} * {_CELLS_PER_DEGREE})) AS grid_{axis}"
            for axis in ("lat", "lon")
        ),
    )
    return lookup(station_cells, materialize(latest_reports, "wind"), cell_keys).select(
        "station_id", "hour_no", "wind.*"
    )


def pm25_by_wind_direction(readings: DataFrame, wind: DataFrame) -> DataFrame:
    """Aggregate each station's hourly PM2.5 by the compass ``sector`` the wind blows from.

    ``wind`` is the output of :func:`station_wind`. Hours without wind data are excluded.
    """
    sector_sql = f"if(speed_ms = 0, 'calm', array{_SECTORS}[int(floor(from_deg / 22.5D) + 1) DIV 2 % 8]) AS sector"
    bucketed_df = bucket_by_station(readings)
    join_keys = ["station_id", "hour_no"]
    if num_partitions := get_partition_count(bucketed_df):
        hourly_pm25 = hourly_means(bucketed_df, place=join_keys)
        wind = repartition_by_keys(wind, num_partitions, join_keys)
    else:
        hourly_pm25 = hourly_means(bucketed_df)
    return (
        hourly_pm25.join(wind, join_keys)
        .groupBy("station_id", F.expr(sector_sql))
        .agg(
            F.count("*").alias("hours"),
            F.avg("pm25").alias("pm25_mean"),
            F.avg("speed_ms").alias("speed_mean"),
        )
        .withColumn(
            "hour_share", F.expr("hours / sum(hours) OVER (PARTITION BY station_id)")
        )
        .select(
            "station_id", "sector", "hours", "hour_share", "pm25_mean", "speed_mean"
        )
    )
