"""Readers for the Parquet tables in a data directory. Each ``<name>.parquet`` may be a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hazeline.functions.timestamps import parse_timestamp
from hazeline.sources import folders, schemas

# By default, the file source silently ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "3650000d"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes all files regardless of age."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def with_parsed_time(readings: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` string with a ``ts`` timestamp column, which is null where parsing fails."""
    return readings.withColumn("ts", parse_timestamp("timestamp")).drop("timestamp")


def read_raw_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw measurements, including duplicate and malformed rows."""
    return _read(spark, data_dir, "measurements", schemas.MEASUREMENTS_SCHEMA)


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw measurements and parse their timestamps into ``ts``."""
    return with_parsed_time(read_raw_measurements(spark, data_dir))


def read_measurements_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as :func:`read_measurements` as a streaming DataFrame."""
    # The file source only accepts a single file when its path is a glob pattern.
    pattern = f"{data_dir}/{{measurements}}.parquet"
    return with_parsed_time(
        file_stream_reader(spark).schema(schemas.MEASUREMENTS_SCHEMA).parquet(pattern)
    )


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station reference table."""
    return _read(spark, data_dir, "stations", schemas.STATIONS_SCHEMA)


def station_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directed edges between stations."""
    return _read(spark, data_dir, "station_edges", schemas.EDGES_SCHEMA)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw lines of the live feed."""
    return _read(spark, data_dir, "feed_lines", schemas.FEED_LINES_SCHEMA)


def read_all_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union :func:`feed_lines` with the subsequent deliveries in ``later_feed_lines``, if that table exists."""
    lines = feed_lines(spark, data_dir)
    if not folders.exists(spark, f"{data_dir}/later_feed_lines.parquet"):
        return lines
    return lines.union(
        _read(spark, data_dir, "later_feed_lines", schemas.FEED_LINES_SCHEMA)
    )


def json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON messages that stations send to correct or backfill readings."""
    return _read(spark, data_dir, "json_uploads", schemas.JSON_UPLOADS_SCHEMA)


def wind_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wind reports for each grid cell."""
    return _read(spark, data_dir, "wind_grid", schemas.WIND_GRID_SCHEMA)
