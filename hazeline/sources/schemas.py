"""Explicit schemas. No reader in the library uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The fields of a reading other than the timestamp and station ID, in file order.
_VALUE_FIELDS = _fields(
    line_id=StringType(),
    co2=DoubleType(),
    pm25=DoubleType(),
    noise_db=DoubleType(),
    humidity=DoubleType(),
    temp_c=DoubleType(),
    passenger_traffic=IntegerType(),
    is_holiday=IntegerType(),
    event_level=IntegerType(),
)

# A raw reading as sent by a station: one CSV line or JSON object.
READING_SCHEMA = StructType(
    _fields(timestamp=StringType(), station_id=StringType()) + _VALUE_FIELDS
)

# Historical readings, each with its ingestion ID and ingestion time.
MEASUREMENTS_SCHEMA = StructType(
    _fields(reading_id=LongType())
    + READING_SCHEMA.fields
    + _fields(received_at=TimestampNTZType())
)

# A reading after timestamp parsing.
CLEAN_READING_SCHEMA = StructType(
    _fields(station_id=StringType(), ts=TimestampType()) + _VALUE_FIELDS
)

STATIONS_SCHEMA = StructType(
    _fields(
        station_id=StringType(),
        name=StringType(),
        lat=DoubleType(),
        lon=DoubleType(),
        zone=StringType(),
        transport_type=StringType(),
    )
)

EDGES_SCHEMA = StructType(
    _fields(
        src_station_id=StringType(),
        dst_station_id=StringType(),
        distance_m=DoubleType(),
        line_id=StringType(),
    )
)

# The archived live feed: one row per text line, with the delivery (``drop_no``) that it arrived in.
FEED_LINES_SCHEMA = StructType(
    _fields(
        line_seq=LongType(),
        drop_no=IntegerType(),
        file_name=StringType(),
        raw_line=StringType(),
    )
)

JSON_UPLOADS_SCHEMA = StructType(_fields(upload_id=LongType(), payload=StringType()))

# Hourly wind observations on a 1/16-degree grid. ``from_deg`` is measured clockwise from north.
WIND_GRID_SCHEMA = StructType(
    _fields(
        wind_id=LongType(),
        grid_lat=IntegerType(),
        grid_lon=IntegerType(),
        observed_at=TimestampNTZType(),
        speed_ms=DoubleType(),
        from_deg=DoubleType(),
    )
)

READING_KEY = ("station_id", "ts")
VALUE_COLUMNS = tuple(field.name for field in _VALUE_FIELDS)
CLEAN_COLUMNS = (*READING_KEY, *VALUE_COLUMNS)
MEASURED_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name != "line_id")
CALENDAR_COLUMNS = ("hour", "day_of_week", "month", "is_peak_hour")
