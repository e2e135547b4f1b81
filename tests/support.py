"""Helpers for building small test inputs and comparing Spark results with expected tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.sources import schemas
from hazeline.sources.tables import with_parsed_time

TABLE_SCHEMAS = {
    "measurements": schemas.MEASUREMENTS_SCHEMA,
    "stations": schemas.STATIONS_SCHEMA,
    "station_edges": schemas.EDGES_SCHEMA,
    "feed_lines": schemas.FEED_LINES_SCHEMA,
    "json_uploads": schemas.JSON_UPLOADS_SCHEMA,
    "wind_grid": schemas.WIND_GRID_SCHEMA,
}

BASE_TIME = datetime(2024, 3, 4)
CSV_HEADER = ",".join(schemas.READING_SCHEMA.names)


def require_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_timestamp(hours: float = 0, minutes: float = 0) -> datetime:
    """Return a naive UTC timestamp offset from ``BASE_TIME`` (midnight on a Monday)."""
    return BASE_TIME + timedelta(hours=hours, minutes=minutes)


def make_reading(
    station_id: str | None,
    timestamp: datetime | str | None,
    pm25: float | None,
    **fields,
) -> dict:
    """Build a raw station reading. Omitted fields are treated as null."""
    return {
        "station_id": station_id,
        "timestamp": None if timestamp is None else str(timestamp),
        "pm25": pm25,
        **fields,
    }


def make_hourly_readings(station_id: str, pm25_values: Iterable[float]) -> list[dict]:
    """Build one reading per PM2.5 value, at hourly intervals from ``BASE_TIME``."""
    return [
        make_reading(station_id, make_timestamp(hour), value)
        for hour, value in enumerate(pm25_values)
    ]


def csv_line(row: Mapping) -> str:
    """Serialize a reading as a CSV feed line."""
    return ",".join(
        "" if row.get(name) is None else str(row[name])
        for name in schemas.READING_SCHEMA.names
    )


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dictionaries. Missing keys become nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_measurements_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a raw measurements DataFrame with parsed timestamps. ``reading_id`` defaults to the row index."""
    indexed_rows = [
        {"reading_id": index, "received_at": BASE_TIME, **row}
        for index, row in enumerate(rows)
    ]
    return with_parsed_time(create_df(spark, indexed_rows, schemas.MEASUREMENTS_SCHEMA))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as two Parquet files under ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            part_table = pa.Table.from_pylist(
                tables.get(name, [])[part::2], to_arrow_schema(schema)
            )
            pq.write_table(
                part_table, folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_arrow_table(result: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table, casting timestamps to naive UTC to match DuckDB."""
    table = result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(list(zip(table.column_names, types))))


def to_pandas(result: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via :func:`to_arrow_table`."""
    return to_arrow_table(result).to_pandas()


def collect_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = to_arrow_table(result.select(*columns or result.columns)).to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_by_station(result: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by station ID. Expects one row per station."""
    return dict(collect_sorted_tuples(result, "station_id", column))


def collect_time_series(result: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by station and timestamp."""
    return [
        row[-1] for row in collect_sorted_tuples(result, "station_id", "ts", column)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    left, right = (
        to_arrow_table(table) if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"
    exact_columns = [
        field.name for field in left.schema if not _needs_tolerance(field.type)
    ]
    left, right = (
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in (left, right)
    )
    for name in left.column_names:
        actual_col, expected_col = left[name], right[name]
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"{name} has other nulls"
        if name in exact_columns:
            assert actual_col.equals(expected_col), f"{name} differs"
        else:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )


def _needs_tolerance(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype) or pa.types.is_list(dtype)
