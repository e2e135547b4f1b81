"""Input loaders and helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.forecast.examples import prepare_forecast_readings
from hazeline.graph.network import Network
from hazeline.jobs import batch
from hazeline.operators.cleaning import DEFAULTS, clean_readings
from hazeline.operators.lanes import should_bucket_for_aggregation, sorted_once
from hazeline.operators.scoring import with_anomaly_scores, with_pollution_index
from hazeline.operators.wind import station_wind
from hazeline.scratch import scratch_folder
from hazeline.session import run_in_parallel
from hazeline.sources import tables
from hazeline.sources.csv_files import write_csv
from hazeline.sources.schemas import MEASURED_COLUMNS


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch directory."""
    return out_dir or scratch_folder(spark, "output").path


def load_clean_readings(
    spark: SparkSession, data_dir: str, by_date: bool = False
) -> DataFrame:
    """Load clean readings, partitioned by date if ``by_date`` is set and with no guaranteed partitioning otherwise."""
    return clean_readings(
        tables.read_measurements(spark, data_dir), in_lanes=False, by_date=by_date
    )


def load_for_station_aggregation(
    spark: SparkSession, data_dir: str, filled: bool = True
) -> DataFrame:
    """Load clean readings for per-station aggregation, choosing the partitioning based on table size."""
    raw = tables.read_measurements(spark, data_dir)
    return clean_readings(
        raw, DEFAULTS if filled else {}, in_lanes=should_bucket_for_aggregation(raw)
    )


def load_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean readings bucketed by station."""
    return clean_readings(tables.read_measurements(spark, data_dir))


def materialized_station_series(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MEASURED_COLUMNS
) -> AbstractContextManager[DataFrame]:
    """Materialize ``columns`` of :func:`load_station_series` so that cleaning runs only once per ``with`` block."""
    return sorted_once(load_station_series(spark, data_dir), columns)


def load_indexed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean readings with their pollution index."""
    return with_pollution_index(load_station_series(spark, data_dir))


def load_forecast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings with their pollution index, prepared for building forecasting examples."""
    return prepare_forecast_readings(load_station_series(spark, data_dir))


def load_scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean readings with their pollution index, z-scores and anomaly flag."""
    return with_anomaly_scores(load_station_series(spark, data_dir))


def load_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the graph of registered stations and valid edges."""
    return Network(
        tables.stations(spark, data_dir), tables.station_edges(spark, data_dir)
    )


def load_station_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly wind observations for each station."""
    return station_wind(
        tables.stations(spark, data_dir), tables.wind_grid(spark, data_dir)
    )


def export_csv_inputs(spark: SparkSession, data_dir: str) -> str:
    """Export the batch job's three input tables as CSV to a scratch directory and return its path."""
    csv_dir = scratch_folder(spark, "csv").path
    exports = {
        batch.MEASUREMENTS_CSV: tables.read_raw_measurements(spark, data_dir),
        batch.STATIONS_CSV: tables.stations(spark, data_dir),
        batch.EDGES_CSV: tables.station_edges(spark, data_dir),
    }
    run_in_parallel(
        spark,
        [
            partial(write_csv, table, f"{csv_dir}/{name}")
            for name, table in exports.items()
        ],
    )
    return csv_dir
