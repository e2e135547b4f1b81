"""Build forecasting examples and split them into training and test sets."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.timestamps import to_micros, micros_between
from hazeline.operators.cleaning import with_calendar_features
from hazeline.operators.lanes import bucket_by_station, select_for_shuffle_reuse
from hazeline.operators.order_stats import quantile
from hazeline.operators.scoring import with_pollution_index
from hazeline.operators.sequences import with_adjacent_readings
from hazeline.scratch import materialize
from hazeline.sources.schemas import CALENDAR_COLUMNS, MEASURED_COLUMNS, READING_KEY

# Numeric features of the forecast models, in vector order. The station encoding is appended after them.
FEATURES = (
    "hour",
    "day_of_week",
    "month",
    "passenger_traffic",
    "temp_c",
    "humidity",
    "is_peak_hour",
    "event_level",
    "is_holiday",
    "pm25_lag1",
    "pi_lag1",
)

SEED = 42
TEST_FRACTION = Fraction(1, 5)

# Maps each source column to the prefix of its lag and lead columns.
_LAG_PREFIXES = {"pm25": "pm25", "pollution_index": "pi"}

# Model inputs are always read in full, so statistics and dictionary encoding of numeric columns only slow down writes.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#station_id": "true",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def prepare_forecast_readings(
    readings: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Select the columns needed to build examples from cleaned readings and add the pollution index.

    For ``profiles``, see :func:`with_pollution_index`.
    """
    return with_pollution_index(
        select_for_shuffle_reuse(bucket_by_station(readings), MEASURED_COLUMNS),
        profiles=profiles,
    )


def with_lags(
    readings: DataFrame, prefixes: Mapping[str, str] = _LAG_PREFIXES
) -> DataFrame:
    """Add ``<prefix>_lag1``, ``<prefix>_next`` and ``next_ts`` from the station's adjacent readings."""
    new_columns = {"next_ts": F.expr("next.ts")}
    for column, prefix in prefixes.items():
        new_columns |= {
            f"{prefix}_lag1": F.expr(f"previous.{column}"),
            f"{prefix}_next": F.expr(f"next.{column}"),
        }
    return (
        with_adjacent_readings(readings, ["ts", *prefixes])
        .withColumns(new_columns)
        .drop("previous", "next")
    )


def is_valid_example(max_gap: timedelta | None = None) -> Column:
    """Return a predicate for rows with a previous and a next reading, the latter within ``max_gap`` if given."""
    has_adjacent = F.expr("pm25_lag1 IS NOT NULL AND next_ts IS NOT NULL")
    return (
        has_adjacent
        if max_gap is None
        else has_adjacent & (micros_between("ts", "next_ts") <= to_micros(max_gap))
    )


def build_supervised_examples(
    readings: DataFrame, max_gap: timedelta | None = None
) -> DataFrame:
    """Add calendar and lag features and keep the readings that satisfy :func:`is_valid_example`."""
    return with_calendar_features(with_lags(readings)).filter(is_valid_example(max_gap))


def build_model_inputs(readings: DataFrame) -> DataFrame:
    """Materialize features for every row with a previous reading. ``label`` is null if there is no next reading."""
    features_df = with_calendar_features(with_lags(readings)).filter(
        "pm25_lag1 IS NOT NULL"
    )
    inputs = features_df.selectExpr(
        *READING_KEY, "pm25", *FEATURES, "pm25_next AS label", "next_ts"
    )
    return materialize_inputs(inputs, "model-inputs")


def materialize_inputs(inputs: DataFrame, label: str) -> DataFrame:
    """:func:`materialize` model inputs, recomputing calendar features from ``ts`` as that is cheaper than storing them."""
    # Parquet reads and writes plain integers much faster than Spark's 12-byte (INT96) timestamps.
    timestamp_columns = ("ts", "next_ts")
    compact = inputs.drop(*CALENDAR_COLUMNS).withColumns(
        {name: F.unix_micros(name) for name in timestamp_columns}
    )
    materialized = materialize(compact, label, _FAST_PARQUET_OPTIONS)
    restored = materialized.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_columns}
    )
    return with_calendar_features(restored).select(*inputs.columns)


def build_labelled_examples(readings: DataFrame) -> DataFrame:
    """Return the labelled rows from :func:`build_model_inputs`."""
    return build_model_inputs(readings).filter(is_valid_example())


def in_random_test_set(fraction: Fraction = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return a test-set predicate that hashes station and time, so it is stable across row order, files and retries."""
    return F.expr(
        f"pmod(xxhash64({seed}L, station_id, ts), {fraction.denominator}) < {fraction.numerator}"
    )


def in_temporal_train_set(
    examples: DataFrame, fraction: Fraction = 1 - TEST_FRACTION
) -> Column:
    """Return a predicate for rows at or before the ``fraction`` quantile of ``ts`` in the materialized examples."""
    return F.unix_micros("ts") <= F.lit(
        quantile(examples, "unix_micros(ts)", fraction)
    ).cast("long")
