"""Station registry validation. File readers do not enforce non-null columns, so these checks run after reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("name", "lat", "lon", "zone", "transport_type")


def has_valid_coordinates() -> Column:
    """Return a predicate that is true when a station's latitude and longitude are in range."""
    return F.expr("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")


def with_validation_errors(stations: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the first failed check (``missing_value``, then ``bad_position``), or null."""
    is_missing = " OR ".join(
        [*(f"{name} IS NULL" for name in REQUIRED_COLUMNS), "isnan(lat)", "isnan(lon)"]
    )
    error_code = F.when(F.expr(is_missing), "missing_value").when(
        ~has_valid_coordinates(), "bad_position"
    )
    return stations.withColumn("problem", error_code)
