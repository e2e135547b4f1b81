"""Tables that are updated incrementally with corrections and late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.timestamps import utc_date
from hazeline.operators.cleaning import (
    DEFAULTS,
    fill_defaults,
    deduplicate_readings,
    has_valid_pm25,
    has_key,
)
from hazeline.operators.lanes import plan_station_buckets
from hazeline.operators.sequences import DATE_PART, deduplicate_in_date_partitions
from hazeline.scratch import materialize, scratch_folder, scratch_scope
from hazeline.session import session_settings
from hazeline.sources import folders
from hazeline.sources.schemas import CLEAN_COLUMNS, CLEAN_READING_SCHEMA
from hazeline.sources.stored import DailyTable, distinct_dates


class CleanHistory:
    """A table of clean readings that supports upserts of uploaded corrections and missed readings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            StructType([*CLEAN_READING_SCHEMA.fields])
            .add("upload_id", "long")
            .add("reading_date", "date")
        )
        self._columns = schema.names
        self._table = DailyTable(spark, path, schema)

    def store(self, readings: DataFrame) -> None:
        """Write clean readings, overwriting the date partitions that they cover."""
        extra_columns = {
            "upload_id": F.lit(None).cast("long"),
            "reading_date": utc_date("ts"),
        }
        self._table.replace_dates(
            readings.select(*CLEAN_COLUMNS).withColumns(extra_columns),
            DATE_PART in readings.columns,
        )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert the latest valid upload of each reading.

        Only date partitions with uploads are rewritten. Each row stores its ``upload_id``, so replaying the same or
        older uploads changes nothing. A single shuffle both deduplicates the rows and partitions them for writing.
        """
        with scratch_scope():
            valid = fill_defaults(
                uploads.filter(has_key() & has_valid_pm25())
            ).withColumn("reading_date", utc_date("ts"))
            changes = materialize(valid.select(*self._columns), "uploads")
            candidates = self._table.read(distinct_dates(changes)).union(changes)
            latest = deduplicate_in_date_partitions(
                candidates,
                plan_station_buckets(candidates),
                [F.desc_nulls_last("upload_id")],
            )
            self._table.replace_dates(latest.select(*self._columns), laid_out=True)

    def read(self) -> DataFrame:
        """Return the current readings. ``upload_id`` is null for rows that did not come from an upload."""
        return self._table.read().drop("reading_date")


class DailySummary:
    """Incremental daily aggregates per station, equivalent to a full recompute over all loads so far.

    A later load can supersede an existing reading, which running totals could not retract. The deduplicated readings
    are therefore kept in a narrow ledger table, from which the dates affected by a load are recomputed.
    """

    _LEDGER = (
        "station_id string, ts timestamp, reading_id bigint, "
        "pm25 double, co2 double, noise_db double, reading_date date"
    )
    _SUMMARY = (
        "station_id string, reading_date date, readings bigint, "
        "pm25_mean double, pm25_min double, pm25_max double, co2_mean double, noise_mean double"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = DailyTable(spark, f"{path}/ledger", self._LEDGER)
        self._summary = DailyTable(spark, f"{path}/summary", self._SUMMARY)

    def apply(self, load: DataFrame) -> None:
        """Ingest a load of stored raw measurements. This is idempotent, even after a partial failure."""
        columns = StructType.fromDDL(self._LEDGER).names
        incoming = (
            load.filter(has_key())
            .withColumn("reading_date", utc_date("ts"))
            .select(*columns)
        )
        dates = distinct_dates(incoming)
        deduplicated = deduplicate_readings(
            self._ledger.read(dates).unionByName(incoming), by_date=True
        )
        self._ledger.replace_dates(deduplicated.select(*columns), laid_out=True)
        self._summary.replace_dates(_summarise_daily(self._ledger.read(dates)))

    def read(self) -> DataFrame:
        """Return one row per station and date with at least one clean reading."""
        return self._summary.read().filter("readings > 0")


def _summarise_daily(ledger: DataFrame) -> DataFrame:
    """Aggregate by station and date. Days with no valid readings keep a row, so stale results are overwritten."""
    filled = fill_defaults(
        ledger, {name: DEFAULTS[name] for name in ("co2", "noise_db")}
    )
    masked = filled.withColumns(
        {
            name: F.when(has_valid_pm25(), F.col(name))
            for name in ("pm25", "co2", "noise_db")
        }
    )
    return masked.groupBy("station_id", "reading_date").agg(
        F.count("pm25").alias("readings"),
        F.avg("pm25").alias("pm25_mean"),
        F.min("pm25").alias("pm25_min"),
        F.max("pm25").alias("pm25_max"),
        F.avg("co2").alias("co2_mean"),
        F.avg("noise_db").alias("noise_mean"),
    )


def split_weekly_loads(measurements: DataFrame) -> list[DataFrame]:
    """Write raw measurements partitioned by arrival week in one pass, and return one load per week, oldest first."""
    spark = measurements.sparkSession
    path = scratch_folder(spark, "loads").path
    by_week = measurements.withColumn(
        "monday", F.trunc(F.to_date("received_at"), "week")
    )
    # Concurrent writers let a task with few weeks keep a file open for each, instead of sorting its rows by week.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": 4}):
        by_week.write.mode("append").partitionBy("monday").parquet(path)
    return [
        spark.read.schema(measurements.schema).parquet(f"{path}/{week}")
        for week in folders.names(spark, path)
    ]
