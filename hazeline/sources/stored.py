"""Atomic Parquet writes: readers never see partial output, even if a job is interrupted.

New data is written to a hidden staging directory and then renamed into place. Like Spark's own streaming
checkpoints, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.session import create_small_dataframe
from hazeline.sources import folders


def write_parquet(
    frame: DataFrame, path: str, partition_by: Collection[str] = ()
) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads from it."""
    frame.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def publish(
    frame: DataFrame, parent: str, name: str, partition_by: Collection[str] = ()
) -> None:
    """Atomically write ``frame`` to the new directory ``parent/name``."""
    spark = frame.sparkSession
    with folders.staging(spark, parent) as staging_dir:
        frame.write.partitionBy(*partition_by).parquet(staging_dir)
        folders.move(spark, staging_dir, f"{parent}/{name}")


class DailyTable:
    """A single-writer, date-partitioned table that is updated by overwriting whole partitions.

    Each update adds a numbered directory containing the partitions it overwrites, and each date is read from the
    latest update that contains it. Other partitions are untouched, and an interrupted update has no effect. Superseded
    partitions are retained for one more update so in-flight reads can finish, then archived under ``_superseded``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the latest version of every partition, or only of the given ISO dates."""
        latest_paths = {
            name.removeprefix("date="): f"{self._path}/{update}/{name}"
            for update, name in self._stored()
        }
        paths = [
            path
            for date, path in latest_paths.items()
            if dates is None or date in dates
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace_dates(self, rows: DataFrame, laid_out: bool = False) -> None:
        """Overwrite the partition of every ``reading_date`` present in ``rows``.

        Set ``laid_out`` to skip the shuffle when the rows are already partitioned by date.
        """
        updates = folders.names(self._spark, self._path)
        next_version = int(updates[-1].removeprefix("update-")) + 1 if updates else 0
        self._retire(updates[:-1])
        output_df = rows.withColumn("date", F.col("reading_date"))
        if not laid_out:
            # Rebalancing avoids many small files per date, while still splitting dates too large for one task.
            output_df = output_df.hint("rebalance", "date")
        publish(output_df, self._path, f"update-{next_version:09d}", ["date"])

    def _stored(self) -> list[tuple[str, str]]:
        """List all (update, partition) directory names, oldest first."""
        updates = folders.names(self._spark, self._path)
        return [
            (update, name)
            for update in updates
            for name in folders.names(self._spark, f"{self._path}/{update}")
        ]

    def _retire(self, updates: Collection[str]) -> None:
        """Archive the superseded partitions in ``updates`` so that reads no longer have to list them."""
        latest_updates = {name: update for update, name in self._stored()}
        for update in updates:
            partitions = folders.names(self._spark, f"{self._path}/{update}")
            superseded = [
                f"{update}/{name}"
                for name in partitions
                if latest_updates[name] != update
            ]
            for subdir in (
                [update] if len(superseded) == len(partitions) else superseded
            ):
                archive_path = f"{self._path}/_superseded/{subdir.replace('/', '-')}"
                folders.move(self._spark, f"{self._path}/{subdir}", archive_path)


def distinct_dates(rows: DataFrame, date_col: str = "reading_date") -> list[str]:
    """Collect a column's distinct ISO dates in ascending order. The result scales with days, not row count."""
    return sorted(
        row[0]
        for row in rows.select(date_col)
        .distinct()
        .selectExpr(f"string({date_col})")
        .collect()
    )
