"""Sinks for micro-batch handlers.

Each micro-batch is committed atomically to its own subdirectory, so writes are idempotent when a batch is replayed
after a restart.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hazeline.session import create_small_dataframe
from hazeline.sources import folders
from hazeline.sources.stored import publish
from hazeline.sources.tables import file_stream_reader

# A replayed batch needs the previous version; one extra version gives active readers time to finish.
_RETAINED_VERSIONS = 3


class _BaseBatchSink:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folders.make_dirs(spark, path)

    def _has(self, batch_id: int) -> bool:
        return folders.exists(self._spark, f"{self._path}/{_batch_dir_name(batch_id)}")

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self._spark, [], self.schema)
        return (
            self._spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class AppendSink(_BaseBatchSink):
    """An append-only Parquet sink for micro-batches."""

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, skipping it if it is already committed."""
        if not self._has(batch_id):
            publish(
                df.select(*self.schema.names), self._path, _batch_dir_name(batch_id)
            )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all batches, or only ``batch_ids`` without listing the other batch directories."""
        paths = (
            [self._path]
            if batch_ids is None
            else [
                f"{self._path}/{_batch_dir_name(n)}" for n in batch_ids if self._has(n)
            ]
        )
        return self._read(paths)


class BatchQueue(_BaseBatchSink):
    """A Parquet-backed queue that passes batches from one streaming query to another.

    Files that the consumer has processed are moved to ``<path>_archive``, so its file listing at each trigger does
    not grow over time. Without a consumer, all files stay in the queue directory.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._archive = f"{path}_archive"
        self._handed_over: deque[folders.ManagedFolder] = deque()

    def adopt(self, batch_id: int, staging_dir: str) -> None:
        """Move a batch's staged files into the queue, unless already committed. A missing directory means no rows."""
        while self._handed_over and self._handed_over[0].is_empty():
            self._handed_over.popleft().remove()
        if not self._has(batch_id) and folders.exists(self._spark, staging_dir):
            batch_dir = folders.ManagedFolder(self._spark, self._path, "_staging")
            for name in folders.names(self._spark, staging_dir):
                folders.move(
                    self._spark, f"{staging_dir}/{name}", f"{batch_dir.path}/{name}"
                )
            batch_dir.move_to(f"{self._path}/{_batch_dir_name(batch_id)}")
            self._handed_over.append(batch_dir)

    def read(self) -> DataFrame:
        """Read all batches, including archived ones."""
        return self._read(
            [
                path
                for path in (self._path, self._archive)
                if folders.exists(self._spark, path)
            ]
        )

    def read_stream(self) -> DataFrame:
        """Stream all batches as they are written. Supports a single consumer query."""
        reader = (
            _archiving_stream_reader(self._spark, self._archive)
            .schema(self.schema)
            .option("recursiveFileLookup", True)
        )
        # Spark only tolerates a directory being deleted during listing if it was matched by a glob.
        return reader.parquet(f"{self._path}/batch=*")


class BatchNotifier:
    """Notifies another query of completed batch IDs, so it does not have to poll an ever-growing output directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        folders.make_dirs(spark, f"{path}/new")

    def post(self, batch_id: int) -> None:
        """Publish a batch notification. The stream emits it once, even if it is posted repeatedly."""
        notification_path = f"{self._path}/new/{batch_id}"
        if not folders.exists(self._spark, notification_path):
            folders.write_text_line(self._spark, f"{self._path}/draft", str(batch_id))
            folders.move(self._spark, f"{self._path}/draft", notification_path)

    def read_stream(self) -> DataFrame:
        """Stream the ``batch_id`` of each notification. Supports a single consumer query."""
        notifications = _archiving_stream_reader(
            self._spark, f"{self._path}/archive"
        ).text(f"{self._path}/new")
        return notifications.selectExpr("bigint(value) AS batch_id")


def _archiving_stream_reader(spark: SparkSession, archive_dir: str) -> DataStreamReader:
    return file_stream_reader(spark).options(
        cleanSource="archive", sourceArchiveDir=archive_dir
    )


class VersionedTable(_BaseBatchSink):
    """A Parquet table with a new version per micro-batch. Each run deletes the old versions that it wrote."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._written: deque[folders.ManagedFolder] = deque()

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the table version for ``batch_id``, unless that version already exists."""
        if self._has(batch_id):
            return
        version_dir = folders.ManagedFolder(self._spark, self._path, "_staging")
        df.select(*self.schema.names).write.mode("append").parquet(version_dir.path)
        version_dir.move_to(f"{self._path}/{_batch_dir_name(batch_id)}")
        self._written.append(version_dir)
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.popleft().remove()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one with a batch ID less than ``before``."""
        versions = [
            name
            for name in folders.names(self._spark, self._path)
            if before is None or name < _batch_dir_name(before)
        ]
        return self._read([f"{self._path}/{name}" for name in versions[-1:]])


def _batch_dir_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"
