"""Configuration and lifecycle management for a job's streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeline.scratch import scratch_scope
from hazeline.session import session_settings
from hazeline.sizes import cluster_memory, estimate_size_bytes, task_count
from hazeline.sources import folders

_QUERY_SETTINGS = {
    # Finalize windows as soon as the watermark allows, without waiting for more input.
    "spark.sql.streaming.noDataMicroBatches.enabled": True,
    # Archive processed files synchronously so that cleanup never races with a directory listing.
    "spark.sql.streaming.fileSource.cleaner.numThreads": 0,
    # Merge session windows before the shuffle so that a hot station key shuffles only a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
}

# On a local file system, Hadoop already writes checksums, and the default rename spawns a process for every file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# The default state store keeps all state on the executor heap, so a large feed would run out of memory.
_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# Tracking the state row count costs RocksDB an extra key lookup on every write and delete.
_TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)

# A conservative estimate of the heap bytes used by state per byte of compressed input.
_STATE_PER_INPUT_BYTE = 60
_INPUT_BYTES_PER_PARTITION = (2**20, 16 * 2**20)


class StreamJob:
    """Manages streaming queries that share an output directory. Use as a context manager to stop them on exit.

    Each query checkpoints under ``out_dir/_progress``, so a job restarted with the same directory resumes where it
    stopped.

    Args:
        spark: The Spark session.
        out_dir: The directory for outputs and checkpoints.
        partitions: The number of state partitions. Defaults to the session's number of shuffle partitions.
            Spark fixes this on the first run.
        poll_every: The trigger interval. By default, the queries poll for new input without a pause.
        small_state: Use the faster on-heap state store instead of RocksDB. A state store provider configured on
            the session always takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        partitions: int | None = None,
        poll_every: timedelta = timedelta(0),
        small_state: bool = False,
    ) -> None:
        self.spark = spark
        self.out_dir = out_dir
        self.partitions = partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.queries: list[StreamingQuery] = []
        self._trigger = f"{poll_every // timedelta(milliseconds=1)} milliseconds"
        self._settings = _QUERY_SETTINGS | (
            _LOCAL_DISK_SETTINGS if folders.is_local(spark, out_dir) else {}
        )
        if partitions:
            self._settings["spark.sql.shuffle.partitions"] = partitions
        if (
            not small_state
            and spark.conf.get(_STATE_STORE_PROVIDER_SETTING, None) is None
        ):
            self._settings |= _ROCKSDB_SETTINGS

    @classmethod
    def sized_for(cls, df: DataFrame, out_dir: str) -> StreamJob:
        """Create a job sized to hold an entire stored table in state, using no more partitions than necessary."""
        spark = df.sparkSession
        size_bytes = estimate_size_bytes(df)
        required_partitions = max(
            2, task_count(spark, size_bytes, *_INPUT_BYTES_PER_PARTITION)
        )
        partitions = min(
            required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        job = cls(
            spark,
            out_dir,
            partitions,
            small_state=size_bytes * _STATE_PER_INPUT_BYTE < cluster_memory(spark),
        )
        if _STATE_STORE_PROVIDER_SETTING in job._settings:
            job._settings[_TRACK_STATE_ROWS_SETTING] = spark.conf.get(
                _TRACK_STATE_ROWS_SETTING, "false"
            )
        return job

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *_) -> None:
        for query in self.queries:
            query.stop()

    def progress_dir(self, name: str) -> str:
        """Return the checkpoint location for a step of the job."""
        return f"{self.out_dir}/_progress/{name}"

    def decide_once(self, name: str, predicate: Callable[[], bool]) -> bool:
        """Evaluate ``predicate`` once and persist it, as Spark cannot resume a query whose stateful operators changed."""
        flag_path = self.progress_dir(name)
        if not folders.exists(self.spark, flag_path):
            folders.write_text_line(self.spark, flag_path, str(predicate()))
        return folders.read_text_line(self.spark, flag_path) == "True"

    def append_parquet(self, name: str, stream: DataFrame) -> Callable[[], DataFrame]:
        """Append a stream to the directory ``name`` with exactly-once semantics. Return a function that reads it."""
        path = f"{self.out_dir}/{name}"
        self._start(name, stream.writeStream.format("parquet").option("path", path))
        return lambda: self.spark.read.schema(stream.schema.toDDL()).parquet(path)

    def for_each_batch(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        self._start(name, stream.writeStream.foreachBatch(process_with_cleanup))

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def run_until_failure(self) -> None:
        """Block until any query terminates, and raise its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self.queries):
            pass

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self.progress_dir(name)).trigger(
            processingTime=self._trigger
        )
        with session_settings(self.spark, self._settings):
            self.queries.append(writer.start())
