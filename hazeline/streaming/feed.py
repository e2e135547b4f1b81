"""Streaming sources for the live feed, whose raw lines arrive in an input directory as ordered deliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.sizes import task_count
from hazeline.sources import folders, schemas
from hazeline.sources.tables import file_stream_reader
from hazeline.streaming.running import StreamJob

_LINES_PER_FILE = (2500, 1_000_000)


@dataclass(frozen=True)
class Feed:
    """A stream of raw lines and the sort keys that define their arrival order.

    Attributes:
        lines: A streaming DataFrame with a ``raw_line`` column.
        delivery: The column that identifies and orders deliveries within a micro-batch.
        position: A SQL expression that orders the lines within a delivery.
    """

    lines: DataFrame
    delivery: str
    position: str


def watch_csv_files(spark: SparkSession, in_dir: str) -> Feed:
    """Stream CSV files of readings from a directory, with or without headers.

    Each top-level file, or subdirectory moved into place, is one delivery. A backlog is ordered as if it had arrived
    sequentially: top-level files by modification time, then subdirectories. Subdirectories, and files with the same
    modification time, are ordered by name length and then by name.
    """
    raw_df = (
        file_stream_reader(spark)
        .options(recursiveFileLookup=True, lineSep="\n")
        .text(in_dir)
    )
    path_parts = "split(_metadata.file_path, '/+')"
    depth = folders.depth(spark, in_dir)
    delivery_name = f"{path_parts}[{depth}]"
    modified_ms = "unix_millis(_metadata.file_modification_time)"
    sort_prefix = f"if(size({path_parts}) > {depth + 1}, 'subfolder', lpad({modified_ms}, 16, '0'))"
    lines = raw_df.selectExpr(
        f"{sort_prefix} || lpad(length({delivery_name}), 4, '0') || {delivery_name} AS delivery",
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS block_start",
        "trim(TRAILING chr(13) FROM value) AS raw_line",
    )
    # A task reads its block sequentially, so the IDs increase with the line number, even when the task is retried.
    return Feed(
        lines,
        "delivery",
        "struct(file_name, block_start, monotonically_increasing_id() AS line)",
    )


def watch_numbered_lines(spark: SparkSession, in_dir: str) -> Feed:
    """Stream Parquet files of lines with ``drop_no`` and ``line_seq`` columns from a directory."""
    lines = (
        file_stream_reader(spark)
        .schema(schemas.FEED_LINES_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(in_dir)
    )
    return Feed(lines, "drop_no", "line_seq")


class FeedReplay:
    """Replays an archived feed into an input directory to run the streaming jobs on historical data.

    Args:
        archive_df: The rows of the ``feed_lines`` table.
        work_dir: The parent of the input directory. Deliveries published there by an earlier replay are skipped.
        as_csv: Write raw text, as the gateways do, instead of Parquet files of numbered lines.

    Attributes:
        in_dir: The input directory to stream from.
        waiting: The (source, destination) paths of the pending deliveries, in order.
    """

    def __init__(
        self, archive_df: DataFrame, work_dir: str, as_csv: bool = False
    ) -> None:
        self._spark = archive_df.sparkSession
        self._as_csv = as_csv
        self.in_dir = f"{work_dir}/incoming"
        folders.make_dirs(self._spark, self.in_dir)
        queue_dir = self._write_queue(archive_df, work_dir)
        queued = sorted(
            folders.names(self._spark, queue_dir),
            key=lambda name: int(name.removeprefix("delivery=")),
        )
        moves = [
            (f"{queue_dir}/{name}", f"{self.in_dir}/drop-{index:06d}")
            for index, name in enumerate(queued)
        ]
        self.waiting = moves[len(folders.names(self._spark, self.in_dir)) :]

    def feed(self) -> Feed:
        """Return a feed that streams the replayed lines."""
        return (watch_csv_files if self._as_csv else watch_numbered_lines)(
            self._spark, self.in_dir
        )

    def land_next(self) -> None:
        """Atomically move the next delivery into the input directory."""
        folders.move(self._spark, *self.waiting.pop(0))

    def play(self, job: StreamJob, deliveries: int | None = None) -> None:
        """Replay the next ``deliveries`` (default: all remaining), waiting for the job's first query after each."""
        for _ in range(len(self.waiting) if deliveries is None else deliveries):
            self.land_next()
            job.queries[0].processAllAvailable()
        job.catch_up()

    def _write_queue(self, archive_df: DataFrame, work_dir: str) -> str:
        queue_dir = folders.ManagedFolder(self._spark, work_dir, "_queue")
        queue_dir.remove_at_exit()
        lines = _split_into_files(archive_df.withColumn("delivery", F.col("drop_no")))
        writer = (
            lines.select("delivery", "raw_line").write if self._as_csv else lines.write
        )
        writer.save(
            queue_dir.path,
            "text" if self._as_csv else "parquet",
            "append",
            partitionBy="delivery",
        )
        return queue_dir.path


def _split_into_files(lines: DataFrame) -> DataFrame:
    """Range-partition the deliveries into consecutive files so that each delivery can be parsed in parallel."""
    num_lines, num_deliveries = lines.agg(
        F.count("*"), F.approx_count_distinct("delivery")
    ).first()
    num_deliveries = max(num_deliveries, 1)
    num_files = num_deliveries * task_count(
        lines.sparkSession, num_lines / num_deliveries, *_LINES_PER_FILE
    )
    return lines.repartitionByRange(
        num_files, "delivery", "line_seq"
    ).sortWithinPartitions("delivery", "line_seq")
