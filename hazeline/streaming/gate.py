"""Streaming ingestion: parse raw lines, record their arrival order, and route late data to a separate output.

A watermark alone is not enough. It silently drops late rows, determines lateness by window rather than by each row's
event time, and lags by one micro-batch, so results would depend on how deliveries are batched. No late rows pass this
stage, so downstream watermarks only determine when a window is finalized.
"""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hazeline.functions.frames import alias_columns
from hazeline.functions.timestamps import HOUR, to_micros
from hazeline.session import create_small_dataframe
from hazeline.sources import folders
from hazeline.sources.csv_lines import parse_lines
from hazeline.streaming.feed import Feed
from hazeline.streaming.running import StreamJob
from hazeline.streaming.sinks import BatchQueue

# How long the streaming jobs wait for late-arriving readings.
ALLOWED_LATENESS = 2 * HOUR


class LateDataRouter:
    """Starts a query that routes each line of a feed to either the on-time or the late output.

    A line is late if its ``ts`` is more than ``allowance`` behind the maximum ``ts`` of all earlier deliveries.

    Attributes:
        on_time: The on-time lines, parsed into typed readings. The ``arrival`` column gives their arrival order.
        late: The late lines, with their raw text and ``behind_seconds``, the delay beyond the allowed lateness.
    """

    def __init__(
        self, job: StreamJob, feed: Feed, allowance: timedelta = ALLOWED_LATENESS
    ) -> None:
        self._job = job
        self._feed = feed
        self._allowance = allowance
        empty_df = create_small_dataframe(job.spark, [], feed.lines.schema)
        schema = self._judge(parse_lines(empty_df), 0, F.lit(1), F.lit(None)).schema
        self.on_time = BatchQueue(job.spark, f"{job.out_dir}/on_time", schema)
        self.late = BatchQueue(job.spark, f"{job.out_dir}/late", schema)
        job.for_each_batch("gate", feed.lines, self._route)

    def _route(self, lines: DataFrame, batch_id: int) -> None:
        """Route a batch in one write. Only multi-delivery batches are parsed twice, first for their event times."""
        spark = self._job.spark
        delivery_col = self._feed.delivery
        previous_max_ts = (
            json.loads(folders.read_text_line(spark, self._clock(batch_id - 1)))
            if batch_id
            else None
        )
        if lines.selectExpr(f"min({delivery_col}) < max({delivery_col})").first()[0]:
            lines = self._in_turn(lines, previous_max_ts)
            delivery_rank = F.col("turn")
            max_ts = F.col("clock")
        else:
            delivery_rank = F.lit(1)
            max_ts = F.lit(previous_max_ts)
        # Observing here keeps the batch ID and max event time out of the parser's generated code, so batches reuse it.
        observation = Observation()
        tagged_df = self._judge(
            parse_lines(lines).observe(observation, _max_event_time()),
            batch_id,
            delivery_rank,
            max_ts,
        )
        routed_df = tagged_df.select(
            *self.late.schema.names, F.isnotnull("behind_seconds").alias("is_late")
        )
        with folders.staging(spark, self._job.out_dir) as staging_dir:
            routed_df.write.partitionBy("is_late").parquet(staging_dir)
            self.late.adopt(batch_id, f"{staging_dir}/is_late=true")
            self.on_time.adopt(batch_id, f"{staging_dir}/is_late=false")
        folders.write_text_line(
            spark,
            self._clock(batch_id),
            json.dumps(_max_or_none(previous_max_ts, observation.get["peak"])),
        )

    def _in_turn(self, lines: DataFrame, previous_max_ts: int | None) -> DataFrame:
        """Add each line's delivery rank (``turn``) and the maximum ``ts`` of all earlier deliveries (``clock``).

        Collects and broadcasts one row per delivery. This is bounded by the batch's files, which Spark lists anyway.
        """
        delivery_col = self._feed.delivery
        max_ts_by_delivery = dict(
            sorted(
                parse_lines(lines)
                .groupBy(delivery_col)
                .agg(_max_event_time())
                .collect()
            )
        )
        rows = list(
            zip(
                max_ts_by_delivery,
                count(1),
                accumulate(
                    [previous_max_ts, *max_ts_by_delivery.values()], _max_or_none
                ),
            )
        )
        schema = f"{lines.select(delivery_col).schema.toDDL()}, turn int, clock bigint"
        return lines.join(
            F.broadcast(create_small_dataframe(lines.sparkSession, rows, schema)),
            delivery_col,
        )

    def _judge(
        self, parsed_df: DataFrame, batch_id: int, delivery_rank: Column, max_ts: Column
    ) -> DataFrame:
        lateness_micros = (
            max_ts.cast("long") - to_micros(self._allowance) - F.unix_micros("ts")
        )
        arrival = {
            "batch": F.lit(batch_id).cast("long"),
            "turn": delivery_rank,
            "position": F.expr(self._feed.position),
        }
        return parsed_df.withColumns(
            {
                "arrival": F.struct(*alias_columns(arrival)),
                "behind_seconds": F.when(lateness_micros > 0, lateness_micros / 1e6),
                "raw_line": F.when(
                    (lateness_micros > 0) | F.isnotnull("reason"), F.col("raw_line")
                ),
            }
        )

    def _clock(self, batch_id: int) -> str:
        """Return the path of the file that stores the maximum ``ts`` up to and including a batch."""
        return f"{self._job.progress_dir('clock')}/{batch_id}"


def _max_event_time() -> Column:
    return F.expr("max(unix_micros(ts)) AS peak")


def _max_or_none(*instants: int | None) -> int | None:
    return max((instant for instant in instants if instant is not None), default=None)
