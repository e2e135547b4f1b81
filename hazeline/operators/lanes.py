"""Mitigate data skew by splitting hot keys into range buckets, so that no task has to hold an entire series.

A single station can account for a third of all readings. A *bucket* (the ``lane`` column) is a contiguous range of
one key's rows in a given sort order. Most keys have one bucket. Hot keys are split into buckets of roughly equal
size, with split points taken from a small sample. Rows are shuffled once, by key and bucket, and window functions
then run within each bucket. Context from the rest of the series comes from one summary row per bucket (see
:mod:`hazeline.operators.sequences`).

Sampling affects only partitioning, never the results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.sizes import estimate_size_bytes

# Columns added by a layout: the row's zero-based bucket index and its key's bucket count.
BUCKET_COLUMN = "lane"
BUCKET_COUNT_COLUMN = "lanes"

# Session settings: minimum table size for hot-key detection, minimum size at which aggregations also benefit from
# bucketing, and minimum rows per bucket. Spark reads a table below the first threshold in a single task anyway.
MIN_TABLE_BYTES_SETTING = "spark.hazeline.lanes.minTableBytes"
MIN_AGGREGATED_BYTES_SETTING = "spark.hazeline.lanes.minAggregatedBytes"
MIN_BUCKET_ROWS_SETTING = "spark.hazeline.lanes.minRows"

# Session setting: target rows per task. Spark sizes tasks by compressed bytes, so narrow rows can exhaust memory.
TASK_ROWS_SETTING = "spark.hazeline.lanes.taskRows"

_DEFAULTS = {
    MIN_TABLE_BYTES_SETTING: 2 * 2**20,
    MIN_AGGREGATED_BYTES_SETTING: 2**30,
    MIN_BUCKET_ROWS_SETTING: 1000,
    TASK_ROWS_SETTING: 500_000,
}

# These cap the size of the sample, the split points and all per-bucket summaries, regardless of data volume.
_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 2**18
_SAMPLES_PER_BUCKET = 20

# Up to this many hot keys, a code-generated linear scan is faster than an interpreted binary search.
_SMALL_KEY_COUNT = 32


@dataclass(frozen=True)
class BucketLayout:
    """Split points that divide each hot key's series into buckets.

    Attributes:
        keys: Columns that identify a series.
        order: Column name or SQL expression that orders rows within a series.
        cuts: Split points by key hash, both in ascending order. Colliding keys share split points, which is harmless.
        cut_type: SQL type of ``order``.
        has_flood: Whether enough rows share the same key and ``order`` value to overflow a bucket.
        tasks: Number of shuffle partitions, or ``None`` if the data is small enough to let Spark choose.
    """

    keys: Sequence[str]
    order: str
    cuts: dict[int, list] = field(default_factory=dict)
    cut_type: str = "bigint"
    has_flood: bool = False
    tasks: int | None = None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket index using a binary search over its key's split points. Does not shuffle."""
        if not self.cuts:
            return df.withColumn(BUCKET_COLUMN, F.lit(0))
        splits_sql = _array_sql(
            list(chain.from_iterable(self.cuts.values())), self.cut_type
        )
        counts = [len(points) for points in self.cuts.values()]
        predicate = f"at + stride <= _cut_count AND get({splits_sql}, _first_cut + at + stride - 1) <= {self.order}"
        search_sql = _binary_search_sql(max(counts), predicate)
        temp_cols = {
            "_cut_count": self._by_key(counts),
            "_first_cut": self._by_key([0, *accumulate(counts)]),
        }
        return (
            df.withColumns(temp_cols)
            .withColumn(
                BUCKET_COLUMN,
                F.expr(f"if(_cut_count > 0, coalesce({search_sql}, 0), 0)"),
            )
            .drop(*temp_cols)
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add the bucket index and bucket count columns, and repartition by key and bucket."""
        # Without hot keys the bucket is a constant, which Spark drops from downstream join and grouping keys.
        partition_cols = [*self.keys, BUCKET_COLUMN] if self.cuts else self.keys
        return self.with_lane_count(
            repartition_by_keys(self.assign(df), self.tasks, partition_cols)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` for every bucket of its key, in preparation for a join on key and bucket."""
        return explode_to_buckets(self.with_lane_count(df))

    def with_lane_count(self, df: DataFrame) -> DataFrame:
        """Add or replace the column holding each key's bucket count."""
        bucket_counts = [len(points) + 1 for points in self.cuts.values()]
        result_df = df.withColumn(
            BUCKET_COUNT_COLUMN, self._by_key(bucket_counts, otherwise=1)
        )
        return (
            result_df.withMetadata(BUCKET_COUNT_COLUMN, {"tasks": self.tasks})
            if self.tasks
            else result_df
        )

    def _by_key(self, values: list[int], otherwise: int = 0) -> Column:
        """Map the n-th hot key to the n-th value, and all other keys to ``otherwise``."""
        if not self.cuts:
            return F.lit(otherwise)
        hot_keys = _array_sql(list(self.cuts), "bigint")
        key = _key_hash_sql(self.keys)
        if len(self.cuts) <= _SMALL_KEY_COUNT:
            index_sql = f"int(array_position({hot_keys}, {key}))"
        else:
            predicate = f"get({hot_keys}, at + stride - 1) <= {key}"
            result = f"if(get({hot_keys}, at - 1) = {key}, at, 0)"
            index_sql = _binary_search_sql(len(self.cuts), predicate, result)
        return F.expr(f"get({_array_sql([otherwise, *values], 'int')}, {index_sql})")


def plan_buckets(df: DataFrame, keys: Sequence[str], order_by: str) -> BucketLayout:
    """Detect the hot keys in ``df`` and compute their split points.

    This runs jobs to count and sample ``df``, so pass a materialized table or a narrow transformation of one.
    """
    spark = df.sparkSession
    if estimate_size_bytes(df) < _get_int_setting(spark, MIN_TABLE_BYTES_SETTING):
        return BucketLayout(keys, order_by)
    row_count = df.count()
    tasks = estimate_partition_count(spark, row_count)
    bucket_size = max(
        _get_int_setting(spark, MIN_BUCKET_ROWS_SETTING),
        math.ceil(row_count / _bucket_limit(spark, tasks)),
    )
    if row_count < 2 * bucket_size:
        return BucketLayout(keys, order_by, tasks=tasks)

    samples_per_bucket = min(_SAMPLES_PER_BUCKET, bucket_size)
    # Unlike sample(), a filter is pushed down below projections, so only the sampled rows are parsed.
    sampled_df = df.filter(f"rand(1) < {samples_per_bucket / bucket_size}D")
    points_df = sampled_df.selectExpr(
        f"{_key_hash_sql(keys)} AS key", f"{order_by} AS point"
    )
    hot_keys = (
        points_df.groupBy("key")
        .agg(F.expr("sort_array(collect_list(point)) AS points"))
        .filter(f"size(points) >= {2 * samples_per_bucket}")
        .selectExpr(
            "key",
            f"filter(points, (point, position) -> position % {samples_per_bucket} = 0) AS starts",
        )
        .selectExpr(
            "key", "size(starts) AS wanted", "to_json(array_distinct(starts)) AS starts"
        )
        .collect()
    )
    splits = {row.key: json.loads(row.starts)[1:] for row in sorted(hot_keys)}
    has_overflow = any(len(splits[row.key]) + 1 < row.wanted for row in hot_keys)
    return BucketLayout(
        keys,
        order_by,
        splits,
        points_df.schema["point"].dataType.simpleString(),
        has_overflow,
        tasks,
    )


def estimate_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count that bounds the rows per task, rounded up to a multiple of the core count.

    Returns ``None`` if one partition per core is enough.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        row_count / (cores * _get_int_setting(spark, TASK_ROWS_SETTING))
    )
    return tasks_per_core * cores if tasks_per_core > 1 else None


def get_partition_count(laned: DataFrame) -> int | None:
    """Read the bucket layout's partition count (``tasks``) from the column metadata, if present."""
    return (
        laned.schema[BUCKET_COUNT_COLUMN].metadata.get("tasks")
        if BUCKET_COUNT_COLUMN in laned.columns
        else None
    )


def repartition_by_keys(
    df: DataFrame, tasks: int | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, letting Spark choose the count if it is ``None``."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def bucket_series(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Partition each series of a materialized table into range buckets."""
    return plan_buckets(df, keys, order_by).distribute(df)


def plan_station_buckets(readings: DataFrame) -> BucketLayout:
    """Plan the bucket layout shared by all operators on readings: keyed by station and ordered by timestamp."""
    return plan_buckets(readings, ["station_id"], "unix_micros(ts)")


def bucket_by_station(readings: DataFrame) -> DataFrame:
    """Bucket materialized readings by station and time, unless they were already bucketed during cleaning."""
    return (
        readings
        if BUCKET_COLUMN in readings.columns
        else plan_station_buckets(readings).distribute(readings)
    )


def should_bucket_for_aggregation(df: DataFrame) -> bool:
    """Check whether a materialized table is large enough for a per-key aggregation to benefit from bucketing.

    Map-side partial aggregation is effective when a key's rows span a few tasks, but not when they span thousands.
    """
    return estimate_size_bytes(df) >= _get_int_setting(
        df.sparkSession, MIN_AGGREGATED_BYTES_SETTING
    )


def select_for_shuffle_reuse(laned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from a bucketed DataFrame so that plan branches using different subsets share one shuffle.

    Spark reuses a scan and shuffle only across branches that need the same columns. The filter here drops no rows,
    but it prevents column pruning by making every branch depend on all columns.
    """
    return laned.select(BUCKET_COLUMN, BUCKET_COUNT_COLUMN, *columns).dropna(how="all")


@contextmanager
def sorted_once(laned: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Select ``columns`` from a bucketed DataFrame for repeated use within a ``with`` block.

    Plan branches share a shuffle, but each one repeats the sorting and cleaning. Large inputs are therefore cached,
    preserving partitioning and sort order, until the block exits. Materialize any results inside the block.
    """
    projected_df = laned.select(BUCKET_COLUMN, BUCKET_COUNT_COLUMN, *columns)
    if get_partition_count(laned) is None:
        yield projected_df
        return
    projected_df.persist()
    try:
        # Spark knows a cache's partitioning only once it is materialized, and loses track of constant columns.
        if projected_df.filter(is_split_key()).count():
            yield projected_df
        else:
            single_bucket_df = projected_df.withColumns(
                {BUCKET_COLUMN: F.lit(0), BUCKET_COUNT_COLUMN: F.lit(1)}
            )
            yield single_bucket_df.withMetadata(
                BUCKET_COUNT_COLUMN, laned.schema[BUCKET_COUNT_COLUMN].metadata
            )
    finally:
        projected_df.unpersist()


def explode_to_buckets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per bucket, based on its bucket count column."""
    return df.withColumn(
        BUCKET_COLUMN, F.expr(f"explode(sequence(0, {BUCKET_COUNT_COLUMN} - 1))")
    ).drop(BUCKET_COUNT_COLUMN)


def is_split_key() -> Column:
    """Check whether a row's key is split across multiple buckets."""
    return F.expr(f"{BUCKET_COUNT_COLUMN} > 1")


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _bucket_limit(spark: SparkSession, tasks: int | None) -> int:
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 0
        ),
        spark.sparkContext.defaultParallelism,
        tasks or 0,
    )
    return min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


def _binary_search_sql(size: int, predicate: str, result: str = "at") -> str:
    """Build a SQL binary search for the last position, up to ``size``, that satisfies ``predicate``.

    ``predicate`` tests the candidate position ``at + stride``, and ``result`` is evaluated on the final ``at``.
    """
    strides = _array_sql(
        [1 << bit for bit in reversed(range(size.bit_length()))], "int"
    )
    return f"aggregate({strides}, 0, (at, stride) -> if({predicate}, at + stride, at), at -> {result})"


def _array_sql(values: list, element_type: str) -> str:
    """Encode a list as a single SQL constant; ``array(...)`` would add one expression per element to the plan."""
    escaped_json = json.dumps(values).replace("'", "\\u0027").replace("$", "\\u0024")
    return f"from_json(r'{escaped_json}', 'array<{element_type}>')"
