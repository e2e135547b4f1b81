"""Order-dependent operations over series that are split into buckets.

Each operation runs a window within every bucket, then corrects the bucket boundaries using one summary row per
bucket. The results match those of a single window over the whole series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.frames import alias_columns
from hazeline.functions.timestamps import to_micros, micros_between, utc_date
from hazeline.operators.lanes import (
    BUCKET_COLUMN,
    BUCKET_COUNT_COLUMN,
    BucketLayout,
    bucket_by_station,
    is_split_key,
)

# This column marks rows as partitioned by date. It spreads the stations and buckets of a large date across tasks.
DATE_PART = "date_part"


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def first_per_key(
    df: DataFrame, keys: Sequence[str], ranking: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's first row by ``ranking``. Spark reduces every key to one row per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*ranking))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_in_buckets(
    df: DataFrame, layout: BucketLayout, order_col: str, ranking: Sequence[Column | str]
) -> DataFrame:
    """Bucket ``df`` and deduplicate it by key and ``order_col``, keeping the first row by ``ranking``.

    Deduplication and downstream per-key operations share one shuffle. An extra map-side deduplication runs first
    only if the layout detected a row with enough duplicates to overload a task.
    """
    if layout.has_flood:
        df = first_per_key(df, [order_col, *layout.keys], ranking or [order_col])
    bucket_window = Window.partitionBy(*layout.keys, BUCKET_COLUMN).orderBy(
        order_col, *ranking
    )
    bucketed_df = layout.distribute(df)
    if layout.cuts:
        # This no-op filter blocks predicate pushdown, so all branches of a plan can still reuse the shuffle.
        bucketed_df = bucketed_df.filter(F.spark_partition_id() >= 0)
    lagged_df = bucketed_df.withColumn("_seen", F.lag(order_col).over(bucket_window))
    # Deriving the bucket count from the key lets Spark push is_split_key() filters below the sort.
    return layout.with_lane_count(
        lagged_df.filter(f"_seen IS DISTINCT FROM {order_col}").drop("_seen")
    )


def deduplicate_in_date_partitions(
    readings: DataFrame, layout: BucketLayout, ranking: Sequence[Column | str]
) -> DataFrame:
    """Range-partition readings by ``reading_date``, keeping the first row by ``ranking`` per station and timestamp.

    Each task gets a few adjacent dates or part of one, so a date-partitioned write can reuse the shuffle.
    """
    if layout.has_flood:
        readings = first_per_key(readings, ["ts", "station_id"], ranking)
    range_cols = {
        "reading_date": utc_date("ts"),
        DATE_PART: F.hash("station_id", BUCKET_COLUMN),
    }
    dated_df = layout.assign(readings).withColumns(range_cols).drop(BUCKET_COLUMN)
    partitioned_df = (
        dated_df.repartitionByRange(layout.tasks, *range_cols)
        if layout.tasks
        else dated_df.repartitionByRange(*range_cols)
    )
    return first_per_key(partitioned_df, [*range_cols, "station_id", "ts"], ranking)


def with_bucket_context(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    summary: Mapping[str, Column],
    context: Mapping[str, Column],
) -> DataFrame:
    """Add columns computed from the other buckets of each series; they are null for single-bucket series.

    ``summary`` aggregates a bucket to one row, and ``context`` holds window expressions over those rows. A layout
    caps the number of buckets for its hot keys, so the result can be broadcast regardless of data size.
    """
    bucket_summaries = (
        bucketed_df.filter(is_split_key())
        .groupBy(*keys, BUCKET_COLUMN)
        .agg(*alias_columns(summary))
    )
    context_df = bucket_summaries.select(
        F.struct(*keys, BUCKET_COLUMN).alias("_lane_key"), *alias_columns(context)
    )
    join_key = F.when(is_split_key(), F.struct(*keys, BUCKET_COLUMN))
    return bucketed_df.join(
        F.broadcast(context_df), join_key == F.col("_lane_key"), "left"
    ).drop("_lane_key")


def with_adjacent_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding ``columns`` from the station's adjacent readings, or nulls."""
    row_struct = F.struct(*columns)
    cross_bucket_window = Window.partitionBy("station_id").orderBy(BUCKET_COLUMN)
    bucket_window = Window.partitionBy("station_id", BUCKET_COLUMN).orderBy("ts")
    offset_fns = {"previous": F.lag, "next": F.lead}
    # Windows copy every row, so pass only flat columns through and join the bucket boundary values afterwards.
    offset_cols = {
        f"_{side}_{name}": offset_fns[side](name).over(bucket_window)
        for side in offset_fns
        for name in ("ts", *columns)
    }
    with_context = with_bucket_context(
        bucket_by_station(readings).withColumns(offset_cols),
        ["station_id"],
        summary={
            "head": F.min_by(row_struct, "ts"),
            "tail": F.max_by(row_struct, "ts"),
        },
        context={
            "previous": F.lag("tail").over(cross_bucket_window),
            "next": F.lead("head").over(cross_bucket_window),
        },
    )

    def get_adjacent_value(side: str, name: str) -> Column:
        return F.expr(
            f"if(_{side}_ts IS NULL, {side}.{name}, _{side}_{name}) AS {name}"
        )

    adjacent_cols = {
        side: F.struct(*(get_adjacent_value(side, name) for name in columns))
        for side in offset_fns
    }
    return with_context.withColumns(adjacent_cols).drop(*offset_cols)


def with_running_max(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` over the preceding rows of the series."""
    cross_bucket_window = preceding_frame(
        Window.partitionBy(*keys).orderBy(BUCKET_COLUMN)
    )
    bucket_window = preceding_frame(
        Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(order_col)
    )
    with_context = with_bucket_context(
        bucketed_df,
        keys,
        {"peak": F.max(value_col)},
        {output_col: F.max("peak").over(cross_bucket_window)},
    )
    return with_context.withColumn(
        output_col, F.greatest(F.max(value_col).over(bucket_window), output_col)
    )


def with_period_aggregates(
    bucketed_df: DataFrame,
    period_col: str,
    aggregates: Mapping[str, Column],
    is_sorted: bool = True,
) -> DataFrame:
    """Add ``aggregates`` to each reading, computed per station and time period (``period_col``).

    Most periods fall within one bucket and are aggregated with a window. A period that crosses a bucket boundary
    is aggregated across its buckets instead. There is at most one per boundary, so those can always be broadcast.

    Set ``is_sorted`` if each bucket is already sorted by time; otherwise the window uses a hash as its first key. Spark
    sorts on an eight-byte prefix of the first key and compares whole rows on ties, and a station's rows would all tie.
    """
    group_keys = ["station_id", period_col]
    cross_bucket_periods = (
        bucketed_df.filter(is_split_key())
        .groupBy(*group_keys)
        .agg(
            F.struct(*alias_columns(aggregates)).alias("_whole"),
            F.expr(f"min({BUCKET_COLUMN}) < max({BUCKET_COLUMN}) AS straddles"),
        )
        .filter("straddles")
        .drop("straddles")
    )
    period_window = Window.partitionBy(
        *([] if is_sorted else ["_hash"]), "station_id", BUCKET_COLUMN, period_col
    )
    return (
        bucketed_df.withColumn("_hash", F.xxhash64(*group_keys))
        .withColumns(
            {
                name: agg_expr.over(period_window)
                for name, agg_expr in aggregates.items()
            }
        )
        .join(F.broadcast(cross_bucket_periods), group_keys, "left")
        .withColumns(
            {
                name: F.expr(f"if(_whole IS NULL, {name}, _whole.{name})")
                for name in aggregates
            }
        )
        .drop("_whole", "_hash")
    )


def find_runs(
    readings: DataFrame,
    same: Sequence[str] = (),
    max_gap: timedelta | None = None,
    maxima: Sequence[str] = (),
    keep: str = "true",
    among: str | None = None,
) -> DataFrame:
    """Find each station's maximal runs of consecutive readings (gaps and islands).

    Args:
        readings: At most one row per station and timestamp.
        same: Columns that must stay constant within a run.
        max_gap: The longest gap allowed between consecutive readings in a run.
        maxima: Columns whose maximum is returned for each run.
        keep: A SQL predicate on the output columns that selects which runs to return.
        among: Like ``keep``, but on the ``same`` columns only. It is cheaper, as non-matching readings only end runs.

    Returns:
        ``station_id``, ``run_start``, ``run_end``, ``readings`` and the ``same`` and ``maxima`` columns.
    """
    bucket_window = Window.partitionBy("station_id", BUCKET_COLUMN).orderBy("ts")
    is_bucket_start = F.lag("ts").over(bucket_window).isNull()
    run_cols = {
        "run_start": F.col("ts"),
        "run_end": F.col("ts"),
        "readings": F.lit(1),
        "opens_lane": is_bucket_start,
        "on_border": is_split_key()
        & (is_bucket_start | F.lead("ts").over(bucket_window).isNull()),
    }
    if among is not None:
        run_cols["may_end_run"] = F.lag(F.expr(among)).over(bucket_window)
    initial_runs = bucket_by_station(readings).select(
        "station_id",
        BUCKET_COLUMN,
        BUCKET_COUNT_COLUMN,
        *same,
        *maxima,
        *alias_columns(run_cols),
    )
    if among is not None:
        initial_runs = initial_runs.filter(f"({among}) OR may_end_run OR on_border")
        keep = f"({among}) AND ({keep})"
    bucket_runs = _merge_adjacent_runs(
        initial_runs, BUCKET_COLUMN, "true", same, max_gap, maxima
    ).filter(f"on_border OR ({keep})")
    # Only a bucket's first and last runs can continue into another bucket; every other run gets its own group.
    grouped_runs = bucket_runs.withColumn(
        "group", F.expr("if(on_border, NULL, run_start)")
    )
    runs = _merge_adjacent_runs(
        grouped_runs, "group", "opens_lane", same, max_gap, maxima
    )
    return runs.filter(keep).drop("opens_lane", "on_border")


def _merge_adjacent_runs(
    runs: DataFrame,
    group_col: str,
    merge_condition: str,
    same: Sequence[str],
    max_gap: timedelta | None,
    maxima: Sequence[str],
) -> DataFrame:
    """Merge each run that meets ``merge_condition`` into the previous run of its station and group.

    Runs stay separate if a ``same`` column changes or the gap between them exceeds ``max_gap``.
    """
    run_window = Window.partitionBy("station_id", group_col).orderBy("run_start")
    continues_run = F.expr(
        " AND ".join(
            [
                "before IS NOT NULL",
                merge_condition,
                *(f"before.{name} <=> {name}" for name in same),
            ]
        )
    )
    if max_gap is not None:
        continues_run &= micros_between("before.run_end", "run_start") <= to_micros(
            max_gap
        )
    aggregates = {
        "run_start": F.min("run_start"),
        "run_end": F.max("run_end"),
        "readings": F.sum("readings"),
        **{name: F.max(name) for name in ("opens_lane", "on_border", *maxima)},
    }
    return (
        runs.withColumn("before", F.lag(F.struct("run_end", *same)).over(run_window))
        .withColumn(
            "run",
            F.count_if(~continues_run).over(
                run_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("station_id", group_col, "run", *same)
        .agg(*alias_columns(aggregates))
        .drop(group_col, "run")
    )
