"""Anomaly scoring against a trailing window of each station's readings.

A sliding frame is recomputed for every row, which is quadratic for a station that reports often. Instead, time is
split into periods as long as the baseline. A reading's baseline is then a prefix of its own period plus a suffix of
the previous one, and both are running aggregates. Nothing is ever subtracted from a running sum, so an old spike
leaves no floating-point error once it is outside the baseline.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.frames import alias_columns
from hazeline.functions.numbers import Z_THRESHOLD, anomaly_flag, z_score
from hazeline.functions.timestamps import DAY, to_micros, period_number
from hazeline.operators.lanes import BUCKET_COLUMN, bucket_series
from hazeline.operators.sequences import preceding_frame, with_bucket_context
from hazeline.scratch import materialize
from hazeline.sources.schemas import READING_KEY

_MOMENTS = {
    "n": F.count,
    "mean": F.avg,
    "variance": F.var_pop,
    "least": F.min,
    "greatest": F.max,
}


def trailing_scores(
    readings: DataFrame,
    lookback: timedelta = DAY,
    min_baseline_count: int = 12,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Score each PM2.5 value against the station's readings in the half-open interval ``[ts - lookback, ts)``."""
    keys = ["station_id", "period"]
    # Each reading appears in its own period and is replicated into the next one at the same offset (is_guest = 1).
    replicated_df = (
        materialize(readings.select(*READING_KEY, "pm25"), "dust")
        .withColumn("is_guest", F.expr("explode(array(0, 1))"))
        .select(
            "station_id",
            (period_number("ts", lookback) + F.col("is_guest")).alias("period"),
            F.expr(
                f"2 * pmod(unix_micros(ts), {to_micros(lookback)}L) + is_guest AS position"
            ),
            "ts",
            "pm25",
        )
    )
    original_pm25, replica_pm25 = (
        F.expr(f"if(position % 2 = {is_replica}, pm25, NULL)") for is_replica in (0, 1)
    )
    cross_bucket_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*keys, BUCKET_COLUMN)
    cross_bucket_moments = {
        "earlier_lanes": _merge_preceding_moments(
            "own", cross_bucket_window.orderBy(BUCKET_COLUMN)
        ),
        "later_lanes": _merge_preceding_moments(
            "guests", cross_bucket_window.orderBy(F.desc(BUCKET_COLUMN))
        ),
    }
    in_bucket_moments = {
        "earlier_rows": _moments_struct(
            original_pm25, preceding_frame(bucket_window.orderBy("position"))
        ),
        "later_rows": _moments_struct(
            replica_pm25, preceding_frame(bucket_window.orderBy(F.desc("position")))
        ),
    }
    summary = {
        "own": _moments_struct(original_pm25),
        "guests": _moments_struct(replica_pm25),
    }
    score = F.when(
        F.col("baseline_count") >= min_baseline_count,
        z_score("pm25", "baseline_mean", "baseline_std"),
    )
    moments_df = (
        with_bucket_context(
            bucket_series(replicated_df, keys, "position"),
            keys,
            summary,
            cross_bucket_moments,
        )
        .withColumn("later_rows", in_bucket_moments["later_rows"])
        .filter("position % 2 = 0")
        .withColumn("earlier_rows", in_bucket_moments["earlier_rows"])
    )
    return (
        _with_baseline(moments_df, [*cross_bucket_moments, *in_bucket_moments])
        .select(
            *READING_KEY,
            "pm25",
            "baseline_count",
            "baseline_mean",
            score.alias("z_pm25"),
        )
        .withColumn("is_anomaly", anomaly_flag("z_pm25", threshold=threshold))
    )


def _moments_struct(value: Column, frame: WindowSpec | None = None) -> Column:
    """Build a struct of the count, mean, variance, min and max over a group or a window frame."""
    aggregates = {name: agg_fn(value) for name, agg_fn in _MOMENTS.items()}
    if frame is not None:
        aggregates = {
            name: agg_expr.over(frame) for name, agg_expr in aggregates.items()
        }
    return F.struct(*alias_columns(aggregates))


def _merge_preceding_moments(moments_col: str, window: WindowSpec) -> Column:
    """Merge the moments of all preceding buckets. Values are centered on one bucket's mean to keep the sums small."""
    frame = preceding_frame(window)
    reference_mean = F.first(f"{moments_col}.mean", ignorenulls=True).over(window)
    count = F.col(f"{moments_col}.n")
    offset = F.col(f"{moments_col}.mean") - reference_mean
    total_count = F.sum(count).over(frame)
    mean_offset = F.try_divide(F.sum(count * offset).over(frame), total_count)
    second_moment = F.try_divide(
        F.sum(count * (F.col(f"{moments_col}.variance") + offset**2)).over(frame),
        total_count,
    )
    aggregates = {
        "n": total_count,
        "mean": reference_mean + mean_offset,
        "variance": second_moment - mean_offset**2,
        "least": F.min(f"{moments_col}.least").over(frame),
        "greatest": F.max(f"{moments_col}.greatest").over(frame),
    }
    return F.struct(*alias_columns(aggregates))


def _with_baseline(df: DataFrame, moments_cols: Sequence[str]) -> DataFrame:
    """Add the baseline count, mean and standard deviation by pooling moments of disjoint, possibly empty subsets."""

    def sum_sql(template: str) -> str:
        return " + ".join(
            f"coalesce({template.format(name)}, 0)" for name in moments_cols
        )

    min_sql, max_sql = (
        f"{bound}({', '.join(f'{name}.{bound}' for name in moments_cols)})"
        for bound in ("least", "greatest")
    )
    mean_sql = f"try_divide({sum_sql('{0}.n * {0}.mean')}, baseline_count)"
    variance_sql = f"try_divide({sum_sql('{0}.n * ({0}.variance + pow({0}.mean - baseline_mean, 2))')}, baseline_count)"
    return (
        df.withColumn("baseline_count", F.expr(sum_sql("{0}.n")))
        .withColumn(
            "baseline_mean", F.expr(f"if({min_sql} = {max_sql}, {min_sql}, {mean_sql})")
        )
        .withColumn(
            "baseline_std",
            F.expr(f"if({min_sql} = {max_sql}, 0D, sqrt({variance_sql}))"),
        )
    )
