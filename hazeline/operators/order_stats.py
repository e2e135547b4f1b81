"""Exact ranks, medians and quantiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.lanes import BUCKET_COLUMN, BUCKET_COUNT_COLUMN, bucket_series
from hazeline.operators.sequences import preceding_frame, with_bucket_context
from hazeline.scratch import materialize


def with_cumulative_weights(
    df: DataFrame, keys: Sequence[str], order_by: str, weight_expr: str = "1"
) -> DataFrame:
    """Add ``ahead``, the cumulative weight of preceding rows in the group, and ``total``, the group's total weight.

    ``df`` must be a materialized table or a narrow transformation of one, with ``order_by`` unique within each group.
    """
    group_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*keys, BUCKET_COLUMN)
    weight_sum = F.sum(F.expr(weight_expr))
    context_df = with_bucket_context(
        bucket_series(df, keys, order_by),
        keys,
        summary={"weight": weight_sum},
        context={
            "ahead": F.sum("weight").over(
                preceding_frame(group_window.orderBy(BUCKET_COLUMN))
            ),
            "total": F.sum("weight").over(group_window),
        },
    )
    preceding_bucket_weight = weight_sum.over(
        preceding_frame(bucket_window.orderBy(F.expr(order_by)))
    )
    return context_df.withColumns(
        {
            "ahead": F.coalesce("ahead", F.lit(0))
            + F.coalesce(preceding_bucket_weight, F.lit(0)),
            "total": F.coalesce("total", weight_sum.over(bucket_window)),
        }
    ).drop(BUCKET_COLUMN, BUCKET_COUNT_COLUMN)


def value_counts(
    df: DataFrame, keys: Sequence[str], value_expr: str, weight_expr: str = "1"
) -> DataFrame:
    """Materialize the total ``weight`` of each distinct ``value`` per group, as input for :func:`medians`."""
    counts_df = df.groupBy(*keys, F.expr(value_expr).alias("value")).agg(
        F.expr(f"sum({weight_expr}) AS weight")
    )
    return materialize(counts_df, "counts")


def medians(counts_df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Compute each group's ``group_size`` and median, averaging the two middle values if the size is even."""
    cumulative_df = with_cumulative_weights(counts_df, keys, "value", "weight")
    middle_df = cumulative_df.filter(
        "2 * ahead <= total AND 2 * (ahead + weight) >= total"
    )
    return middle_df.groupBy(*keys).agg(
        F.max("total").alias("group_size"),
        F.expr(f"min(value) / 2 + max(value) / 2 AS {output_col}"),
    )


def quantile(df: DataFrame, value_expr: str, probability: Fraction) -> object | None:
    """Return the value at ascending rank ``ceil(probability * n)`` of ``n`` values, or ``None`` if ``df`` is empty."""
    counts_df = value_counts(
        df.withColumn("everything", F.lit(True)), ["everything"], value_expr
    )
    target_rank = f"(total * {probability.numerator} + {probability.denominator - 1}) DIV {probability.denominator}"
    cumulative_df = with_cumulative_weights(
        counts_df, ["everything"], "value", "weight"
    )
    return (
        cumulative_df.filter(f"ahead + weight >= {target_rank}")
        .agg(F.min("value"))
        .first()[0]
    )


def with_row_index(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add a zero-based global row index and the ``total`` row count. ``order_by`` must have no ties."""
    materialized_df = materialize(
        df.withColumn("everything", F.lit(True)), "unnumbered"
    )
    return (
        with_cumulative_weights(materialized_df, ["everything"], order_by)
        .withColumnRenamed("ahead", output_col)
        .drop("everything")
    )
