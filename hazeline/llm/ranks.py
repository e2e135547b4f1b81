"""Distributed row numbering for a few very large groups, without shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.tables import checkpoint_frame


def rank_within_groups(
    df: DataFrame, group_key: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Return each ``row`` as a struct, with its ``group`` and its consecutive, zero-based ``rank`` in that group.

    Rows are evenly range-partitioned and sorted, and each partition's ranks are offset by the group's row count in
    preceding partitions. Ties in ``order_by`` get consecutive ranks and can span several partitions. The offsets are
    broadcast and have at most one row per partition plus one per group, so ``group_key`` must be low-cardinality
    and non-null.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"),
        group_key.alias("group"),
        F.struct(*(key.alias(f"key_{i}") for i, key in enumerate(order_by))).alias(
            "order"
        ),
        F.monotonically_increasing_id().alias("arrival"),
    )
    sort_keys = ["group", "order", "arrival"]
    sorted_df = (
        checkpoint_frame(keyed_df, "unranked")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed_df = checkpoint_frame(
        sorted_df.selectExpr(
            "row",
            "group",
            "spark_partition_id() AS range",
            "monotonically_increasing_id() AS place",
        ),
        "ranked",
    )
    counts_df = indexed_df.groupBy("group", "range").agg(
        F.count("*").alias("rows"), F.min("place").alias("first_place")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("group").orderBy("range")
    ) - F.col("rows")
    offsets_df = counts_df.select(
        "group", "range", (preceding_rows - F.col("first_place")).alias("shift")
    )
    return indexed_df.join(F.broadcast(offsets_df), ["group", "range"]).selectExpr(
        "row", "group", "place + shift AS rank"
    )
