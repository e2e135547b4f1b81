"""Skew-resistant joins between a large DataFrame and a table with few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.lanes import (
    BUCKET_COLUMN,
    BUCKET_COUNT_COLUMN,
    BucketLayout,
    plan_buckets,
    explode_to_buckets,
)
from hazeline.sizes import fits_broadcast


class SaltedRows:
    """The large side of one or more joins, salted to spread each hot key across several partitions.

    The salt is derived from the row's content, so partition assignment is deterministic across task retries. Hot
    keys are detected in ``rows``. If that is expensive to compute, pass its materialized source table as ``like``
    to detect them there instead; ``rows`` must still contain all of that table's columns.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._like = rows if like is None else like

    @cached_property
    def _layout(self) -> BucketLayout:
        keys = [key for key in self._keys if key in self._like.columns]
        return plan_buckets(
            self._like, keys, f"xxhash64({', '.join(self._like.columns)})"
        )

    def join(
        self,
        table: DataFrame,
        how: str = "inner",
        strategy: str = "merge",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join with ``table``, replicating its rows for each salt value. ``how`` must be ``inner`` or a left join.

        ``strategy`` is a join hint. Without it, Spark could broadcast either side based on its compressed file size.
        ``tasks`` sets the number of shuffle partitions; by default Spark chooses.
        """
        rows, keys = self._rows, self._keys
        if self._layout.cuts:
            rows = self._layout.assign(rows)
            table = self._layout.replicate(table)
            keys = [*keys, BUCKET_COLUMN]
        if tasks:
            rows = rows.repartition(tasks, *keys)
            table = table.repartition(tasks, *keys)
        joined_df = rows.join(table.hint(strategy), keys, how)
        return joined_df.drop(BUCKET_COLUMN) if self._layout.cuts else joined_df


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` with a materialized ``table``, broadcasting it if it fits and using :class:`SaltedRows` if not."""
    rows = rows.drop(BUCKET_COLUMN, BUCKET_COUNT_COLUMN)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return SaltedRows(rows, keys, like).join(table, how, tasks=tasks)


def join_key_aggregates(
    bucketed_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates onto a bucketed DataFrame without reshuffling it.

    ``agg_df`` has one row per key, including the key's bucket count. It grows with the data, so it is not broadcast.
    With a shuffle hash join, each task hashes only its own keys' aggregates, and row order is preserved.
    """
    return bucketed_df.join(
        explode_to_buckets(agg_df).hint("shuffle_hash"), [*keys, BUCKET_COLUMN], how
    )
