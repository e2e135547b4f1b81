"""Helpers for building column lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of how often it is used downstream.

    Predicate pushdown inlines a plain projection into every filter, which would parse the same text several times.
    Generator output is not inlined, and filters on the other columns are still pushed down to the scan.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_columns, F.inline(F.array(F.struct(*alias_columns(columns))))
    )
