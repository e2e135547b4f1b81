"""Helpers for building operators from Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<lacks_id: boolean, doc_id: long, text_hash: long>"


def let(body: str, /, **values: str) -> str:
    """Build SQL that evaluates each of ``values`` once, in order, and binds it to its name for use in ``body``.

    Spark may inline a column's expression into a lambda that references it, re-evaluating it for every element.
    Lambda variables are never inlined.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def struct(**fields: str) -> str:
    """Build SQL for a struct with the given named expressions as fields."""
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def prefix_scan(array_sql: str, combine: str = "{} + {}") -> str:
    """Build SQL for an inclusive prefix scan of an array. ``combine`` must be associative and defaults to addition.

    The stride doubles on each pass, because appending one result at a time would take quadratic time.
    """
    step_sql = combine.format("totals[place - shiftleft(1, pass)]", "total")
    return let(
        f"""aggregate(
            sequence(0, int(log2(greatest(size(terms) - 1, 1)))), terms,
            (totals, pass) -> transform(totals, (total, place) -> if(place < shiftleft(1, pass), total, {step_sql})))""",
        terms=array_sql,
    )


def document_key() -> Column:
    """Return the composite document key, a struct that sorts by ID with nulls last.

    Rows represent the same document only if both their ID and their text match.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add the document ``key``."""
    return documents.select(F.struct("*").alias("row"), document_key().alias("key"))
