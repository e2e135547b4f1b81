"""Finding benchmark items in a corpus, also where their numbers, names and units were changed.

Items and documents become templates (see :mod:`hazeline.llm.templates`), and windows of both are joined by hash.
A match is consistent if its slots are bound alike: where the item repeats a name or unit the document repeats its
own, and where the item brings a new one, so does the document. Numbers are free, because two may be equal by chance.
Windows are also joined word for word, since a copy in other case has other names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import to_list_array, offsets, concat_ranges
from hazeline.llm.expressions import KEY_TYPE, document_key, to_keyed_rows
from hazeline.llm.hash_filter import HashFilter
from hazeline.llm.hashing import hash_windows
from hazeline.llm.tables import checkpoint_frame
from hazeline.llm.tasks import map_texts
from hazeline.llm.templates import LITERAL, Tokens, canonicalise
from hazeline.operators.joins import lookup

_WINDOW_SCHEMA = "window long, token long, first_word long, end_word long, slots long, repeats array<int>"

# Ignore back-references that point before the start of the item, as they are not repeats within it.
_IS_CONSISTENT = (
    "item_repeats = transform(repeats, (back, n) -> if(back > item_token + n, 0, back))"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a match as a leak.

    Attributes:
        window: The number of consecutive tokens that must match. Shorter items must match in full.
        min_literals: The minimum number of non-placeholder tokens in a window. With fewer, as in a table of numbers
            or a three-word item, a match is not evidence of a leak.
        min_consistency: The minimum fraction of template matches with an item that must be consistent.
    """

    window: int = 10
    min_literals: int = 5
    min_consistency: float = 0.75


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document ``key`` and ``item_id`` that share a window.

    ``n_verbatim`` counts exact matches, ``n_templated`` matches with slots, and ``n_consistent`` templated matches
    whose bindings agree. The matches lie between ``first_word`` and ``end_word``. ``is_leak`` is true if any match is
    verbatim or enough are consistent. A window shared by several items is attributed to the lowest ``item_id``, which
    avoids join fan-out when many items use the same template.
    """
    index = checkpoint_frame(
        _build_benchmark_index(benchmark, rule), "benchmark-windows"
    )
    candidates = checkpoint_frame(
        _search(documents, index, rule).distinct(), "document-windows"
    )
    matches = lookup(candidates, index, ["window"]).groupBy("key", "item_id")
    leaks = matches.agg(
        F.expr("count_if(slots = 0) AS n_verbatim"),
        F.expr("count_if(slots > 0) AS n_templated"),
        F.expr(f"count_if(slots > 0 AND {_IS_CONSISTENT}) AS n_consistent"),
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
    )
    is_leak = (F.col("n_verbatim") > 0) | (
        F.col("n_consistent") >= rule.min_consistency * F.col("n_templated")
    )
    return leaks.select("key.doc_id", "*", is_leak.alias("is_leak"))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return a ``contaminated`` flag, matched item and window counts, and the top matching item for each input row.

    ``reparameterised`` marks documents detected only by template matches. Null and empty texts never match, on either
    side, and an empty benchmark leaves all documents clean. Duplicate rows get the same result, duplicate items count
    once, ids may be null, ties are broken by lowest ``item_id``, and other columns are ignored.
    """
    leaks = find_leaks(documents, benchmark, rule).filter("is_leak")
    leak_stats = leaks.groupBy("key").agg(
        F.count("*").alias("n_items"),
        F.expr("sum(n_verbatim + n_consistent) AS n_windows"),
        F.expr("max(n_verbatim) = 0 AS reparameterised"),
        F.expr("min(struct(-n_verbatim - n_consistent, item_id)).item_id AS item_id"),
    )
    return (
        documents.select(document_key().alias("key"))
        .join(leak_stats, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(n_windows, 0) AS n_windows",
            "coalesce(reparameterised, false) AS reparameterised",
            "item_id",
        )
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, and return the rest unchanged."""
    leak_keys = checkpoint_frame(
        find_leaks(documents, benchmark, rule)
        .filter("is_leak")
        .select("key")
        .distinct(),
        "leaking",
    )
    return to_keyed_rows(documents).join(leak_keys, "key", "left_anti").select("row.*")


def _build_benchmark_index(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Index the benchmark items, with one row per distinct window hash and slot binding pattern."""

    def extract_item_windows(batch: pa.RecordBatch) -> Sequence:
        parts = []
        for tokens in canonicalise(batch["text"]):
            widths = np.minimum(np.diff(tokens.bounds), rule.window)
            for width in {rule.window, *widths[widths > 0].tolist()}:
                starts = concat_ranges(
                    tokens.bounds[:-1],
                    np.where(widths == width, np.diff(tokens.bounds) - width + 1, 0),
                )
                hashes = hash_windows(tokens.hashes, width)
                parts.append(
                    _build_window_columns(
                        batch["item_id"], tokens, hashes, starts, width, rule
                    )
                )
        return [pa.concat_arrays(column) for column in zip(*parts)]

    windows = map_texts(
        benchmark.select("item_id", "text"),
        extract_item_windows,
        f"item_id long, {_WINDOW_SCHEMA}",
    )
    by_binding = windows.groupBy("window", F.col("repeats").alias("item_repeats"))
    return by_binding.agg(
        F.min("item_id").alias("item_id"), F.min("token").alias("item_token")
    )


def _search(documents: DataFrame, index: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the document windows that may be in ``index``. The hash filter can produce false positives."""
    widths = [
        width for (width,) in index.select(F.size("item_repeats")).distinct().collect()
    ]
    hash_filter = HashFilter(index, F.col("window"))

    def extract_candidate_windows(batch: pa.RecordBatch) -> Sequence:
        parts = []
        for tokens in canonicalise(batch["text"]):
            for width in {rule.window, *widths}:
                hashes = hash_windows(tokens.hashes, width)
                starts = np.flatnonzero(hash_filter.might_contain(hashes))
                parts.append(
                    _build_window_columns(
                        batch["key"], tokens, hashes, starts, width, rule
                    )
                )
        return [pa.concat_arrays(column) for column in zip(*parts)]

    texts = documents.select(document_key().alias("key"), "text")
    return map_texts(
        texts, extract_candidate_windows, f"key {KEY_TYPE}, {_WINDOW_SCHEMA}"
    )


def _build_window_columns(
    ids: pa.Array,
    tokens: Tokens,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    rule: LeakRule,
) -> list[pa.Array]:
    """Build the id and window columns, dropping windows that cross a text boundary or have too few literals."""
    rows = tokens.bounds.searchsorted(starts, side="right") - 1
    slot_prefix_sums = offsets(tokens.kinds != LITERAL)
    slot_counts = slot_prefix_sums[starts + width] - slot_prefix_sums[starts]
    is_valid = (starts + width <= tokens.bounds[rows + 1]) & (
        width - slot_counts >= rule.min_literals
    )
    starts = starts[is_valid]
    rows = rows[is_valid]
    slot_counts = slot_counts[is_valid]
    word_offsets = tokens.first_words[tokens.bounds[rows]]
    widths = np.full(len(starts), width)
    columns = (
        hashes[starts].view(np.int64),
        starts - tokens.bounds[rows],
        tokens.first_words[starts] - word_offsets,
        tokens.first_words[starts + width] - word_offsets,
        slot_counts,
    )
    return [
        ids.take(rows),
        *map(pa.array, columns),
        to_list_array(tokens.repeats[concat_ranges(starts, widths)], widths),
    ]
