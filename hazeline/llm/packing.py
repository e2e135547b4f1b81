"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Spark builds a histogram of piece lengths, :mod:`hazeline.llm.packing_plan` turns it into packing patterns, and each
piece is placed by its rank among pieces of the same length. Packing is global across the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.packing_plan import PackingPattern, plan_patterns
from hazeline.llm.ranks import rank_within_groups
from hazeline.llm.tasks import map_texts
from hazeline.llm.tokens import ID_TYPE, encoder_for
from hazeline.session import create_small_dataframe

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents that exceed ``capacity``.

    The first piece of a split document holds the remainder, and all others are full. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32). A null or
    empty text yields only ``end_id``. Rows are split independently, regardless of id; other columns are ignored.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_token = np.array([end_id], ID_TYPE)

    def split_batch(batch: pa.RecordBatch) -> Sequence:
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            encoder_for(tokenizer_json.value).encode(batch["text"]),
        ):
            ids = np.concatenate([ids, end_token])
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
                pieces.append(
                    (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
                )
        return list(zip(*pieces))

    return map_texts(documents.select("doc_id", "text"), split_batch, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing output columns are overwritten and
    others pass through. Pieces of equal length are ordered by a hash of id and piece, so the result does not depend
    on partitioning. Duplicate pieces are each placed separately, and empty input gives empty output.
    """
    sort_keys = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece")]
    ranked = rank_within_groups(
        pieces.drop("sequence_id", "offset"), F.coalesce("length", F.lit(0)), sort_keys
    )
    histogram = dict(ranked.groupBy("group").count().limit(capacity + 1).collect())
    # Each pattern nearly exhausts one length, so the capacity bounds the size of the placement table.
    placements = create_small_dataframe(
        pieces.sparkSession,
        list(_iter_placements(plan_patterns(histogram, capacity))),
        _PLACEMENT_SCHEMA,
    )
    assigned = ranked.join(
        F.broadcast(placements),
        F.expr("group = length AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def _iter_placements(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each run of equal lengths in a pattern, with the rank range of its pieces."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for lengths, copies in patterns:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * copies, first_sequence, per_sequence, offset
            next_rank[length] += per_sequence * copies
            offset += per_sequence * length
        first_sequence += copies


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus piece ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
