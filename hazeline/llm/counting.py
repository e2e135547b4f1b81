"""High-cardinality count aggregation over a corpus, where there are nearly as many keys as words.

As Spark rows, these counts are several times larger than the text. Instead, each task pre-aggregates its counts and
sends one compressed columnar block to each shard. Rows are hash-partitioned on the full key to avoid hot shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hazeline.llm.arrays import downcast_unsigned, positions_by_value
from hazeline.llm.hash_arrays import ShardedHashTable
from hazeline.llm.hashing import hash_columns
from hazeline.llm.tables import checkpoint_frame
from hazeline.llm.tasks import map_partitions

# A block stores each column as compressed byte planes: the first byte of every value, then the second, and so on.
# The last key column is sorted ascending and delta-encoded.
BLOCK_SCHEMA = "shard int, block array<array<binary>>"

_ROWS_PER_MERGE = 2**21


class Counts(NamedTuple):
    """Equal-length unsigned integer columns: ``keys`` form a composite key, and ``amounts`` are summed by it."""

    keys: Sequence[np.ndarray]
    amounts: Sequence[np.ndarray]

    def summed(self) -> Counts:
        """Sum the amounts by key and return one row per key, in sorted order."""
        order = _argsort_keys(self.keys)
        keys = [key.take(order) for key in self.keys]
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[1:] = np.all([key[1:] == key[:-1] for key in keys], axis=0)
        # Most keys are unique, so start from the first row of each key and add only the duplicates.
        distinct = np.flatnonzero(~is_duplicate)
        dups = np.flatnonzero(is_duplicate)
        first_rows = order.take(distinct)
        dup_rows = order.take(dups)
        group_ids = dups - np.arange(1, len(dups) + 1)

        def sum_by_key(amount: np.ndarray) -> np.ndarray:
            if not (total := int(amount.sum())):
                return np.zeros(len(first_rows), np.uint8)
            sums = amount.take(first_rows).astype(np.min_scalar_type(total))
            np.add.at(sums, group_ids, amount.take(dup_rows).astype(sums.dtype))
            return downcast_unsigned(sums)

        return Counts(
            [key.take(distinct) for key in keys], list(map(sum_by_key, self.amounts))
        )


class ShardResult(NamedTuple):
    """The output of finalising a shard: ``columns`` to store under its keys, and ``blocks`` to emit downstream."""

    columns: Sequence[np.ndarray]
    blocks: Iterable[Sequence] = ()


def _argsort_keys(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort with the last key as primary. Sorting keys packed with their indices is faster than ``np.lexsort``."""
    indices = order = np.arange(len(keys[0]))
    index_bits = len(indices).bit_length()
    if any(int(key.max(initial=0)).bit_length() + index_bits > 63 for key in keys):
        return np.lexsort(keys)
    for key in keys:
        packed = key.take(order).astype(np.int64)
        packed <<= index_bits
        packed |= indices
        packed.sort()
        packed &= 2**index_bits - 1
        order = order.take(packed)
    return order


def to_blocks(counts: Counts, table: ShardedHashTable) -> Sequence:
    """Pre-aggregate ``counts``, partition them by the shards of ``table``, and encode them as :data:`BLOCK_SCHEMA`."""
    keys, amounts = counts.summed()
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_column(values: np.ndarray) -> list[bytes]:
        return [
            compress(plane.tobytes())
            for plane in downcast_unsigned(values)
            .view(np.uint8)
            .reshape(len(values), -1)
            .T
        ]

    def encode_block(indices: np.ndarray) -> list[list[bytes]]:
        columns = [column.take(indices) for column in (*keys, *amounts)]
        sorted_key = columns[len(keys) - 1]
        sorted_key[1:] = np.diff(sorted_key)
        return list(map(encode_column, columns))

    indices_by_shard = dict(positions_by_value(table.shard_of(hash_columns(keys))))
    return list(indices_by_shard), list(map(encode_block, indices_by_shard.values()))


def aggregate_into_table(
    blocks: DataFrame,
    table: ShardedHashTable,
    n_key_columns: int,
    finalise: Callable[[int, Counts], ShardResult],
) -> DataFrame:
    """Sum the blocks of each shard, populate ``table``, and return the blocks that ``finalise`` emits for the totals.

    ``finalise`` is called for every shard. Each shard has at least one row, a sentinel with all-zero keys and amounts.
    The table is complete only after the returned DataFrame has been evaluated.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["block"])
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            non_null_blocks = (
                block.as_py() for _, block in shard_rows if block.is_valid
            )
            yield from emit_shard(
                shard, _merge_blocks(non_null_blocks, n_key_columns, table.columns)
            )

    def emit_shard(shard: int, totals: Counts) -> Iterator[Sequence]:
        result = finalise(shard, totals)
        content = table.encode(hash_columns(totals.keys), result.columns)
        if table.is_mounted:
            table.write(shard, content)
        else:
            yield [shard], [None], [content.to_pybytes()]
        for shards, output_blocks in result.blocks:
            yield shards, output_blocks, [None] * len(shards)

    all_shards = blocks.sparkSession.range(table.shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    partitioned = blocks.unionByName(
        all_shards, allowMissingColumns=True
    ).repartitionById(table.shards, "shard")
    reduced = map_partitions(
        partitioned.sortWithinPartitions("shard"),
        reduce_partition,
        f"{BLOCK_SCHEMA}, content binary",
    )
    if not table.is_mounted:
        reduced = checkpoint_frame(reduced, "shards")
        table.upload(reduced.filter("content IS NOT NULL"))
    return reduced.filter("block IS NOT NULL").drop("content")


def _merge_blocks(
    blocks: Iterator[list[list[bytes]]], n_key_columns: int, n_amount_columns: int
) -> Counts:
    """Merge blocks incrementally, so memory scales with distinct keys rather than the number of map tasks."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_column(planes: list[bytes]) -> np.ndarray:
        dtype = np.min_scalar_type(256 ** len(planes) - 1)
        return sum(
            np.frombuffer(decompress(plane), np.uint8).astype(dtype) << 8 * n
            for n, plane in enumerate(planes)
        )

    def merge_parts(parts: list[Sequence[np.ndarray]]) -> Counts:
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        return Counts(columns[:n_key_columns], columns[n_key_columns:]).summed()

    parts, pending_rows = [np.zeros((n_key_columns + n_amount_columns, 1), np.uint8)], 0
    for block in blocks:
        columns = list(map(decode_column, block))
        columns[n_key_columns - 1] = downcast_unsigned(
            np.cumsum(columns[n_key_columns - 1], dtype=np.uint64)
        )
        parts.append(columns)
        pending_rows += len(columns[0])
        if pending_rows >= _ROWS_PER_MERGE:
            keys, amounts = merge_parts(parts)
            parts, pending_rows = [[*keys, *amounts]], 0
    return merge_parts(parts)
