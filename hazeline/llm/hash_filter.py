"""A size-bounded, single-hash Bloom filter that avoids shuffling rows with no match in a join.

It has no false negatives, and few false positives until it saturates at hundreds of millions of keys. An exact join
always follows, so saturation only loses the shuffle savings and never affects correctness.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.tasks import ship_library

_BITS_PER_MEMBER, _MAX_BITS = 256, 2**28


class HashFilter:
    """Membership filter over a materialised table's 64-bit hashes, broadcast as a bitmap of at most 32 MB."""

    def __init__(self, table: DataFrame, hashes: Column) -> None:
        self._mask = min(_BITS_PER_MEMBER << table.count().bit_length(), _MAX_BITS) - 1
        bits_by_word = table.select(hashes.bitwiseAND(self._mask).alias("bit")).groupBy(
            F.shiftright("bit", 6)
        )
        word_indices, words = (
            bits_by_word.agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
            .toArrow()
            .columns
        )
        bitmap = np.zeros(self._mask // 64 + 1, "<i8")
        bitmap[word_indices.to_numpy()] = words.to_numpy()
        self._bitmap = table.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false only for hashes that are definitely not in the table."""
        bit_indices = hashes.view(np.int64) & self._mask
        return (
            self._bitmap.value[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)
        ) & 1 > 0


def might_join(table: DataFrame, join_key: str) -> Column:
    """Return a predicate that is false only if a row's ``join_key`` is definitely not in the materialised ``table``."""
    ship_library(table.sparkSession)
    hash_filter = HashFilter(table, F.xxhash64(join_key))

    def probe_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(hash_filter.might_contain(hashes.to_numpy()))

    return F.arrow_udf(probe_filter, "boolean")(F.xxhash64(join_key))
