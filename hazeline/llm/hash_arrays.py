"""Hash-to-count lookup tables, stored as sorted arrays in a shared directory and memory-mapped by workers.

On a mounted filesystem, workers write and memory-map the files directly. All other storage is accessed through
Spark, which writes the files and distributes a local copy to each executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from hazeline.llm.arrays import downcast_unsigned, positions_by_value
from hazeline.llm.hashing import hash_columns

# Size of each reader's shard cache. Shards are memory-mapped, so they allocate no memory of their own.
_MAX_MAPPED_SHARDS = 2**13


class _Shard(NamedTuple):
    """The entries of one shard, sorted by hash.

    Attributes:
        starts: Start offset for each hash prefix (the leading bits). About a dozen entries share a prefix.
        tails: Each entry's hash bits after the prefix: either the next 32 or all remaining bits.
        codes: Each entry's index into the dictionary of distinct count rows.
        counts: The dictionary in column-major order. Row 0 is all zeros.
    """

    starts: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's dictionary code, or 0 if absent, by binary search over entries with the same prefix."""
        prefixes, tails = _split_hashes(
            hashes, len(self.starts).bit_length() - 1, self.tails.dtype
        )
        low = self.starts[prefixes].astype(np.int64)
        end = self.starts[prefixes + 1].astype(np.int64)
        is_nonempty = low < end
        for power in reversed(range(int((end - low).max()).bit_length())):
            probe = np.minimum(low + 2**power, end - 1)
            low += (probe - low) * (self.tails.take(probe, mode="clip") <= tails)
        return self.codes.take(low, mode="clip") * (
            is_nonempty & (self.tails.take(low, mode="clip") == tails)
        )


def _split_hashes(
    hashes: np.ndarray, prefix_bits: int, tail_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    tails = (hashes << prefix_bits) >> (64 - 8 * tail_dtype.itemsize)
    return (hashes >> (64 - prefix_bits)).astype(np.int64), tails.astype(tail_dtype)


@dataclass(frozen=True)
class ShardedHashTable:
    """A table's location and shard layout. Each shard is a directory with one Arrow stream, written by one task.

    Lookups have a false positive rate of about 3e-9 when ``tail_bytes`` is 4 and are exact when it is 8.
    """

    folder: str
    name: str
    shards: int
    columns: int
    tail_bytes: int = 4

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's shard ID (hash modulo shard count). Floor division is faster than ``%`` in NumPy."""
        return hashes - hashes // self.shards * self.shards

    @property
    def is_mounted(self) -> bool:
        """Whether workers can open the directory as a local path."""
        return urlparse(self.folder).scheme in ("", "file")

    def locate(self, shard_id: int) -> Path:
        """Return the path of a shard's directory on a worker."""
        root = (
            unquote(urlparse(self.folder).path)
            if self.is_mounted
            else SparkFiles.getRootDirectory()
        )
        return Path(root, self.name, f"shard={shard_id}")

    def encode(self, hashes: np.ndarray, counts: Sequence[np.ndarray]) -> pa.Buffer:
        """Serialise a complete shard as an Arrow IPC stream."""
        order = np.argsort(hashes)
        prefix_bits = max(len(hashes).bit_length() - 4, 1)
        prefixes, tails = _split_hashes(
            hashes[order], prefix_bits, np.dtype(f"u{self.tail_bytes}")
        )
        row_hashes = hash_columns(counts)
        codes = np.unique(row_hashes).searchsorted(row_hashes)
        row_by_code = np.empty(codes.max() + 1, np.int64)
        row_by_code[codes] = np.arange(len(codes))
        dictionary = np.array(
            [np.insert(column[row_by_code], 0, 0) for column in counts]
        )
        starts = np.searchsorted(prefixes, np.arange(2**prefix_bits + 1))
        shard = _Shard(
            downcast_unsigned(starts),
            tails,
            downcast_unsigned(codes + 1)[order],
            dictionary.ravel(),
        )
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in shard],
            _Shard._fields,
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue()

    def write(self, shard_id: int, content: pa.Buffer) -> None:
        """Write a shard to a mounted directory. The write is atomic, so task retries are safe."""
        shard_dir = self.locate(shard_id)
        shard_dir.mkdir(parents=True, exist_ok=True)
        temp_path = shard_dir / f"_{uuid4().hex}"
        temp_path.write_bytes(content)
        temp_path.replace(shard_dir / "part.arrow")

    def upload(self, shards: DataFrame) -> None:
        """Write ``content`` through Spark, partitioned by ``shard``, then :meth:`distribute` the table.

        The text format writes the bytes unchanged. Its trailing newline comes after the Arrow end-of-stream marker.
        """
        writer = shards.selectExpr("shard", "string(content)").write.partitionBy(
            "shard"
        )
        writer.text(f"{unquote(self.folder)}/{self.name}", compression="none")
        self.distribute(shards.sparkSession)

    def distribute(self, spark: SparkSession) -> None:
        """Make the stored table available to all current and future executors. Its ``name`` must be unique."""
        if not self.is_mounted:
            spark.sparkContext.addFile(f"{self.folder}/{self.name}", recursive=True)


class HashTableReader:
    """Per-task reader for a sharded hash table."""

    def __init__(self, table: ShardedHashTable) -> None:
        self._table = table
        self._shard = lru_cache(_MAX_MAPPED_SHARDS)(self._open)

    def look_up(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return the counts for ``hashes`` as one array per table column, with zeros for missing hashes."""
        shard_counts = []
        gather_indices = np.empty(len(hashes), np.int64)
        offset = 0
        for shard_id, indices in positions_by_value(self._table.shard_of(hashes)):
            shard = self._shard(shard_id)
            shard_counts.append(
                self._distinct_rows(shard).take(shard.find(hashes[indices]), axis=1)
            )
            gather_indices[indices] = np.arange(offset, offset := offset + len(indices))
        return [
            np.concatenate(chunks).take(gather_indices) for chunks in zip(*shard_counts)
        ]

    def _distinct_rows(self, shard: _Shard) -> np.ndarray:
        return shard.counts.reshape(self._table.columns, -1)

    def first_counts(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values in a shard's first column and their frequencies. A value may appear more than once."""
        shard = self._shard(shard_id)
        values = self._distinct_rows(shard)[0].astype(np.int64)
        return values, np.bincount(shard.codes, minlength=len(values))

    def _open(self, shard_id: int) -> _Shard:
        [path] = self._table.locate(shard_id).glob("part*")
        with pa.memory_map(str(path)) as source:
            batch = pa.ipc.open_stream(source).read_next_batch()
        return _Shard(*(column.values.to_numpy() for column in batch.columns))
