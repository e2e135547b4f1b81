"""Per-worker cache of token ids for short text chunks.

Entries are stored in flat arrays, which use a fraction of the memory of a dict and support vectorized lookups. Each
hash lookup is verified against the stored text, so a collision causes a cache miss and never returns a wrong id.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.arrays import offsets, concat_ranges, row_sums
from hazeline.llm.hashing import mix, utf8_bytes

_MAX_CHUNK_BYTES, _MAX_PACKED_BYTES = 32, 64


class TokenCache:
    """Cache of packed token ids for up to ``capacity`` chunks. An entry uses about 50 bytes, and at most 116."""

    def __init__(self, capacity: int = 650_000) -> None:
        self._capacity = capacity
        self._chunks = _ByteColumn(capacity, _MAX_CHUNK_BYTES)
        self._packed = _ByteColumn(capacity, _MAX_PACKED_BYTES)
        # Hashes in ascending order, and the entry index for each.
        self._hashes = np.empty(0, np.int64)
        self._entries = np.empty(0, np.int32)

    def get(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids for each chunk, or null on a cache miss."""
        size = len(self._entries)
        if not size:
            return pa.nulls(len(chunks), pa.binary())
        hashes = _hash(chunks)
        entries = np.empty(len(chunks), np.int32)
        order = np.argsort(hashes)
        entries[order] = self._entries.take(
            self._hashes.searchsorted(hashes[order]), mode="clip"
        )
        is_cached = pc.equal(
            self._chunks.first(size).take(entries), chunks.cast(pa.binary())
        )
        return self._packed.first(size).take(pc.if_else(is_cached, entries, None))

    def add(self, chunks: pa.Array, packed_ids: Sequence[bytes]) -> None:
        """Cache the chunks that are within the size limits, up to the remaining capacity."""
        if len(self._entries) == self._capacity:
            # Evict the newest quarter of the entries, since frequent words tend to be cached first.
            keep_mask = self._entries < self._capacity * 3 // 4
            self._hashes, self._entries = (
                self._hashes[keep_mask],
                self._entries[keep_mask],
            )
        size = len(self._entries)
        fits = (pc.binary_length(chunks).to_numpy() <= _MAX_CHUNK_BYTES) & (
            _lengths(packed_ids) <= _MAX_PACKED_BYTES
        )
        fits &= np.cumsum(fits) <= self._capacity - size
        if not fits.any():
            return
        chunks = chunks.filter(fits)
        self._chunks.write(
            size, chunks.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        self._packed.write(size, list(compress(packed_ids, fits)))
        hashes = _hash(chunks)
        order = np.argsort(hashes)
        insert_positions = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._entries = np.insert(self._entries, insert_positions, size + order)


class _ByteColumn:
    """Byte strings stored contiguously in one buffer. Only the written portion uses physical memory."""

    def __init__(self, capacity: int, max_bytes: int) -> None:
        self._content = np.zeros(capacity * max_bytes, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int32)

    def write(self, start: int, values: Sequence[bytes]) -> None:
        value_offsets = self._bounds[start] + offsets(_lengths(values))
        self._bounds[start : start + len(value_offsets)] = value_offsets
        self._content[value_offsets[0] : value_offsets[-1]] = np.frombuffer(
            b"".join(values), np.uint8
        )

    def first(self, count: int) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), count, buffers)


def _lengths(values: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, values), np.int64, len(values))


def _hash(chunks: pa.Array) -> np.ndarray:
    """Hash each chunk by summing the hashes of its (position, byte) pairs."""
    data, chunk_offsets = utf8_bytes(chunks)
    lengths = np.diff(chunk_offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
    return row_sums(mix(positions << 8 | data).view(np.int64), lengths)
