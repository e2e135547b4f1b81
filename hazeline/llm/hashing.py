"""Vectorised 64-bit hashing of words and word n-grams.

Words are delimited by ASCII whitespace. Equal hashes are assumed to mean equal content: the collision probability
for a given pair of distinct strings is about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.arrays import concat_ranges, row_sums

# Constants from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned integers."""
    mixed = values + _STEP
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row from equal-length unsigned integer columns. Column order matters."""
    return _combine_hashes(map(mix, columns))


def hash_windows(items: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items as in :func:`hash_columns`, indexed by start position."""
    mixed = mix(items)
    num_windows = max(len(items) - width + 1, 0)
    return _combine_hashes(
        mixed[offset : offset + num_windows] for offset in range(width)
    )


def _combine_hashes(mixed_columns: Iterator[np.ndarray]) -> np.ndarray:
    hashes = next(mixed_columns).copy()
    for column in mixed_columns:
        hashes *= _STEP
        hashes += column
    return hashes


def utf8_bytes(texts: pa.Array, ending: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Append ``ending`` to each text and return the concatenated bytes and offsets. Nulls are treated as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), ending, ""
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the word count of each text."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts), ending=" ")
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return _hash_spans(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte strings in 8-byte chunks. Most words fit in a single chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            mix(uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    num_extra = (sizes[long_idx] - 1) // 8
    consumed = 8 * concat_ranges(1, num_extra)
    tails = hash_chunks(
        np.repeat(starts[long_idx], num_extra) + consumed,
        np.repeat(sizes[long_idx], num_extra) - consumed,
    )
    hashes[long_idx] += row_sums(tails, num_extra)
    return hashes
