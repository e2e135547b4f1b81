"""Word shingle sets, bitmap signatures, and the candidate filtering and exact verification of similar pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazeline.llm.arrays import offsets, concat_ranges
from hazeline.llm.hashing import hash_windows, hash_words, mix

_MIN_BITMAP_BITS, _MAX_BITMAP_BITS = 2**7, 2**16


@dataclass(frozen=True)
class Similarity:
    """Match threshold: two texts' ``width``-word shingle sets need a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def holds(self, overlap: int, sizes: int) -> bool:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * overlap >= self.percent * (sizes - overlap)

    @property
    def min_overlap(self) -> str:
        """SQL for the minimum overlap that a set of ``size`` shingles must have with any matching set."""
        return f"(({self.percent} * size + 99) DIV 100)"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the number of hashes per text.

    A text with at least one word but fewer than ``width`` is padded to a single shingle.
    """
    word_hashes, counts = hash_words(texts)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets(counts)[1:], padding), 0)
    counts = counts + padding
    sizes = np.maximum(counts - width + 1, 0)
    shingles = mix(
        hash_windows(word_hashes, width)[concat_ranges(offsets(counts)[:-1], sizes)]
    ).view(np.int64)
    bounds = offsets(sizes)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.diff(unique_indices.searchsorted(bounds))


def compute_bitmap_signature(shingles: np.ndarray) -> bytes:
    """Compute an XOR bitmap signature, sized at two to four bits per shingle (Sandes et al., 2020).

    Each shingle flips one bit. Shared shingles flip the same bits, so the Hamming distance between two signatures is
    a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = min(
        max(2 << len(shingles).bit_length(), _MIN_BITMAP_BITS), _MAX_BITMAP_BITS
    )
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def find_candidate_pairs(
    members: pa.StructArray, is_diagonal: bool, similarity: Similarity
) -> np.ndarray:
    """Return the pairs of set ids in a tile that pass the size and bitmap filters, as an array of shape (2, n).

    Only members of different components are compared. In off-diagonal tiles, they must also be in different blocks.
    """
    set_ids, sizes, components, blocks = (
        members.field(name).to_numpy()
        for name in ("set_id", "size", "component", "block")
    )
    signatures = _fold_bitmaps(members.field("bitmap").to_pylist())
    should_compare = (components[:, None] < components) & (
        is_diagonal | (blocks[:, None] != blocks)
    )
    left, right = np.nonzero(should_compare)
    distances = np.concatenate(
        [np.zeros(0, np.int64), *_hamming_distances(signatures, left, right)]
    )
    total_sizes = sizes[left] + sizes[right]
    max_overlap = np.minimum(
        (total_sizes - distances) // 2, np.minimum(sizes[left], sizes[right])
    )
    return np.sort([set_ids[left], set_ids[right]], axis=0)[
        :, similarity.holds(max_overlap, total_sizes)
    ]


def _fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """Return the signatures as rows of 64-bit words, XOR-folding wider ones to the width of the narrowest."""
    width = min(map(len, bitmaps)) // 8
    chunks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width)
    return np.bitwise_xor.reduceat(
        chunks, offsets([len(bitmap) // (8 * width) for bitmap in bitmaps])[:-1]
    )


def _hamming_distances(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = _MAX_BITMAP_BITS // signatures.shape[1]
    for start in range(0, len(left), batch_size):
        diff_bits = (
            signatures[left[start : start + batch_size]]
            ^ signatures[right[start : start + batch_size]]
        )
        yield np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact intersection size of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
