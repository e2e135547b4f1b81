"""Bin packing on a length histogram, using exact fit first and best-fit decreasing for the remainder.

The histogram has one entry per possible length, so the cost depends on the capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, each holding one piece per entry in ``lengths``."""

    lengths: tuple[int, ...]
    copies: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every piece in ``histogram`` (length to count) exactly once."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    exact_patterns, residual = _pack_exact_fit(length_counts, capacity)
    return exact_patterns + _pack_best_fit(residual, capacity)


class _ComplementIndex:
    """An index from a target sum to one, two or three available piece lengths that add up to it.

    Entries are computed lazily and recomputed once their pieces are exhausted. Available counts only decrease, so
    failed searches are cached permanently.
    """

    def __init__(self, length_counts: np.ndarray) -> None:
        self._stock = length_counts
        self._entries: dict[tuple[int, int], tuple[int, ...] | None] = {}

    def find(self, gap: int) -> tuple[int, ...] | None:
        """Return the lengths of the fewest pieces (at most three) that fill ``gap`` exactly, or ``None``."""
        return self._entry(gap, 1) or self._entry(gap, 2) or self._entry(gap, 3)

    def _entry(self, total: int, num_pieces: int) -> tuple[int, ...] | None:
        entry = self._entries.get((total, num_pieces), ())
        if entry is not None and not (
            entry and _max_pattern_copies(entry, self._stock)
        ):
            entry = self._entries[total, num_pieces] = self._search(total, num_pieces)
        return entry

    def _search(self, total: int, num_pieces: int) -> tuple[int, ...] | None:
        """Find lengths that sum to ``total``, preferring similar lengths to save short pieces for small gaps."""
        if num_pieces == 1:
            return (total,) if self._stock[total] else None
        candidates = np.flatnonzero(self._stock[: total // num_pieces + 1])[::-1]
        if num_pieces == 2:
            candidates = candidates[self._stock[total - candidates] > 0]
        for length in candidates.tolist():
            complement = self._entry(total - length, num_pieces - 1)
            if complement and _max_pattern_copies((*complement, length), self._stock):
                return (*complement, length)
        return None


def _max_pattern_copies(lengths: tuple[int, ...], length_counts: np.ndarray) -> int:
    return min(
        int(length_counts[length]) // needed
        for length, needed in Counter(lengths).items()
    )


def _pack_exact_fit(
    length_counts: np.ndarray, capacity: int
) -> tuple[list[PackingPattern], np.ndarray]:
    """Build patterns from the longest piece and an exact complement, repeating each while enough pieces remain.

    While no complement exists, the longest piece that fits is added. Pieces from sequences that cannot be filled
    exactly are returned as the residual histogram.
    """
    patterns = []
    residual = np.zeros_like(length_counts)
    complements = _ComplementIndex(length_counts)
    while length_counts.any():
        lengths: tuple[int, ...] = ()
        gap = capacity
        while length_counts[: gap + 1].any():
            next_lengths = (lengths and complements.find(gap)) or (
                int(np.flatnonzero(length_counts[: gap + 1])[-1]),
            )
            np.subtract.at(length_counts, list(next_lengths), 1)
            lengths = lengths + next_lengths
            gap = gap - sum(next_lengths)
        extra_copies = _max_pattern_copies(lengths, length_counts)
        np.subtract.at(length_counts, list(lengths), extra_copies)
        if gap:
            np.add.at(residual, list(lengths), extra_copies + 1)
        else:
            patterns.append(PackingPattern(lengths, extra_copies + 1))
    return patterns, residual


def _pack_best_fit(length_counts: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Pack using best-fit decreasing, grouping identical sequences as ``(gap, lengths, copies)``."""
    bins_by_gap: list[tuple[int, tuple[int, ...], int]] = [
        (capacity, (), int(length_counts.sum()))
    ]
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        remaining = int(length_counts[length])
        while remaining:
            gap, lengths, copies = bins_by_gap.pop(bisect_left(bins_by_gap, (length,)))
            pieces_per_bin = min(gap // length, remaining)
            bins_used = min(copies, remaining // pieces_per_bin)
            insort(
                bins_by_gap,
                (
                    gap - pieces_per_bin * length,
                    lengths + (length,) * pieces_per_bin,
                    bins_used,
                ),
            )
            if copies > bins_used:
                insort(bins_by_gap, (gap, lengths, copies - bins_used))
            remaining -= bins_used * pieces_per_bin
    return [
        PackingPattern(lengths, copies) for _, lengths, copies in bins_by_gap if lengths
    ]
