"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class MatchingBlock(NamedTuple):
    """A run of ``size`` matching items, with its start positions in the later and earlier sequences."""

    later: int
    earlier: int
    size: int


def find_common_blocks(
    later: Sequence[Hashable], earlier: Sequence[Hashable]
) -> list[MatchingBlock]:
    """Return the sorted, non-overlapping blocks of ``later`` that match ``earlier``.

    Unique items in the same relative order are matched and extended into blocks, and the process repeats in the gaps
    between them. A gap with no match in its corresponding range is aligned with all of ``earlier`` to find moved blocks.
    """
    earlier_positions = defaultdict(list)
    for position, item in enumerate(earlier):
        earlier_positions[item].append(position)

    blocks, full_range = [], range(len(earlier))
    gaps = [(range(len(later)), full_range)]
    while gaps:
        later_range, earlier_range = gaps.pop()
        anchors = _find_anchors(later, earlier_positions, later_range, earlier_range)
        if not anchors:
            anchors = _find_anchors(later, earlier_positions, later_range, full_range)
            earlier_range = full_range
        for later_index, earlier_index in anchors:
            if later_index in later_range:
                block = _extend_match(
                    later, earlier, later_index, earlier_index, later_range
                )
                blocks.append(block)
                gaps.append(
                    (
                        range(later_range.start, block.later),
                        range(earlier_range.start, block.earlier),
                    )
                )
                later_range = range(block.later + block.size, later_range.stop)
                earlier_range = range(block.earlier + block.size, earlier_range.stop)
        if anchors:
            gaps.append((later_range, earlier_range))
    return sorted(blocks)


def _find_anchors(
    later: Sequence[Hashable],
    earlier_positions: dict[Hashable, list[int]],
    later_range: range,
    earlier_range: range,
) -> list[tuple[int, int]]:
    """Find the longest common subsequence of items unique in both ranges, falling back to the middle common item."""
    occurrences = Counter(later[later_range.start : later_range.stop])
    matches, unique_matches = [], []
    for later_index in later_range:
        positions = earlier_positions.get(later[later_index], ())
        start = bisect_left(positions, earlier_range.start)
        end = bisect_left(positions, earlier_range.stop)
        if start < end:
            matches.append((later_index, positions[start]))
            if end - start == occurrences[later[later_index]] == 1:
                unique_matches.append(matches[-1])
    return (
        sorted(_longest_increasing_subsequence(unique_matches))
        if unique_matches
        else matches[len(matches) // 2 :][:1]
    )


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Yield the longest subsequence increasing in the second element, in reverse, using patience sorting.

    Ties are broken by taking the middle candidate, which keeps the gaps balanced.
    """
    piles: list[list[tuple[int, int]]] = []
    predecessors = {}
    for pair in pairs:
        pile_index = bisect_left(piles, pair[1], key=lambda pile: pile[-1][1])
        predecessors[pair] = piles[pile_index - 1][-1] if pile_index else None
        if pile_index == len(piles):
            piles.append([])
        piles[pile_index].append(pair)
    pair = piles[-1][len(piles[-1]) // 2]
    while pair:
        yield pair
        pair = predecessors[pair]


def _extend_match(
    later: Sequence[Hashable],
    earlier: Sequence[Hashable],
    later_index: int,
    earlier_index: int,
    later_range: range,
) -> MatchingBlock:
    def matches_at(offset: int) -> bool:
        in_bounds = (
            later_index + offset in later_range
            and 0 <= earlier_index + offset < len(earlier)
        )
        return (
            in_bounds and later[later_index + offset] == earlier[earlier_index + offset]
        )

    start, end = 0, 1
    while matches_at(start - 1):
        start -= 1
    while matches_at(end):
        end += 1
    return MatchingBlock(later_index + start, earlier_index + start, end - start)
