"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]
Block = tuple[int, int, int]


def find_copied_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Block]:
    """Like ``find_common_blocks``, but also finds blocks that are reordered or repeated in ``left``.

    A single alignment preserves order on both sides, so unmatched ranges of ``left`` are realigned against all of
    ``right``. Each block is extended as far as the sequences match, so adjacent blocks may overlap.
    """
    copied_blocks = []
    gaps = [(0, len(left))]
    right_items = set(right)
    while gaps:
        start, end = gaps.pop()
        if right_items.isdisjoint(left[start:end]):
            continue
        aligned = find_common_blocks(left[start:end], right)
        blocks = sorted(
            {
                _extend_block(left, right, start + left_start, right_start, length)
                for left_start, right_start, length in aligned
            }
        )
        copied_blocks += blocks
        for left_start, _, length in blocks:
            gaps.append((start, left_start))
            start = max(start, left_start + length)
        gaps.append((start, end))
    return sorted(copied_blocks)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Block]:
    """Return ``(left_start, right_start, length)`` for each maximal block of consecutive aligned items, in order."""
    indexed_matches = enumerate(align(left, right))
    runs = (
        list(run)
        for _, run in groupby(
            indexed_matches,
            lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
        )
    )
    return [(*run[0][1], len(run)) for run in runs]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching items, in increasing order on both sides.

    The common prefix and suffix are matched first. The longest increasing subsequence of unique items then anchors
    the remainder, and the gaps between anchors are aligned the same way. A gap with no unique common items is
    anchored on the first occurrence of each item.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue

        left_index, right_index = _index_positions(
            left, left_start, left_end
        ), _index_positions(right, right_start, right_end)
        shared = [
            (positions, right_index[item])
            for item, positions in left_index.items()
            if item in right_index
        ]
        unique = [
            (left_pos, right_pos)
            for left_pos, right_pos in shared
            if len(left_pos) == len(right_pos) == 1
        ]
        anchors = _longest_increasing_subsequence(
            [(left_pos[0], right_pos[0]) for left_pos, right_pos in unique or shared]
        )
        if anchors:
            matches += anchors
            boundaries = [
                (left_start - 1, right_start - 1),
                *anchors,
                (left_end, right_end),
            ]
            gaps += [
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in pairwise(boundaries)
            ]
    return sorted(matches)


def _extend_block(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_start: int,
    right_start: int,
    length: int,
) -> Block:
    while left_start and right_start and left[left_start - 1] == right[right_start - 1]:
        left_start = left_start - 1
        right_start = right_start - 1
        length = length + 1
    while (
        left_start + length < len(left)
        and right_start + length < len(right)
        and left[left_start + length] == right[right_start + length]
    ):
        length += 1
    return left_start, right_start, length


def _index_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = {}
    for i in range(start, end):
        positions.setdefault(items[i], []).append(i)
    return positions


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
