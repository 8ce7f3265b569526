"""Find long repeated substrings by sampling anchor positions and sorting only the suffixes that start there.

A *window* is a substring of the minimum repeat length. Its *seed* (minimizer) is the shorter, fixed-length substring
with the smallest hash, and its *anchor* is the seed's position (Schleimer et al., "Winnowing", 2003). Identical
windows have the same anchor offset, so comparing the text around anchors finds every repeat. Consecutive windows
usually share an anchor; the byte range they cover is a *segment*.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wattvane.llm.buffers import GOLDEN_RATIO_64, find_run_starts
from wattvane.llm.suffix_sort import lcp_array, suffix_array

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Segment byte positions and seed hashes. ``is_repeat`` flags known repeats, which need no suffix sorting."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    seed: np.ndarray
    is_repeat: np.ndarray


def seed_length(window: int) -> int:
    """Return the largest power of two that is at most a third of the window length, with a minimum of 1."""
    return 1 << max(window // 3, 1).bit_length() - 1


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Segments]:
    """Yield batches of segments for the texts delimited by ``offsets``. Windows never cross text boundaries."""
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[base : base + _WINDOWS_PER_BATCH + window - 1], seed_length(window)
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minima(packed_keys, window - seed_length(window) + 1)

        bounds = np.concatenate([offsets, offsets - window + 1]) - base
        run_starts = np.union1d(
            find_run_starts(minimizers),
            bounds[(bounds > 0) & (bounds < len(minimizers))],
        )
        start = base + run_starts
        end = base + np.append(run_starts[1:], len(minimizers)) + window - 1
        text_idx = np.searchsorted(offsets, start, side="right") - 1
        in_text = end <= offsets[text_idx + 1]
        anchor = (minimizers[run_starts[in_text]] & _POSITION_MASK).view(np.int64)
        segments = Segments(
            start[in_text],
            end[in_text],
            base + anchor,
            hashes[anchor],
            np.zeros(len(anchor), bool),
        )
        yield _collapse_periodic_segments(data, segments, offsets[text_idx[in_text]])


def find_repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of segments sharing a window with another segment, and each repeated range's start and end.

    Builds one suffix array over the text starting at each anchor and another over the reversed text ending there.
    Two windows that start ``lookback`` bytes before their anchors are equal if they share a longest common prefix
    (LCP) interval of ``window - lookback`` bytes in the forward array and ``lookback`` bytes in the backward array.
    """
    starts, ends = offsets[:-1], offsets[1:]
    forward = _SuffixArray(data, starts + anchors, ends)
    backward = _SuffixArray(
        data[::-1], len(data) - starts - anchors, len(data) - starts
    )
    min_lookback = window - forward.reach
    max_lookback = backward.reach

    first_match = np.full(len(starts), -1)
    last_match = np.full(len(starts), -1)
    for lookback in range(max_lookback.max(initial=-1), -1, -1):
        candidates = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        if len(candidates) > 1:
            keys = forward.intervals(window - lookback, candidates) * (
                len(starts) + 1
            ) + backward.intervals(lookback, candidates)
            _, group_idx, group_sizes = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            repeated = candidates[group_sizes[group_idx] > 1]
            last_match[repeated] = anchors[repeated] - lookback
            first_match[repeated] = np.where(
                first_match[repeated] < 0, last_match[repeated], first_match[repeated]
            )
    matched_idx = np.flatnonzero(first_match >= 0)
    return matched_idx, first_match[matched_idx], last_match[matched_idx] + window


class _SuffixArray:
    """A sparse suffix array. ``reach`` holds each suffix's maximum LCP length with any other suffix."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        order = suffix_array(data, starts, ends)
        self._rank = np.argsort(order)
        self._common = lcp_array(data, starts[order], ends[order])
        self.reach = np.maximum(self._common, np.append(self._common[1:], 0))[
            self._rank
        ]

    def intervals(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Return the given suffixes' LCP interval ids. Suffixes with the same first ``length`` bytes share an id."""
        return np.cumsum(self._common < length)[self._rank[indices]]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (a power of two) by combining the hashes of its halves."""
    hashes = (data + np.uint64(1)) * GOLDEN_RATIO_64
    half = 1
    while half < length:
        combined = hashes[:-half] >> np.uint64(29)
        combined ^= hashes[:-half]
        combined *= GOLDEN_RATIO_64
        combined += hashes[half:]
        hashes, half = combined, 2 * half
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _collapse_periodic_segments(
    data: np.ndarray, segments: Segments, text_starts: np.ndarray
) -> Segments:
    """Merge segments that repeat the preceding text into one repeat, as periodic text has an anchor per period."""
    period = np.diff(segments.anchor, prepend=0)
    is_candidate = (
        (segments.seed == np.roll(segments.seed, 1))
        & (period > 0)
        & (segments.start - period >= text_starts)
    )
    keep_mask = np.ones(len(period), bool)
    if is_candidate.any():
        for run_start, run_end in pairwise(
            [*find_run_starts(period * is_candidate, text_starts), len(period)]
        ):
            if is_candidate[run_start]:
                start = segments.start[run_start]
                end = segments.end[run_end - 1]
                shift = period[run_start]
                mismatches = start + np.flatnonzero(
                    data[start:end] != data[start - shift : end - shift]
                )
                match_end = run_start + np.searchsorted(
                    segments.end[run_start:run_end],
                    mismatches.min(initial=end),
                    side="right",
                )
                if match_end > run_start:
                    segments.start[run_start], segments.end[run_start] = (
                        start - shift,
                        segments.end[match_end - 1],
                    )
                    (
                        segments.is_repeat[run_start],
                        keep_mask[run_start + 1 : match_end],
                    ) = (True, False)
    return Segments(*(column[keep_mask] for column in segments))
