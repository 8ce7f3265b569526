"""SetSketch with one-byte registers, for estimating set cardinality and Jaccard similarity.

Based on Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021). Each element generates an ascending
sequence of exponentially spaced points, which are assigned to registers. A register stores its minimum point, quantised
to an integer on a negative log scale. The sketch of a union is therefore the register-wise maximum, and the probability
that two sets have the same value in a register is at least their Jaccard similarity.
"""

import numpy as np

from wattvane.llm.buffers import GOLDEN_RATIO_64, mix64, expand_segment_indices

NUM_REGISTERS = 252
BASE = 1.2
RATE = 20.0

_POINTS_PER_BATCH = 1 << 16
_REGISTER_BITS = 24
_GRID = np.linspace(0, 1, 101)


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes, delimited by ``offsets``. An empty set yields zeros.

    An element stops drawing points once they exceed all of its set's minima, so in a large set most draw only one.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids, _ = expand_segment_indices(np.diff(offsets))
    last_point, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        count = max(min(_POINTS_PER_BATCH // len(elements), n_drawn), 1)
        bits = mix64(
            elements
            + np.arange(n_drawn + 1, n_drawn + count + 1, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        points = -np.log(
            ((bits >> _REGISTER_BITS).view(np.int64) + 0.5)
            / 2.0 ** (64 - _REGISTER_BITS)
        )
        points[0] += last_point
        np.cumsum(points, axis=0, out=points)
        register = (
            bits.view(np.int64) & (1 << _REGISTER_BITS) - 1
        ) * NUM_REGISTERS >> _REGISTER_BITS
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * NUM_REGISTERS + register).ravel(),
            points.ravel(),
        )

        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_point = points[-1, active]
        n_drawn = n_drawn + count
    return (
        np.floor(1 - np.log(minima / (NUM_REGISTERS * RATE)) / np.log(BASE))
        .clip(0, 255)
        .astype(np.uint8)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def estimate_size(registers: np.ndarray) -> np.ndarray:
    return (
        NUM_REGISTERS
        * (1 - 1 / BASE)
        / (RATE * np.log(BASE) * (BASE ** -registers.astype(float)).sum(axis=-1))
    )


class JointEstimate:
    """Maximum-likelihood Jaccard similarities between one set and several others, given their registers and sizes."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = (registers > other_registers).sum(axis=1, keepdims=True)
        self._less = (registers < other_registers).sum(axis=1, keepdims=True)
        self._share = (size / (size + other_sizes))[:, None]
        self._most = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
            :, None
        ]
        log_likelihoods = self._log_likelihood(self._most * _GRID)
        self._best = log_likelihoods.max(axis=1)
        self.similarity = self._most[:, 0] * _GRID[log_likelihoods.argmax(axis=1)]

    def evidence_against(self, threshold: float) -> np.ndarray:
        """Return the log-likelihood ratio of the estimate versus a similarity of at least ``threshold``."""
        threshold_log_likelihood = self._log_likelihood(
            np.minimum(self._most, threshold)
        )[:, 0]
        return np.where(
            self.similarity >= threshold, 0.0, self._best - threshold_log_likelihood
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        p_greater = _prob_register_greater(self._share - (1 - self._share) * similarity)
        p_less = _prob_register_greater(1 - self._share - self._share * similarity)
        n_equal = NUM_REGISTERS - self._greater - self._less
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + n_equal * np.log1p(-p_greater - p_less)
        )


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register exceeds the other's, given its exclusive fraction of the union."""
    return -np.log1p(-exclusive_fraction.clip(min=1e-12) * (1 - 1 / BASE)) / np.log(
        BASE
    )
