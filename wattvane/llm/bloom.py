"""A log-frequency Bloom filter that stores approximate counts of 64-bit keys in a few bytes per key.

Based on Talbot and Osborne, "Smoothed Bloom filter language models" (2007). Each count is quantised to a logarithmic
level, and the events (key, 1) to (key, level) are inserted. A lookup probes successive levels until the first miss,
so it can overestimate but never underestimate. All bits of an event are stored in one 64-bit word, so each probe
needs a single memory access. Keys are partitioned into shards, each sized for its own event count.
"""

import numpy as np

from wattvane.llm.buffers import GOLDEN_RATIO_64, mix64, expand_segment_indices

# Gives a false positive rate of about 1 in 250.
BITS_PER_EVENT = 16
# Each event sets six bits, using three entries from a lookup table of all bit pairs.
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_PAIRS = np.bitwise_or.outer(_BITS, _BITS).ravel()

# Minimum count for each level: 1, 2, 3, 4, 6, 8, 12, 18 and so on.
_THRESHOLDS = np.unique(np.ceil(1.5 ** np.arange(100))).astype(np.int64)
_TYPICAL_COUNTS = np.concatenate(
    [[0.0], np.sqrt(_THRESHOLDS[:-1] * (_THRESHOLDS[1:] - 1.0)), _THRESHOLDS[-1:]]
)
_LEVEL_SALTS = mix64(
    np.arange(1, len(_THRESHOLDS) + 1, dtype=np.uint64) * GOLDEN_RATIO_64
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_THRESHOLDS, counts, side="right")


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of its bounds."""
    return _TYPICAL_COUNTS[levels]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys produce sorted shard ids."""
    return _scale_hashes_to_range(keys, np.uint64(num_shards))


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's bit array, as 64-bit words, from keys and their counts."""
    key_idx, level_idx = expand_segment_indices(quantize_counts(counts))
    words = np.zeros(len(key_idx) * BITS_PER_EVENT // 64 + 1, np.uint64)
    word_idx, masks = _locate_event_bits(
        keys[key_idx], _LEVEL_SALTS[level_idx], np.uint64(len(words))
    )
    np.bitwise_or.at(words, word_idx, masks)
    return words


def probe(words: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level, or 0 if absent. ``offsets`` marks the shard boundaries in ``words``."""
    shard_ids = assign_shards(keys, len(offsets) - 1)
    starts, sizes = offsets[shard_ids], np.diff(offsets).view(np.uint64)[shard_ids]
    levels, active_idx = np.zeros(len(keys), np.int8), np.arange(len(keys))
    for level, salt in enumerate(_LEVEL_SALTS, start=1):
        word_idx, masks = _locate_event_bits(keys, salt, sizes)
        hits = np.flatnonzero(words.take(starts + word_idx) & masks == masks)
        if not len(hits):
            break
        active_idx, keys, starts, sizes = (
            column.take(hits) for column in (active_idx, keys, starts, sizes)
        )
        levels[active_idx] = level
    return levels


def _locate_event_bits(
    keys: np.ndarray, salts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's word index within its shard and its bitmask for that word."""
    hashes = mix64(keys ^ salts)
    mask1, mask2, mask3 = (
        _BIT_PAIRS.take(hashes.view(np.int64) >> shift & 0xFFF) for shift in (0, 12, 24)
    )
    return (
        _scale_hashes_to_range(hashes * GOLDEN_RATIO_64, sizes),
        mask1 | mask2 | mask3,
    )


def _scale_hashes_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * sizes >> 32).view(np.int64)
