"""Vectorised helpers for slicing, hashing and tokenising the byte buffers of Arrow text columns within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Process text in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def extend_hash(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Hash sequences by combining each prefix hash with the hash of the final item."""
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + item_hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and position within that segment."""
    segment_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - lengths_to_offsets(lengths)[segment_idx],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices of ``values`` delimited by ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = 2048
) -> Iterator[pa.Array]:
    """Yield one or more slices of about ``max_bytes``. Texts are never split, so a slice can exceed that size."""
    _, offsets = to_byte_buffer(texts)
    starts = find_run_starts(
        offsets[:-1] // max_bytes, np.arange(len(texts)) // max_rows
    )
    for start, end in pairwise([0, *starts[1:], len(texts)]):
        yield texts[start:end]


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset from 0 to ``len(data)`` inclusive as a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``. Slices must be non-empty."""
    lengths = ends - starts
    num_blocks = (lengths + 7) >> 3
    slice_idx, block_idx = expand_segment_indices(num_blocks)
    block_starts = starts[slice_idx] + 8 * block_idx
    blocks = (
        sliding_uint64(data)[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(ends[slice_idx] - block_starts, 8)]
    )
    sums = np.add.reduceat(
        mix64(blocks + (block_idx + 1).view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(num_blocks)[:-1],
    )
    return sums + lengths.view(np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased, whitespace-delimited words in order, and each text's word count."""
    data, offsets = to_byte_buffer(texts)
    in_word = (data != 32) & (data - 9 > 4)
    curr_in_word = np.append(in_word, False)
    prev_in_word = np.append(False, in_word)
    is_boundary = curr_in_word != prev_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(curr_in_word & is_boundary)
    ends = np.flatnonzero(prev_in_word & is_boundary)
    lowercased = data | (data - 65 < 26).view(np.uint8) << 5
    return hash_slices(lowercased, starts, ends), np.diff(
        np.searchsorted(starts, offsets)
    )
