"""Deep-shallow suffix sorting within a single batch.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm" (2004). Multikey
quicksort is fast when suffixes differ early but slow when they share long prefixes, so it stops at a shallow depth.
Each group that is still tied is sorted with a blind trie, which reads a suffix's bytes only once.
"""

from collections.abc import Iterator

import numpy as np

from wattvane.llm.buffers import sliding_uint64, expand_segment_indices

SHALLOW_DEPTH = 28

# Each quicksort key packs seven bytes and a count of how many are valid, so that a prefix sorts first.
_BYTES_PER_PASS = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(_BYTES_PER_PASS + 1)],
    np.uint64,
)


def suffix_array(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Return the indices that sort the suffixes ``data[start:end]`` lexicographically."""
    order, tied_groups = _multikey_quicksort(data, starts, ends, shallow_depth)
    text, order, starts, ends = (
        data.tobytes(),
        order.tolist(),
        starts.tolist(),
        ends.tolist(),
    )
    for group_start, size, depth in tied_groups:
        members = order[group_start : group_start + size]
        trie = BlindTrie(
            [text[starts[member] + depth : ends[member]] for member in members]
        )
        order[group_start : group_start + size] = [members[index] for index in trie]
    return np.array(order, np.int64)


def lcp_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Given sorted suffixes, return each one's longest common prefix length with its predecessor (0 for the first)."""
    words = sliding_uint64(data)
    lengths = ends - starts
    max_lcp = np.minimum(lengths, np.append(0, lengths[:-1]))
    lcp = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(max_lcp)
    while len(active):
        depth = lcp[active]
        diff_bits = words[starts[active] + depth] ^ words[starts[active - 1] + depth]
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        active = active[(diff_bits == 0) & (depth + 8 < max_lcp[active])]
    return np.minimum(lcp, max_lcp)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_depth: int
) -> tuple[np.ndarray, list[list[int]]]:
    """Return the sort order up to ``max_depth`` and the ``group_start, size, depth`` of each group still tied.

    Each pass does a three-way partition of every unsorted group; the partition equal to the pivot advances to the
    next key.
    """
    words = sliding_uint64(data, ">")
    order = np.arange(len(starts))
    tied_groups = []
    groups = np.array(
        [[0, len(starts), 0]] if len(starts) > 1 else [], np.int64
    ).reshape(-1, 3)
    rng = np.random.default_rng(0)
    while len(groups):
        group_start, size, depth = groups.T
        group_ids, index_in_group = expand_segment_indices(size)
        slots = group_start[group_ids] + index_in_group
        pos = starts[order[slots]] + depth[group_ids]
        n_valid_bytes = np.minimum(ends[order[slots]] - pos, _BYTES_PER_PASS)
        sort_keys = words[pos] & _HIGH_BYTE_MASKS[n_valid_bytes] | n_valid_bytes.view(
            np.uint64
        )
        pivots = sort_keys[np.cumsum(size) - size + rng.integers(size)]
        partition_ids = (
            3 * group_ids
            + (sort_keys >= pivots[group_ids])
            + (sort_keys > pivots[group_ids])
        )
        order[slots] = order[slots[np.argsort(partition_ids, kind="stable")]]

        sizes = np.bincount(partition_ids, minlength=3 * len(groups)).reshape(-1, 3)
        partition_starts = group_start[:, None] + np.cumsum(sizes, axis=1) - sizes
        sizes[pivots & np.uint64(0xFF) < _BYTES_PER_PASS, 1] = 0
        groups = np.stack(
            [partition_starts, sizes, depth[:, None] + [0, _BYTES_PER_PASS, 0]], axis=-1
        )[sizes > 1]
        is_deep = groups[:, 2] >= max_depth
        tied_groups += groups[is_deep].tolist()
        groups = groups[~is_deep]
    return order, tied_groups


class BlindTrie:
    """A compressed trie whose edges store only their first byte. Iteration yields string indices in sorted order.

    An internal node is ``(depth, children)`` and a leaf is a list of the indices of equal strings.
    """

    def __init__(self, strings: list[bytes]):
        self._strings, self._top = strings, {b"": [0]}
        for index in range(1, len(strings)):
            self._insert(index)

    def _insert(self, index: int) -> None:
        """Insert a string. Descending without checking skipped bytes finds the leaf with the longest common prefix."""
        string = self._strings[index]
        node = self._top[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        best_match = self._strings[node[0]]
        if string == best_match:
            node.append(index)
            return

        lcp = _common_prefix_length(string, best_match)
        parent, edge = self._top, b""
        while isinstance(node := parent[edge], tuple) and node[0] < lcp:
            parent = node[1]
            edge = string[node[0] : node[0] + 1]
        if isinstance(node, list) or node[0] > lcp:
            node = parent[edge] = (lcp, {best_match[lcp : lcp + 1]: node})
        node[1][string[lcp : lcp + 1]] = [index]

    def __iter__(self) -> Iterator[int]:
        stack = [self._top[b""]]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                yield from node
            else:
                stack += [node[1][edge] for edge in sorted(node[1], reverse=True)]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
