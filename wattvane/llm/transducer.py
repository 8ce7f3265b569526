"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

BPE has a useful property: if a string's tokenisation has a boundary at some position, the tokens before it are the
tokenisation of that prefix alone. The encoder can therefore track one candidate for each possible start position of
the current token, along with the preceding tokens. A candidate is pruned when its bytes are not a prefix of any token.
Tokens shared by all candidates are final and are emitted, so the lookahead depends on the vocabulary rather than the
input (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each set of candidates is one state of the
deterministic transducer, keyed by the bytes that have been read but not yet emitted.
"""

from array import array
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa

from wattvane.llm.buffers import as_lists, to_byte_buffer, expand_segment_indices

# The state cache is cleared once it exceeds this many transitions (about 150 MB).
MAX_TRANSITIONS = 500_000

_BYTES_AT_ONCE = 1 << 19
# Use the vectorised path while at least this many strings are unfinished. Below that, a scalar loop is faster.
_MIN_VECTORIZED_BATCH = 64

Tokens = tuple[int, ...]
# A candidate tokenisation: the unfinished token's start offset in the pending bytes, and the preceding tokens.
Guess = tuple[int, Tokens]


class MergeTransducer:
    """Single-pass, left-to-right BPE encoder, equivalent to repeatedly merging the leftmost lowest-rank pair.

    States and arcs are integer ids, and state 0 is the start state. An arc's label packs its source state and input
    byte. Each arc emits zero or more tokens, and each state has a final output that is emitted if the input ends there.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._forget()

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each string. State is carried over when a string spans a chunk boundary."""
        data, offsets = to_byte_buffer(strings)
        tokens = [np.empty(0, np.int32)]
        token_offsets = np.zeros_like(offsets)
        n_tokens = 0
        state = 0
        for chunk_start in range(0, len(data), _BYTES_AT_ONCE):
            if self.transitions > self._max_transitions:
                saved_state = self._pending[state], self._guesses[state]
                self._forget()
                state = self._state(*saved_state)
            chunk = data[chunk_start : chunk_start + _BYTES_AT_ONCE]
            end_slice = slice(
                *np.searchsorted(
                    offsets, [chunk_start, chunk_start + len(chunk)], side="right"
                )
            )
            emitted, ends, state = self._transduce(
                chunk, offsets[end_slice] - chunk_start, state
            )
            tokens.append(emitted)
            token_offsets[end_slice], n_tokens = n_tokens + ends, n_tokens + len(
                emitted
            )
        return as_lists(np.concatenate(tokens), token_offsets)

    @property
    def transitions(self) -> int:
        return len(self._targets)

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._pending))

    def _transduce(
        self, data: np.ndarray, ends: np.ndarray, state: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a chunk's tokens, the token offset of each string boundary in ``ends``, and the last state."""
        arcs, states = self._walk(data, np.concatenate([[0], ends, [len(data)]]), state)
        outputs = np.insert(
            np.asarray(self._arc_outputs)[arcs],
            ends,
            np.asarray(self._final_outputs)[states[:-1]],
        )
        sizes = np.diff(self._output_bounds)[outputs]
        output_index, token_index = expand_segment_indices(sizes)
        tokens = np.asarray(self._output_tokens)[
            np.asarray(self._output_bounds)[outputs[output_index]] + token_index
        ]
        return tokens, np.cumsum(sizes)[ends + np.arange(len(ends))], states[-1]

    def _walk(
        self, data: np.ndarray, offsets: np.ndarray, initial_state: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc taken for each byte and the final state of each string."""
        arcs = np.empty(len(data), np.int64)
        states = np.zeros(len(offsets) - 1, np.int64)
        states[0] = initial_state
        label_index = pd.Index(np.array(self._labels))
        lengths = np.diff(offsets)

        @cache
        def get_or_create_arc(label: int) -> int:
            return (
                label_index.get_loc(label)
                if label in label_index
                else self._new_arc(label)
            )

        active, step = np.flatnonzero(lengths), 0
        while len(active) >= _MIN_VECTORIZED_BATCH:
            pos = offsets[active] + step
            labels = states[active] << 8 | data[pos]
            arc_ids = label_index.get_indexer(labels)
            arc_ids[arc_ids < 0] = [
                get_or_create_arc(label) for label in labels[arc_ids < 0].tolist()
            ]
            arcs[pos], states[active], step = (
                arc_ids,
                np.asarray(self._targets)[arc_ids],
                step + 1,
            )
            active = active[lengths[active] > step]
        for string_id in active:
            state = int(states[string_id])
            start = offsets[string_id] + step
            for pos, byte in enumerate(
                data[start : offsets[string_id + 1]].tobytes(), start
            ):
                arcs[pos] = arc = get_or_create_arc(state << 8 | byte)
                state = self._targets[arc]
            states[string_id] = state
        return arcs, states

    def _forget(self) -> None:
        self._states: dict[bytes, int] = {}
        self._pending, self._guesses, self._final_outputs = [], [], array("i")
        self._labels, self._targets, self._arc_outputs = (
            array("q"),
            array("i"),
            array("i"),
        )
        self._outputs: dict[Tokens, int] = {}
        self._output_tokens, self._output_bounds = array("i"), array("q", [0])
        self._interned: dict[Guess, Guess] = {}
        self._state(b"", [(0, ())])

    def _output(self, tokens: Tokens) -> int:
        if tokens not in self._outputs:
            self._outputs[tokens] = len(self._outputs)
            self._output_tokens.extend(tokens)
            self._output_bounds.append(len(self._output_tokens))
        return self._outputs[tokens]

    def _state(self, pending: bytes, candidates: Sequence[Guess]) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._states)
            self._pending.append(pending)
            self._guesses.append(
                tuple(
                    self._interned.setdefault(candidate, candidate)
                    for candidate in candidates
                )
            )
            self._final_outputs.append(self._output(candidates[-1][1]))
        return self._states[pending]

    def _new_arc(self, label: int) -> int:
        target, emitted = self._determinise(*divmod(label, 256))
        self._labels.append(label)
        self._targets.append(target)
        self._arc_outputs.append(self._output(emitted))
        return len(self._labels) - 1

    def _determinise(self, state: int, byte: int) -> tuple[int, Tokens]:
        """Return the next state after reading ``byte`` and the tokens that become final."""
        pending = self._pending[state] + bytes((byte,))
        candidates = [
            candidate
            for candidate in self._guesses[state]
            if pending[candidate[0] :] in self._beginnings
        ]
        candidates.append((len(pending), self._tokens_if_ended(pending, candidates)))
        if emitted := candidates[0][1] and commonprefix(
            [prefix for _, prefix in candidates]
        ):
            n_bytes = sum(len(self._spelling[token]) for token in emitted)
            pending, candidates = pending[n_bytes:], [
                (start - n_bytes, prefix[len(emitted) :])
                for start, prefix in candidates
            ]
        return self._state(pending, candidates), emitted

    def _tokens_if_ended(self, pending: bytes, candidates: list[Guess]) -> Tokens:
        """Tokenise ``pending``. Exactly one of the candidates ending in a complete token is valid under the merges."""
        ranks = self._ranks
        *others, last = [
            (*prefix, ranks[pending[start:]])
            for start, prefix in candidates
            if pending[start:] in ranks
        ]
        return next((tokens for tokens in others if self._is_stable(tokens[-2:])), last)

    def _is_stable(self, tokens: Tokens) -> bool:
        """Return whether re-encoding the bytes of one token or two adjacent tokens yields the same tokens."""
        parts = [self._spelling[token] for token in tokens]
        return self._merge_bounds(b"".join(parts)) == [0, *accumulate(map(len, parts))]

    def _merge_bounds(self, data: bytes) -> list[int]:
        no_merge, get_rank = float("inf"), self._ranks.get
        bounds = list(range(len(data) + 1))
        pair_ranks = [
            get_rank(data[start : end + 1], no_merge)
            for start, end in pairwise(bounds[:-1])
        ]
        while (min_rank := min(pair_ranks, default=no_merge)) < no_merge:
            merge_index = pair_ranks.index(min_rank)
            del bounds[merge_index + 1], pair_ranks[merge_index]
            for pair_index in (merge_index - 1, merge_index):
                if 0 <= pair_index < len(pair_ranks):
                    pair_ranks[pair_index] = get_rank(
                        data[bounds[pair_index] : bounds[pair_index + 2]], no_merge
                    )
        return bounds
