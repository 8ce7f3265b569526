"""Byte-level BPE encoding and decoding of a corpus. Both are row-wise transformations with no shuffle."""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.errors import ConfigurationError
from wattvane.llm.buffers import (
    as_binary,
    as_lists,
    as_struct,
    to_byte_buffer,
    lengths_to_offsets,
)
from wattvane.llm.corpus import limit_arrow_batches, unique_column_name, text_or_empty
from wattvane.llm.transducer import MergeTransducer

# GPT-2 pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_DECODE_STEP_BYTES = 1 << 16
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank (also the token id), plus the pre-tokenisation regex."""

    ranks: Mapping[bytes, int]
    pattern: str = GPT2_PATTERN

    def __post_init__(self):
        if any(bytes((byte,)) not in self.ranks for byte in range(256)):
            raise ConfigurationError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_rank_file(
        cls, name: str, folder: str | None = None, pattern: str = GPT2_PATTERN
    ) -> "Vocabulary":
        """Load a driver-local file with one Base64 token and rank per line, from ``$TOKENIZER_DIR`` by default."""
        folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
        if not folder:
            raise ConfigurationError(
                f"Name the folder that holds {name}, or set {TOKENIZER_FOLDER_VARIABLE}."
            )
        lines = (
            line.rpartition(b" ")
            for line in Path(folder, name).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )


class Encoder:
    """Batch BPE encoder. Deduplicates input so each distinct word is split once and each distinct piece merged once."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = regex.compile(vocabulary.pattern).findall
        self._cuts_at_spaces = vocabulary.pattern == GPT2_PATTERN
        self._transducer = MergeTransducer(vocabulary.ranks)
        self._tokens = pa.array(list(vocabulary.ranks), pa.binary())
        self._token_ids = pa.array(
            [[rank] for rank in vocabulary.ranks.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        word_offsets = (
            _find_word_boundaries(data, offsets) if self._cuts_at_spaces else offsets
        )
        words = as_binary(data, word_offsets).view(pa.string()).dictionary_encode()
        splits = [
            self._split(word, concurrent=False)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        pieces = pa.array(
            list(chain.from_iterable(splits)), pa.binary()
        ).dictionary_encode()

        merged_ids = self._transducer.encode(pieces.dictionary)
        piece_ids = pc.coalesce(
            self._token_ids.take(pc.index_in(pieces.dictionary, self._tokens)),
            merged_ids,
        )
        word_ids = _concat_lists(
            piece_ids.take(pieces.indices),
            lengths_to_offsets([len(parts) for parts in splits]),
        )
        return _concat_lists(
            word_ids.take(words.indices), np.searchsorted(word_offsets, offsets)
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries and spaces adjacent to visible ASCII, which always start a ``GPT2_PATTERN`` match."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_visible = data - 33 < 94
    is_boundary[1:-2] |= (data[1:-1] == 32) & (
        is_visible[:-2] | is_visible[2:] & ~is_boundary[2:-1]
    )
    return np.flatnonzero(is_boundary)


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive bounds."""
    return as_lists(lists.values, lists.offsets.to_numpy()[bounds])


class IncrementalUtf8Decoder:
    """Streaming UTF-8 decoder. Tokens can end mid-character, so incomplete trailing sequences are buffered.

    The buffer is the only state. A lead byte starts a sequence and determines its length; the character is
    emitted once all its continuation bytes arrive. Any lead byte resets the state machine, so the next state
    depends only on the last three bytes of input. Malformed bytes are replaced with U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        char_start, bytes_needed = len(data), 0
        for pos in range(max(len(data) - 3, 0), len(data)):
            if data[pos] & 0xC0 == 0x80:
                bytes_needed = max(bytes_needed - 1, 0)
            else:
                char_start = pos
                bytes_needed = (
                    (data[pos] >= 0xC0) + (data[pos] >= 0xE0) + (data[pos] >= 0xF0)
                )
        decode_end = char_start if bytes_needed else len(data)
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the decoded text for each chunk of token bytes, then flush any buffered bytes."""
    decoder = IncrementalUtf8Decoder()
    yield from map(decoder.feed, chunks)
    yield decoder.finish()


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the tiktoken-compatible encoding of the full ``text`` column, without special tokens.

    Each pattern match is encoded separately, and a match already in the vocabulary maps directly to its token.
    Null or empty text gives an empty array. Runtime is linear in text length, even for a single very long word.
    Rows are encoded independently, so document ids, duplicate rows and empty tables need no special handling.
    """
    limit_arrow_batches(docs.sparkSession)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        {"ranks": dict(vocabulary.ranks), "pattern": vocabulary.pattern}
    )

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so caching the encoder here preserves its transducer states.
        cache = vocab_bc.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(Vocabulary(cache["ranks"], cache["pattern"]))
        return cache["encoder"].encode(texts)

    return docs.withColumn("token_ids", bpe_encode(text_or_empty()))


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. A null array gives an empty string; a null or unknown id gives U+FFFD."""
    limit_arrow_batches(docs.sparkSession)
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unk_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank, _REPLACEMENT_CHAR_BYTES) for rank in range(unk_id + 1)],
        pa.large_binary(),
    )
    tokens_bc = docs.sparkSession.sparkContext.broadcast(tokens)

    @F.arrow_udf(docs.select("token_ids").schema.add("decoded", "string"))
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, token_offsets = to_byte_buffer(
            tokens_bc.value.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        doc_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [_decode_bytes(data[start:end]) for start, end in pairwise(doc_offsets)]
        return as_struct(token_ids=id_lists, decoded=pa.array(texts, pa.string()))

    # Pass the ids through the UDF so newly encoded ids have a single consumer and one worker can run both UDFs.
    struct_col = unique_column_name()
    decoded = docs.withColumn(struct_col, bpe_decode("token_ids"))
    return decoded.withColumns(
        {name: F.col(struct_col)[name] for name in ("token_ids", "decoded")}
    ).drop(struct_col)


def _decode_bytes(data: np.ndarray) -> str:
    chunk_starts = range(0, len(data), _DECODE_STEP_BYTES)
    return "".join(
        decode_stream(
            data[start : start + _DECODE_STEP_BYTES].tobytes() for start in chunk_starts
        )
    )
