"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the context of the
first word. Probabilities use interpolated absolute discounting with a discount of one:

    P(w | h) = (max(c(hw) - 1, 0) + s(h) * P(w | shorter h)) / c(h)

where ``s(h)`` is the number of distinct words seen after ``h``. Unigrams use add-half smoothing. The formula never
needs singleton n-grams, so the filter stores ``c - 1`` and ``s - 1``. Every n-gram is counted, but most take no
space.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.errors import ConfigurationError
from wattvane.llm import bloom
from wattvane.llm.buffers import (
    as_binary,
    as_lists,
    to_byte_buffer,
    iter_chunks,
    extend_hash,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    expand_segment_indices,
    word_hashes,
)
from wattvane.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    limit_arrow_batches,
    run_steps,
    text_or_empty,
    with_lookup_columns,
)
from wattvane.sources.versioned import LARGE_ROW_LAYOUT
from wattvane.workspace import pin

DEFAULT_ORDER = 2
# Filters up to this size are broadcast. For larger ones, lookup keys are shuffled to the filter's shards.
MAX_BROADCAST_BYTES = 128 << 20
# Bytes of training text per shard. A task holds only one shard's counts in memory at a time.
SHARD_TEXT_BYTES = 4 << 20

END_TOKEN = np.uint64(1)

_SCORING_BATCH_BYTES = 2 << 20
_COMPACTION_THRESHOLD_BYTES = 32 << 20
_EMPTY_SHARD = np.zeros(1, np.uint64)
# Counts are shuffled as packed arrays, keyed by word, by n-gram, or by an n-gram's (context key, last token) pair.
_WORDS, _GRAMS, _SPELLED_GRAMS = range(3)
_PACKED_DTYPES = {"keys": np.uint64, "counts": np.int64, "tails": np.uint32}
_COUNTS_SCHEMA = "shard long, kind int, keys binary, counts binary, tails binary"


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. ``shards`` has one ``shard, words`` row per non-empty Bloom filter shard."""

    order: int
    train_tokens: int
    vocabulary_size: int
    shard_count: int
    size_bytes: int
    shards: DataFrame


class NgramBatch:
    """Tokenized texts, each padded on both sides with the end token, and the n-grams ending at each position."""

    def __init__(self, texts: pa.Array, order: int):
        words, word_counts = word_hashes(texts)
        self.text_count = len(texts)
        self.owner, self._position = expand_segment_indices(word_counts + 2)
        tokens = np.full(len(self.owner), END_TOKEN)
        tokens[(self._position > 0) & (self._position <= word_counts[self.owner])] = (
            words
        )
        # The low 32 bits of the hash are enough to distinguish the successors of one context.
        self.keys = [mix64(tokens)]
        self.tails = tokens.astype(np.uint32)
        for _ in range(1, order):
            self.keys.append(extend_hash(np.roll(self.keys[-1], 1), self.tails))

    def ends(self, context_length: int) -> np.ndarray:
        """Return the indices of predicted tokens preceded by at least ``context_length`` tokens in their text."""
        return np.flatnonzero(self._position >= max(context_length, 1))

    def wanted_keys(self) -> np.ndarray:
        """Return the sorted, distinct keys that scoring may look up."""
        keys = np.sort(
            np.concatenate([*self.keys, *map(_successor_count_key, self.keys[:-1])])
        )
        return keys[find_run_starts(keys)]


def train_ngram_model(
    docs: DataFrame,
    order: int = DEFAULT_ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in each full ``text`` and store the counts in the Bloom filter.

    Counts are pre-aggregated per batch before the shuffle, then merged incrementally within each shard (a hash
    range), so a hot key takes no more memory than a rare one. Null text is treated as empty, and duplicate rows are
    counted each time. Empty input produces a model with only the unknown token, whose probability is 1.
    """
    if order < 1:
        raise ConfigurationError("The order of an n-gram model is at least 1.")
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text"))
    shard_count = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_text_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch_ngrams(
                NgramBatch(batch["text"], order), shard_count
            )

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _aggregate_shard_counts(
            _compact_count_batches(batches, shard_count), shard_count
        )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_filter_shard(_compact_count_batches(batches, shard_count))

    totals = (
        texts.mapInArrow(count_ngrams, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _COUNTS_SCHEMA)
    )
    filter_df = totals.groupBy("shard").applyInArrow(
        build_shard, "shard long, tokens long, types long, words binary"
    )
    shards = run_steps(docs.sparkSession, lambda: filter_df)
    token_count, vocabulary_size, size_bytes = shards.agg(
        F.sum("tokens"), F.sum("types"), F.sum(F.length("words"))
    ).first()
    return NgramModel(
        order,
        token_count or 0,
        vocabulary_size or 0,
        shard_count,
        size_bytes or 0,
        shards.select("shard", "words"),
    )


def score_documents(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add ``score``, the log10 probability of each row's full ``text``, including the end token.

    Scores are finite and at most 0. Null text is treated as empty. A score depends only on the text, so ids and
    duplicate rows need no special handling. Empty input returns no rows. The filter is broadcast if it is small
    enough; the scores are the same either way.
    """
    limit_arrow_batches(docs.sparkSession)
    order = model.order
    unigram_denominator = model.train_tokens + 0.5 * (model.vocabulary_size + 1)
    if model.size_bytes > max_broadcast_bytes:
        return _score_by_shuffle(docs, model, unigram_denominator)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_collect_filter(model))

    @F.arrow_udf("double")
    def log_probability(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(texts, _SCORING_BATCH_BYTES)
        lookup_levels = partial(bloom.probe, *broadcast_filter.value)
        return pa.array(
            np.concatenate(
                [
                    _compute_log_probabilities(
                        NgramBatch(chunk, order), lookup_levels, unigram_denominator
                    )
                    for chunk in chunks
                ]
            )
        )

    return docs.withColumn("score", log_probability(text_or_empty()))


def _compute_log_probabilities(
    ngrams: NgramBatch,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
    unigram_denominator: float,
) -> np.ndarray:
    """Return the log10 probability of each text.

    Each n-gram's count is capped by those of its prefix and suffix, which corrects most Bloom filter false positives.
    """

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(keys).dictionary_encode()
        return bloom.dequantize_levels(
            lookup_levels(encoded.dictionary.to_numpy())
        ).take(encoded.indices.to_numpy())

    counts = lookup_counts(ngrams.keys[0])
    probability = (counts + 0.5) / unigram_denominator
    for context_length in range(1, len(ngrams.keys)):
        idx = ngrams.ends(context_length)
        idx = idx[counts[idx - 1] > 1]
        context_count = counts[idx - 1]
        successor_count = np.minimum(
            lookup_counts(
                _successor_count_key(ngrams.keys[context_length - 1][idx - 1])
            )
            + 1,
            context_count,
        )
        max_discounted_count = np.minimum(
            context_count - successor_count, counts[idx] - 1
        ).clip(0)
        discounted_count = np.minimum(
            lookup_counts(ngrams.keys[context_length][idx]), max_discounted_count
        )
        probability[idx] = (
            discounted_count + successor_count * probability[idx]
        ) / context_count
        counts = np.zeros_like(counts)
        counts[idx] = discounted_count + 1
    predicted_idx = ngrams.ends(0)
    return np.bincount(
        ngrams.owner[predicted_idx],
        np.log10(probability[predicted_idx].clip(max=1)),
        ngrams.text_count,
    )


def _successor_count_key(contexts: np.ndarray) -> np.ndarray:
    """Return the key that stores each context's distinct successor count."""
    return mix64(~contexts)


def _count_batch_ngrams(
    ngrams: NgramBatch, shard_count: int
) -> Iterator[pa.RecordBatch]:
    yield _pack_counts(
        _WORDS,
        shard_count,
        *np.unique(ngrams.keys[0][ngrams.ends(0)], return_counts=True),
    )
    for context_length in range(1, len(ngrams.keys)):
        idx = ngrams.ends(context_length)
        keys, counts, unique_idx = _sum_by_key(
            ngrams.keys[context_length][idx], np.ones(len(idx), np.int64)
        )
        contexts = ngrams.keys[context_length - 1][idx[unique_idx] - 1]
        tails = ngrams.tails[idx[unique_idx]]
        yield _pack_by_shard(
            _SPELLED_GRAMS,
            bloom.assign_shards(keys, shard_count),
            keys=contexts,
            counts=counts,
            tails=tails,
        )


def _compact_count_batches(
    batches: Iterable[pa.RecordBatch],
    shard_count: int,
    fold_at_bytes: int = _COMPACTION_THRESHOLD_BYTES,
) -> pa.Table:
    """Buffer a shard's rows, merging their counts whenever the buffer exceeds the compaction threshold.

    This bounds memory use, since every batch of the corpus emits a partial count for a frequent word.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > fold_at_bytes:
            buffered = [
                merged.cast(batch.schema)
                for merged in _merge_count_rows(
                    pa.Table.from_batches(buffered), shard_count
                )
            ]
            buffered_bytes = sum(merged.nbytes for merged in buffered)
            fold_at_bytes = max(fold_at_bytes, 2 * buffered_bytes)
    return pa.Table.from_batches(buffered)


def _merge_count_rows(rows: pa.Table, shard_count: int) -> Iterator[pa.RecordBatch]:
    """Merge partial counts into one entry per key."""
    for kind in (_WORDS, _GRAMS):
        yield _pack_counts(kind, shard_count, *_sum_packed_counts(rows, kind))
    contexts, counts, tails = _unpack_counts(rows, _SPELLED_GRAMS)
    keys, counts, unique_idx = _sum_by_key(extend_hash(contexts, tails), counts)
    shards = bloom.assign_shards(keys, shard_count)
    yield _pack_by_shard(
        _SPELLED_GRAMS,
        shards,
        keys=contexts[unique_idx],
        counts=counts,
        tails=tails[unique_idx],
    )


def _aggregate_shard_counts(
    rows: pa.Table, shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's word and non-singleton n-gram counts, plus partial successor counts that may map to any shard."""
    yield _pack_counts(_WORDS, shard_count, *_sum_packed_counts(rows, _WORDS))
    contexts, counts, tails = _unpack_counts(rows, _SPELLED_GRAMS)
    keys, counts, unique_idx = _sum_by_key(extend_hash(contexts, tails), counts)
    yield _pack_counts(_GRAMS, shard_count, keys[counts > 1], counts[counts > 1])
    yield _pack_counts(
        _GRAMS,
        shard_count,
        *np.unique(_successor_count_key(contexts[unique_idx]), return_counts=True),
    )


def _build_filter_shard(rows: pa.Table) -> pa.RecordBatch:
    (words, word_counts), (ngrams, ngram_counts) = _sum_packed_counts(
        rows, _WORDS
    ), _sum_packed_counts(rows, _GRAMS)
    bit_array = bloom.build_shard(
        np.concatenate([words, ngrams]), np.concatenate([word_counts, ngram_counts - 1])
    )
    summary = {
        "shard": rows["shard"][0].as_py(),
        "tokens": word_counts.sum(),
        "types": len(words),
    }
    return pa.RecordBatch.from_pylist([{**summary, "words": bit_array.tobytes()}])


def _pack_counts(
    kind: int, shard_count: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return _pack_by_shard(
        kind, bloom.assign_shards(keys, shard_count), keys=keys, counts=counts
    )


def _pack_by_shard(
    kind: int, shards: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per shard. The input must be sorted by shard."""
    starts = find_run_starts(shards)
    packed = {
        name: as_binary(values, np.append(starts, len(shards)))
        for name, values in columns.items()
    }
    null_columns = dict.fromkeys(_PACKED_DTYPES, pa.nulls(len(starts), pa.binary()))
    return pa.record_batch(
        {"shard": shards[starts], "kind": np.full(len(starts), kind, np.int32)}
        | null_columns
        | packed
    )


def _unpack_counts(rows: pa.Table, kind: int) -> list[np.ndarray]:
    filtered = rows.filter(rows["kind"].to_numpy() == kind)
    return [
        to_byte_buffer(filtered[name].combine_chunks())[0].view(dtype)
        for name, dtype in _PACKED_DTYPES.items()
    ]


def _sum_packed_counts(rows: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts, _ = _unpack_counts(rows, kind)
    return _sum_by_key(keys, counts)[:2]


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their total counts, and the input index of one occurrence of each."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts), order[starts]


def _collect_filter(model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
    rows = model.shards.toArrow()
    shards = [_EMPTY_SHARD] * model.shard_count
    for shard, bit_array in zip(rows["shard"].to_pylist(), rows["words"]):
        shards[shard] = np.frombuffer(bit_array.as_buffer(), np.uint64)
    return np.concatenate(shards), lengths_to_offsets(
        [len(bit_array) for bit_array in shards]
    )


def _score_by_shuffle(
    docs: DataFrame, model: NgramModel, unigram_denominator: float
) -> DataFrame:
    """Score documents without broadcasting the filter.

    Texts are materialized in bundles. Each bundle's distinct keys are shuffled to their shards, where each lookup
    returns a one-byte quantized count.
    """
    order = model.order
    shard_count = model.shard_count

    def bundle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    name: as_lists(batch[name], lengths_to_offsets([len(batch)]))
                    for name in ("key", "text")
                }
            )

    def build_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, texts in zip(batch["bundle"], batch["text"]):
                keys = NgramBatch(texts.values, order).wanted_keys()
                requests = _pack_by_shard(
                    _GRAMS, bloom.assign_shards(keys, shard_count), keys=keys
                ).select(["shard", "keys"])
                yield requests.append_column(
                    "bundle", pa.repeat(bundle_id, len(requests))
                )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = NgramBatch(bundle["text"][0].values, order)
        lookup_keys, (levels, _) = ngrams.wanted_keys(), to_byte_buffer(
            responses.sort_by("shard")["levels"].combine_chunks()
        )
        scores = _compute_log_probabilities(
            ngrams,
            lambda keys: levels[np.searchsorted(lookup_keys, keys)],
            unigram_denominator,
        )
        return pa.table({"key": bundle["key"][0].values, "score": scores})

    def compute_scores() -> DataFrame:
        texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
        bundles = texts.mapInArrow(
            bundle_texts, f"key array<{DOCUMENT_KEY_TYPE}>, text array<string>"
        )
        bundles = pin(
            bundles.withColumn("bundle", F.monotonically_increasing_id()),
            **LARGE_ROW_LAYOUT.write_options,
        )
        requests = bundles.mapInArrow(
            build_lookup_requests, "shard long, keys binary, bundle long"
        )
        lookup_input = requests.unionByName(
            model.shards, allowMissingColumns=True
        ).repartition("shard")
        lookup_input = lookup_input.sortWithinPartitions(
            "shard", F.col("words").isNull()
        )
        responses = pin(
            lookup_input.mapInArrow(
                _lookup_probe_levels, "bundle long, shard long, levels binary"
            )
        )
        cogrouped = bundles.groupBy("bundle").cogroup(responses.groupBy("bundle"))
        return cogrouped.applyInArrow(
            score_bundle, f"key {DOCUMENT_KEY_TYPE}, score double"
        ).distinct()

    doc_scores = run_steps(docs.sparkSession, compute_scores)
    return with_lookup_columns(
        docs, document_key(), doc_scores, lambda matched: {"score": matched["score"]}
    )


def _lookup_probe_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the levels of each request row's keys. A shard's filter row must be sorted before its request rows."""
    shard_cache = {}
    for batch in batches:
        for start, end in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        ):
            rows = batch[start:end]
            shard = batch["shard"][start].as_py()
            if rows["words"][0].is_valid:
                shard_cache = {
                    shard: np.frombuffer(rows["words"][0].as_py(), np.uint64)
                }
                rows = rows[1:]
            bit_array, (keys, offsets) = shard_cache.get(
                shard, _EMPTY_SHARD
            ), to_byte_buffer(rows["keys"])
            levels = bloom.probe(
                bit_array, lengths_to_offsets([len(bit_array)]), keys.view(np.uint64)
            )
            yield rows.select(["bundle", "shard"]).append_column(
                "levels", as_binary(levels, offsets // 8)
            )
