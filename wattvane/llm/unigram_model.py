"""Unigram model with exact counts and add-half smoothing, used as a baseline for n-gram model scores.

Tokenisation matches ``ngram_model``, and tokens are identified by 64-bit hashes. The vocabulary grows with the corpus,
so only the most frequent words are broadcast. These cover every hot key; the remaining words are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.llm.buffers import as_lists, as_struct, iter_chunks, lengths_to_offsets
from wattvane.llm.corpus import (
    document_key,
    limit_arrow_batches,
    run_steps,
    text_or_empty,
)
from wattvane.llm.ngram_model import NgramBatch
from wattvane.workspace import pin

# Maximum number of words to broadcast, at 16 bytes each.
MAX_BROADCAST_WORDS = 1_000_000


@dataclass(frozen=True)
class UnigramModel:
    """A trained unigram model. ``counts`` has one ``token, count`` row per distinct training token."""

    counts: DataFrame
    train_tokens: int
    vocabulary_size: int


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count all tokens in the ``text`` column. Null text is treated as empty, and duplicate rows are each counted."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate(
                [_tokens(chunk)[0] for chunk in iter_chunks(batch["text"])]
            )
            unique_tokens, counts = np.unique(tokens, return_counts=True)
            yield pa.record_batch({"token": unique_tokens, "count": counts})

    limit_arrow_batches(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_tokens, "token long, count long"
    )
    counts = run_steps(
        docs.sparkSession,
        lambda: partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
    )
    n_tokens, vocabulary_size = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, n_tokens or 0, vocabulary_size)


def unigram_scores(
    docs: DataFrame, model: UnigramModel, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return one row per document with ``key, n_tokens, n_known, train_tokens, base_score``.

    ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the tokens, where ``c`` is the token's training
    count, ``N`` the number of training tokens and ``V`` the vocabulary size. ``n_known`` counts the tokens with
    ``c > 0``. Null text contains only the end-of-text token.
    """
    limit_arrow_batches(docs.sparkSession)
    frequent = (
        _select_frequent_words(model.counts, max_broadcast_words)
        .toArrow()
        .sort_by("token")
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        (frequent["token"].to_numpy(), frequent["count"].to_numpy())
    )
    oov_score = float(
        np.log10(0.5 / (model.train_tokens + 0.5 * (model.vocabulary_size + 1)))
    )

    @F.arrow_udf(
        "struct<n_tokens: long, n_known: long, gain: double, rest: array<long>>"
    )
    def score_frequent_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_frequent_tokens(chunk, *frequent_bc.value)
                for chunk in iter_chunks(texts)
            ]
        )

    def sum_gains(counts: Column) -> Column:
        """Sum the tokens' gains over the out-of-vocabulary score, in sorted order for deterministic results."""
        return F.aggregate(
            F.sort_array(counts),
            F.lit(0.0),
            lambda total, count: total + F.log10(2 * count + 1),
        )

    def compute_scores() -> DataFrame:
        scored = docs.select(
            document_key().alias("key"),
            F.inline(F.array(score_frequent_udf(text_or_empty()))),
        )
        scored = pin(scored.dropDuplicates(["key"]))
        rare_counts = scored.select("key", F.explode("rest").alias("token")).join(
            model.counts, "token"
        )
        rare_counts = rare_counts.groupBy("key").agg(
            F.collect_list("count").alias("rare")
        )
        joined = scored.join(rare_counts, "key", "left").withColumn(
            "rare", F.coalesce("rare", F.array())
        )
        return joined.select(
            "key",
            "n_tokens",
            (F.col("n_known") + F.size("rare")).alias("n_known"),
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("n_tokens") * oov_score + F.col("gain") + sum_gains(F.col("rare"))
            ).alias("base_score"),
        )

    return run_steps(docs.sparkSession, compute_scores)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    unigrams = NgramBatch(texts, order=1)
    target_positions = unigrams.ends(0)
    return (
        unigrams.keys[0][target_positions].view(np.int64),
        unigrams.owner[target_positions],
    )


def _select_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent words by thresholding on the bit length of their counts."""
    bit_length = F.length(F.bin("count"))
    cutoff_length, n_words = 0, 0
    for length, bucket_size in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words > limit:
            cutoff_length = length
            break
    return counts.filter(bit_length > cutoff_length)


def _score_frequent_tokens(
    texts: pa.Array, frequent_tokens: np.ndarray, frequent_counts: np.ndarray
) -> pa.Array:
    tokens, row_ids = _tokens(texts)
    counts = np.zeros(len(tokens), np.int64)
    if len(frequent_tokens):
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        pos = np.searchsorted(frequent_tokens, unique_tokens).clip(
            max=len(frequent_tokens) - 1
        )
        counts = np.where(
            frequent_tokens[pos] == unique_tokens, frequent_counts[pos], 0
        )[inverse]
    n_tokens = np.bincount(row_ids, minlength=len(texts))
    n_rare = np.bincount(row_ids[counts == 0], minlength=len(texts))
    return as_struct(
        n_tokens=n_tokens,
        n_known=n_tokens - n_rare,
        gain=np.bincount(row_ids, np.log10(2.0 * counts + 1), len(texts)).astype(
            np.float64
        ),
        rest=as_lists(tokens[counts == 0], lengths_to_offsets(n_rare)),
    )
