"""Test the Bloom filter's error guarantees, and check the unigram and n-gram models against exact counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.building import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from wattvane.llm import bloom, ngram_model, queries
from wattvane.llm.ngram_model import score_documents, train_ngram_model
from wattvane.llm.unigram_model import train_unigram_model, unigram_scores

END_TOKEN = None


def tokenize(text):
    return [*words(text, fold=True), END_TOKEN]


def build_exact_scorer(train_texts, order):
    """Build a reference scorer that applies the model's smoothing to exact n-gram counts."""

    def extract_ngrams(text):
        tokens = [END_TOKEN, *tokenize(text)]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(min(order, i + 1))]
            for i in range(1, len(tokens))
        ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    smoothed_total = sum(len(tokenize(text)) for text in train_texts) + 0.5 * (
        successor_counts[()] + 1
    )

    def compute_probability(unigram, *higher_order_ngrams):
        prob = (counts[unigram] + 0.5) / smoothed_total
        for ngram in higher_order_ngrams:
            if counts[ngram[:-1]]:
                prob = (
                    max(counts[ngram] - 1, 0) + successor_counts[ngram[:-1]] * prob
                ) / counts[ngram[:-1]]
        return prob

    return lambda text: sum(
        math.log10(compute_probability(*ngrams)) for ngrams in extract_ngrams(text)
    )


def generate_markov_text(seed):
    """Generate text in which each word has three possible successors, so word order carries information."""
    rng, state = random.Random(seed), 0
    return " ".join(
        f"w{(state := (7 * state + rng.randrange(3)) % 101)}" for _ in range(150)
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(rng.zipf(2, 20_000), np.zeros(20_000, int))
    shard = bloom.build_shard(keys, counts)
    errors = bloom.probe(
        shard, np.array([0, len(shard)]), keys
    ) - bloom.quantize_counts(counts)
    assert errors.min() == 0 and (errors > 0).mean() < 0.01
    assert bloom.dequantize_levels(bloom.quantize_counts(counts)) == pytest.approx(
        counts, rel=0.23
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_scorer_and_match_without_broadcast(spark, order):
    train_texts = [generate_markov_text(seed) for seed in range(100)]
    model = train_ngram_model(
        make_documents_df(spark, list(enumerate(train_texts))),
        order,
        shard_text_bytes=10_000,
    )
    fluent_text = generate_markov_text(500)
    texts = [fluent_text, " ".join(sorted(fluent_text.split())), "words never seen"]
    docs = make_documents_df(spark, list(enumerate(texts)))
    scores = [
        score
        for _, score in to_sorted_tuples(score_documents(docs, model), "doc_id score")
    ]
    assert scores == pytest.approx(
        list(map(build_exact_scorer(train_texts, order), texts)), rel=0.06
    )
    assert order == 1 or scores[0] > scores[1] / 3
    assert [
        score
        for _, score in to_sorted_tuples(
            score_documents(docs, model, max_broadcast_bytes=0), "doc_id score"
        )
    ] == scores
    assert (model.train_tokens, model.vocabulary_size) == (
        100 * 151,
        102,
    ) and model.shard_count > 1


def test_compaction_shrinks_hot_shard_without_changing_its_filter():
    ngram_batches = (
        ngram_model.NgramBatch(pa.array([generate_markov_text(seed)]), order=3)
        for seed in range(500)
    )
    count_batches = [
        batch
        for ngrams in ngram_batches
        for batch in ngram_model._count_batch_ngrams(ngrams, 1)
    ]
    raw = pa.Table.from_batches(count_batches)
    compacted = ngram_model._compact_count_batches(
        count_batches, 1, fold_at_bytes=10_000
    )
    assert compacted.nbytes < raw.nbytes / 30
    totals = [
        pa.Table.from_batches(ngram_model._aggregate_shard_counts(table, 1))
        for table in (raw, compacted)
    ]
    recompacted = ngram_model._compact_count_batches(
        totals[1].to_batches(), 1, fold_at_bytes=0
    )
    assert ngram_model._build_filter_shard(
        recompacted
    ) == ngram_model._build_filter_shard(totals[0])


def test_rare_word_scores_match_on_join_and_broadcast_paths(spark):
    model = train_unigram_model(make_documents_df(spark, [(1, "a A a b"), (2, "b c")]))
    docs = make_documents_df(spark, [(1, "a b c c d"), (1, "a b c c d"), (2, None)])
    expected = [
        (1, 1, 8, math.log10(2.5 / 10.5)),
        (6, 5, 8, math.log10(3.5 * 2.5 * 1.5**2 * 0.5 * 2.5 / 10.5**6)),
    ]
    for limit in (0, 3, 100):
        actual = to_sorted_tuples(
            unigram_scores(docs, model, limit),
            "n_tokens n_known train_tokens base_score",
        )
        assert np.array(actual) == pytest.approx(np.array(expected))


def test_edge_case_scores_are_finite_with_and_without_broadcast(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    model = train_ngram_model(docs)
    scored = to_sorted_tuples(score_documents(docs, model), "doc_id score key")
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        -math.inf < score < 0 and key == "mine" for _, score, key in scored
    )
    assert (
        to_sorted_tuples(
            score_documents(docs, model, max_broadcast_bytes=0), "doc_id score key"
        )
        == scored
    )


def test_training_and_scoring_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    model = train_ngram_model(empty_df)
    assert to_sorted_tuples(
        score_documents(make_documents_df(spark, [(1, "any text")]), model), "score"
    ) == [(0.0,)]
    assert (
        score_documents(empty_df, model).isEmpty()
        and unigram_scores(empty_df, train_unigram_model(empty_df)).isEmpty()
    )


def test_language_model_scores_query_on_sample_corpus(
    spark, corpus_folder, sample_documents
):
    held_out_ids = {
        doc["doc_id"]
        for doc in sample_documents
        if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1
    }
    train_texts = [
        doc["text"] for doc in sample_documents if doc["doc_id"] not in held_out_ids
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    base_scorer = build_exact_scorer(train_texts, 1)
    actual = to_sorted_tuples(queries.language_model_scores(spark, corpus_folder))
    for doc, row in zip(sample_documents, actual, strict=True):
        tokens = tokenize(doc["text"])
        n_known = sum(token in counts for token in tokens)
        assert row[:5] == (
            doc["doc_id"],
            doc["doc_id"] in held_out_ids,
            len(tokens),
            n_known,
            counts.total(),
        )
        assert row[5] == pytest.approx(base_scorer(doc["text"]), rel=1e-10)
    assert sum(row[6] for row in actual if row[1]) > sum(
        row[5] for row in actual if row[1]
    )
