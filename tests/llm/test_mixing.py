"""Tests for source mixing: per-source targets and even interleaving."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.building import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from wattvane.llm import queries
from wattvane.llm.mixing import assign_cyclic_weights, mix_sources


def compute_expected_targets(sizes):
    """Compute per-source targets, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(usage_df, rows):
    sizes = Counter()
    sampled_words = Counter()
    usage_rows = usage_df.collect()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    targets = compute_expected_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in usage_rows) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for row in usage_rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        passes = row.target / max(row.source_size, 1)
        assert int(passes) * row.size <= row.taken <= np.ceil(passes) * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_evenly_interleaved_and_deterministic(spark):
    rows = [(n, "word " * (1 + n % 50), None, "abcc"[n % 4]) for n in range(400)]
    weights = spark.createDataFrame(
        [("a", 6.0), ("b", 3.0), ("c", 1.0)], "source string, weight double"
    )
    columns = "slot block_offset words source key.id pass_no first_word"
    spans = to_sorted_tuples(
        mix_sources(make_documents_df(spark, rows), weights, block_words=20).spans,
        columns,
    )
    blocks = [list(block) for _, block in groupby(spans, lambda span: span[0])]
    assert [block[0][0] for block in blocks] == list(range(510))
    for block in blocks:
        assert [span[1] for span in block] + [20] == [
            0,
            *np.cumsum([span[2] for span in block]),
        ]
        assert len({span[3] for span in block}) == 1
    for source, share in {"a": 0.6, "b": 0.3, "c": 0.1}.items():
        assert (
            abs(np.cumsum([(block[0][3] == source) - share for block in blocks])).max()
            < 4
        )
    passes = [
        [span[4] for span in spans if span[3] == "a" and span[5] == pass_no]
        for pass_no in (0, 1)
    ]
    assert (
        set(passes[0]) == set(passes[1]) and sorted(passes[0]) != passes[0] != passes[1]
    )
    assert (
        to_sorted_tuples(
            mix_sources(
                make_documents_df(spark, rows).repartition(5), weights, block_words=20
            ).spans,
            columns,
        )
        == spans
    )


def test_redistributes_shortfall_from_small_sources(spark):
    sizes = {"a": 1, "b": 60, "c": 500, "d": 0, "Z": 30, None: 400}
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    docs = make_documents_df(spark, rows)
    assert_meets_targets(
        mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).usage(), rows
    )


def test_upsamples_whole_documents_and_excludes_unweighted_sources(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(n, "w " * 10, None, "abbbbbbbcc"[n]) for n in range(10)]
        )
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("b", 3.0), ("c", None)],
        "source string, weight double",
    )
    mixed_df = mix_sources(docs, weights, share=0.5).whole_documents(docs)
    assert mixed_df.columns == docs.columns
    assert to_sorted_tuples(mixed_df, "source text") == [
        (source, "w " * 10) for source in "aabbb"
    ]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3]], ids=["odd", "wordless"]
)
def test_handles_edge_case_rows(spark, rows):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert_meets_targets(
        mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).usage(), rows
    )


def test_query_meets_targets_on_sample_corpus(spark, corpus_folder, sample_documents):
    assert_meets_targets(
        queries.source_mix(spark, corpus_folder),
        [tuple(doc.values()) for doc in sample_documents],
    )
