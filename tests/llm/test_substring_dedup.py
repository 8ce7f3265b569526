"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from wattvane.llm import queries, substring_dedup
from wattvane.llm.anchors import find_segments
from wattvane.llm.substring_dedup import remove_repeated_substrings
from wattvane.llm.suffix_sort import lcp_array, suffix_array


def brute_force_substring_dedup(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    for data in encoded:
        spans = []
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                spans.append(
                    (spans.pop()[0] if spans and i <= spans[-1][1] else i, i + window)
                )
        gaps = pairwise([(0, 0), *spans, (len(data), 0)])
        yield spans, b"".join(
            data[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
        )


def brute_force_passages(texts, window):
    """Yield the word positions covered by repeated n-grams for each text."""
    tokenized = [words(text, fold=True) for text in texts]
    ngram_hashes = [
        [hash(tuple(tokens[i : i + window])) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    for doc_hashes in ngram_hashes:
        yield sorted(
            {
                i + offset
                for i, ngram_hash in enumerate(doc_hashes)
                if counts[ngram_hash] > 1
                for offset in range(window)
            }
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), window, **options
    ).collect()
    assert len(result_rows) == len(rows)
    for row, (spans, kept_bytes) in zip(
        result_rows,
        brute_force_substring_dedup([row.text for row in result_rows], window),
    ):
        assert ([tuple(span) for span in row.removed_spans], row.kept_bytes) == (
            spans,
            kept_bytes,
        )
        assert (row.kept_text, row.seed) == (
            kept_bytes.decode(errors="replace"),
            "mine",
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 20]), max_size=30),
    st.sampled_from([1, 14, 1000]),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, shallow_depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text) + 1)
    ends = np.minimum(starts + 70, len(text))
    order = suffix_array(data, starts, ends, shallow_depth)
    suffixes = [text[i : i + 70] for i in order]
    assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(suffixes))]
    assert lcp_array(data, starts[order], ends[order]).tolist() == expected


def test_repeats_require_full_window_and_never_cross_document_boundaries(spark):
    long_text, short_text, text_to_split = (
        generate_text(seed, 200).replace("é", "e")[:size]
        for seed, size in enumerate((400, 399, 600))
    )
    texts = [
        f"1{long_text}2",
        f"3{long_text}4",
        f"5{short_text}6",
        f"7{short_text}8",
        text_to_split[:300],
        text_to_split[300:],
        text_to_split,
        "z" * 400,
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, list(enumerate([*texts, "y" * 401]))).coalesce(1)
    )
    assert [text for _, text in to_sorted_tuples(result_df, "doc_id kept_text")] == [
        "12",
        "34",
        *texts[2:],
        "",
    ]


@pytest.mark.parametrize(("window", "max_bucket"), [(1, 500), (12, 500), (120, 3)])
def test_overlapping_and_periodic_repeats(spark, window, max_bucket):
    rng = random.Random(window)
    passages = [generate_text(seed, 60) for seed in range(4)] + [
        "ab" * 150,
        "ééx" * 70,
        "a" * 260,
    ]

    def sample_excerpt():
        passage = rng.choice(passages)
        return passage[rng.randrange(len(passage)) :][
            : rng.randrange(300)
        ] + generate_text(rng.randrange(9999), 2)

    rows = [
        (n, "".join(sample_excerpt() for _ in range(rng.randrange(5))))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, window, max_bucket_pieces=max_bucket)


def test_frequent_passage_does_not_exceed_bucket_limit(spark, monkeypatch):
    original_sort = substring_dedup._repeats_by_sorting
    max_bucket_sizes = []

    def sort_spy(segments_df, window):
        max_bucket_sizes.append(
            max(size for _, size in segments_df.groupBy("seed").count().collect())
        )
        return original_sort(segments_df, window)

    monkeypatch.setattr(substring_dedup, "_repeats_by_sorting", sort_spy)
    rows = [
        (
            n,
            f"{generate_text(n // 2, 30)} {generate_text(999, 55)} {generate_text(n + 1000, 30)}",
        )
        for n in range(80)
    ]
    assert_matches_brute_force(
        spark,
        rows + [(100 + n, generate_text(998, 150)) for n in range(40)],
        400,
        max_bucket_pieces=10,
    )
    assert max_bucket_sizes[0] <= 10


def test_periodic_text_produces_few_segments():
    data = np.frombuffer(b"tick " * 200_000, np.uint8)
    assert (
        sum(
            len(segments.start)
            for segments in find_segments(data, np.array([0, len(data)]), 400)
        )
        < 200
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, 400)
    assert_matches_brute_force(spark, [], 400)


@pytest.mark.parametrize(("window", "max_bucket"), [(1, 500), (20, 3)])
def test_repeated_passages_match_brute_force(spark, window, max_bucket):
    rng = random.Random(window)
    sources = [generate_text(seed, 60).split() for seed in range(3)] + [
        ["tick", "tock"] * 30
    ]

    def sample_excerpt():
        return " ".join(
            [
                *rng.choice(sources)[rng.randrange(30) :][: rng.randrange(60)],
                str(rng.random()),
            ]
        )

    texts = [
        None,
        " \n",
        *(
            "\t".join(sample_excerpt() for _ in range(rng.randrange(5)))
            for _ in range(60)
        ),
    ]
    result_rows = substring_dedup.find_repeated_passages(
        make_documents_df(spark, list(enumerate(texts))), window, max_bucket
    ).collect()
    actual = {
        row.key.id: ([i for span in row.spans for i in range(*span)], row.n_words)
        for row in result_rows
    }
    assert actual == {
        n: (positions, len(positions))
        for n, positions in enumerate(brute_force_passages(texts, window))
        if positions
    }


def test_passage_meeting_word_but_not_byte_threshold_is_counted_but_not_removed(
    spark, tmp_path
):
    long_text, short_text = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    texts = [
        f"1 {long_text} 2",
        f"3 {long_text} 4",
        long_text.upper().replace(" ", "\n"),
        f"5 {short_text} 6",
        f"7 {short_text} 8",
        None,
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = to_sorted_tuples(
        queries.repeated_substring_removal(spark, str(tmp_path)),
        "doc_id n_removed n_passage_words",
    )
    assert rows == [(0, 0, 51), (1, 0, 51), (2, 0, 51), (3, 0, 0), (4, 0, 0), (5, 0, 0)]


def test_query_matches_brute_force_on_sample_corpus(
    spark, corpus_folder, sample_documents
):
    expected = []
    for doc, (spans, kept_bytes) in zip(
        sample_documents,
        brute_force_substring_dedup([doc["text"] for doc in sample_documents], 400),
    ):
        size = len(doc["text"].encode())
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    passages = brute_force_passages([doc["text"] for doc in sample_documents], 51)
    expected = [
        (*row, len(positions))
        for row, positions in zip(expected, passages, strict=True)
    ]
    assert (
        to_sorted_tuples(queries.repeated_substring_removal(spark, corpus_folder))
        == expected
    )
