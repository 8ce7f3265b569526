"""Tests for set sketch properties and for near-duplicate detection against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.building import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from wattvane.errors import ConfigurationError
from wattvane.llm import near_dedup, queries, set_sketch
from wattvane.llm.buffers import lengths_to_offsets
from wattvane.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def brute_force_near_duplicates(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = words(text, fold=True)
        shingles[doc_id] = {
            " ".join(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = (
            len(left & right) if 0.7 * len(left) < len(right) < 1.4 * len(left) else 0
        )
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in shingles
    )


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def build_sketches(*sets):
    return set_sketch.sketch_sets(
        np.concatenate(sets), lengths_to_offsets([len(items) for items in sets])
    )


def test_sketches_merge_and_estimate_cardinality_and_similarity():
    items = np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    sets = items[:9000], items[1000:], items, items[4000:], items[:1], items[:0]
    base, similar, union, dissimilar, singleton, empty = build_sketches(*sets)
    assert (set_sketch.merge(base, similar) == union).all() and (
        singleton == build_sketches(items[:1])[0]
    ).all()
    assert singleton.all() and not empty.any()
    assert set_sketch.estimate_size(np.stack([union, singleton])) == pytest.approx(
        [10_000, 1], rel=0.2
    )
    estimate = set_sketch.JointEstimate(
        base, 9000, np.stack([similar, dissimilar, base]), np.array([9000, 6000, 9000])
    )
    assert estimate.similarity == pytest.approx([0.8, 0.5, 1], abs=0.07)
    assert (estimate.evidence_against(0.8) > 16).tolist() == [False, True, False]


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    tokens = [f"w{n}" for n in range(200)]
    spans = {1: (0, 104), 2: (0, 84), 3: (0, 68), 4: (100, 200), 5: (100, 180)}
    rows = [
        (doc_id, " ".join(tokens[start:end])) for doc_id, (start, end) in spans.items()
    ]
    rows += [
        (6, "Two  Words"),
        (7, "two\twords"),
        (8, "two words more"),
        (9, "É"),
        (10, "é"),
    ]
    actual = to_sorted_tuples(find_near_duplicates(make_documents_df(spark, rows)))
    assert [component for _, _, component, _ in actual] == [
        1,
        1,
        1,
        4,
        5,
        6,
        6,
        8,
        9,
        10,
    ]
    assert actual == brute_force_near_duplicates(rows, 5)


@pytest.mark.parametrize("slice_shingles", [20_000, 1_000_000])
def test_clusters_near_threshold_match_brute_force(spark, slice_shingles):
    texts = [
        apply_random_edits(generate_text(n % 2, 120), 1 + n % 4, n) for n in range(150)
    ]
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], 2, 1000 + step))
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert to_sorted_tuples(
        find_near_duplicates(
            make_documents_df(spark, rows), 4, slice_shingles=slice_shingles
        )
    ) == brute_force_near_duplicates(rows, 4)


def test_large_cluster_is_connected_in_small_tiles_at_linear_cost(spark, monkeypatch):
    original_links = near_dedup._CandidateMatcher._links
    tile_sizes = []

    def links_spy(matcher, tiles):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_links(matcher, tiles)

    monkeypatch.setattr(near_dedup._CandidateMatcher, "_links", links_spy)
    docs = make_documents_df(
        spark,
        [(n, apply_random_edits(generate_text(0, 200), 1, n)) for n in range(1500)],
    )
    assert to_sorted_tuples(
        find_near_duplicates(docs, slice_shingles=100_000)
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert max(tile_sizes) < 100 and sum(tile_sizes) <= 3 * 1500


def test_distinguishes_templated_pages_without_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup._CandidateMatcher, "_exhaustive_tiles", None)
    docs = make_documents_df(
        spark,
        [(n, f"{generate_text(0, 174)} {generate_text(n, 30)}") for n in range(1, 400)],
    )
    assert (
        find_near_duplicates(docs, slice_shingles=100_000).filter("kept").count() == 399
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assert to_sorted_tuples(find_near_duplicates(docs)) == [
        (None, 0, None, True),
        (None, 116, 4, False),
        (-7, 4, -7, True),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        *[(doc_id, 116, doc_id, True) for doc_id in (4, 4, 5, 5)],
        (8, 1, 8, True),
        (2**62, 199_996, 2**62, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        8,
        2**62,
    ]
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_choose_band_width_rejects_infeasible_threshold():
    assert near_dedup.choose_band_width(0.8) == 6
    with pytest.raises(ConfigurationError):
        near_dedup.choose_band_width(0.01)


def test_query_matches_brute_force_on_sample_corpus(
    spark, corpus_folder, sample_documents
):
    expected = brute_force_near_duplicates(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], 4
    )
    assert (
        to_sorted_tuples(queries.near_duplicate_groups(spark, corpus_folder))
        == expected
    )
