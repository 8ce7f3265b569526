"""Test which document exact deduplication keeps from each duplicate group."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from tests.building import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from wattvane.llm import exact_dedup
from wattvane.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def test_keeps_preferred_text_and_breaks_ties_by_smallest_id(spark):
    docs = make_documents_df(
        spark, [(1, "ab"), (2, "a\tb"), (3, "a b"), (4, "a b"), (5, "AB")]
    )
    actual = to_sorted_tuples(find_exact_duplicates(docs, prefer=F.length("text")))
    assert [row[1:4] for row in actual] == [
        (2, 3, False),
        (2, 3, True),
        (2, 3, False),
        (4, 1, True),
        (5, 1, True),
    ]
    assert actual[2][4] == hashlib.sha256(b"ab").hexdigest()
    assert to_sorted_tuples(drop_exact_duplicates(docs), "doc_id") == [(1,), (4,), (5,)]
    assert to_sorted_tuples(
        drop_exact_duplicates(docs, normalise=F.lower), "doc_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_hot_key_and_shared_prefix_do_not_cause_skew(spark):
    prefix = "the same long opening " * 10
    docs = make_documents_df(
        spark,
        [(n, prefix + ("hot" if n % 3 == 2 else str(n // 3))) for n in range(3000)],
    )
    expected = [
        (n, 2, 1000, n == 2) if n % 3 == 2 else (n, n - n % 3, 2, n % 3 == 0)
        for n in range(3000)
    ]
    assert (
        to_sorted_tuples(find_exact_duplicates(docs), "doc_id keep_id group_size kept")
        == expected
    )
    partition_sizes = Counter(
        to_sorted_tuples(
            exact_dedup._build_duplicate_groups(
                docs, exact_dedup.without_whitespace, None
            ),
            "range piece",
        )
    )
    assert max(partition_sizes.values()) < 150


def test_handles_edge_cases_and_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assert to_sorted_tuples(
        find_exact_duplicates(docs).filter("group_size > 1"),
        "doc_id keep_id group_size kept",
    ) == [
        (None, 1, 4, False),
        (None, 4, 3, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
        (4, 4, 3, False),
        (4, 4, 3, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        -7,
        1,
        4,
        5,
        5,
        8,
        2**62,
    ]
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
