"""Tests for patience alignment and cross-document line deduplication."""

from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from tests.building import to_sorted_tuples
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from wattvane.llm import queries
from wattvane.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from wattvane.llm.patience import align, find_common_blocks, find_copied_blocks


def text_of(letters):
    """Build a text with one 60-byte line (including the newline) per letter."""
    return "\n".join(letter * 59 for letter in letters)


def run_line_dedup(spark, *documents, **options):
    result_df = remove_repeated_lines(
        make_documents_df(spark, list(enumerate(map(text_of, documents)))), **options
    )
    return [text[::60] for _, text in to_sorted_tuples(result_df, "doc_id text")]


def get_deduplicated_texts(spark, *texts, **options):
    result_df = remove_repeated_lines(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return [text for _, text in to_sorted_tuples(result_df, "doc_id text")]


def test_alignment_anchors_on_unique_lines_and_extends_over_repeated_lines():
    assert find_common_blocks("x}A}}By", "}}}A}}Bz") == [(1, 2, 5)]
    assert find_common_blocks("...AB", "AB...") == [(3, 0, 2)]
    assert find_common_blocks("", "AB") == []


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_is_strictly_increasing_with_no_common_lines_in_gaps(left, right):
    matches = align(left, right)
    assert all(left[a] == right[b] for a, b in matches)
    for (a, b), (next_a, next_b) in pairwise(
        [(-1, -1), *matches, (len(left), len(right))]
    ):
        assert (
            a < next_a
            and b < next_b
            and not set(left[a + 1 : next_a]) & set(right[b + 1 : next_b])
        )


@given(st.text("abcdefgh", max_size=20), st.text("abcdefgh", max_size=20))
def test_copied_blocks_cover_common_runs_containing_a_line_unique_in_origin(
    left, right
):
    blocks = find_copied_blocks(left, right)
    assert all(left[a : a + length] == right[b : b + length] for a, b, length in blocks)
    for start, end in combinations(range(len(left) + 1), 2):
        if left[start:end] in right and any(
            right.count(item) == 1 for item in left[start:end]
        ):
            assert any(a <= start and end <= a + length for a, _, length in blocks)


def test_removes_reordered_and_repeated_blocks(spark):
    assert run_line_dedup(spark, "ABCDEF", "EFCDAB", "xABABy", "ACEAB") == [
        "ABCDEF",
        "",
        "xy",
        "",
    ]


def test_removes_blocks_from_later_documents_only(spark):
    documents = ["ABCDE", "xBCy", "ABCDE", "pAq", "DEzAB", "FG", "ABFG", "EDC", "mnmn"]
    assert run_line_dedup(spark, *documents) == [
        "ABCDE",
        "xy",
        "",
        "pq",
        "z",
        "FG",
        "",
        "",
        "mnmn",
    ]


def test_removes_block_whose_lines_first_appeared_in_separate_documents(spark):
    assert run_line_dedup(spark, "Ax", "By", "pABq", "rABs") == ["Ax", "By", "pq", "rs"]


def test_removes_block_regardless_of_document_frequency(spark):
    actual = run_line_dedup(
        spark, *(f"{prefix}AB" for prefix in "abcdefgh"), rare_documents=2
    )
    assert actual == ["aAB", *"bcdefgh"]


def test_removes_rare_and_common_short_lines(spark):
    # Both lines are synthetic test data.
    rare = "The mill stood by the river."
    common = "All rights reserved."
    texts = [
        f"{rare}\n{common}",
        f"a\n{rare}\nb",
        f"c\n{common}\nd",
        f"{common}\n\ne\n{common}",
    ]
    assert get_deduplicated_texts(spark, *texts, rare_documents=2) == [
        texts[0],
        "a\nb",
        "c\nd",
        "\ne",
    ]


def test_short_exact_duplicate_is_emptied_and_dropped(spark):
    texts = ["x", "x", "one\n\ntwo\n", "one\n\ntwo\n"]
    assert get_deduplicated_texts(spark, *texts) == ["x", "", "one\n\ntwo\n", ""]
    assert to_sorted_tuples(
        drop_repeated_lines(make_documents_df(spark, list(enumerate(texts)))), "doc_id"
    ) == [(0,), (2,)]


def test_blank_lines_are_removed_in_copied_blocks_and_kept_between_new_lines(spark):
    texts = ["A\n\nB\n \nC", "p\n\nq\n \nr", "s\nA\n\nB\nt"]
    assert get_deduplicated_texts(spark, *texts) == [*texts[:2], "s\nt"]


def test_removes_blank_lines_from_duplicate_when_nonblank_lines_have_another_origin(
    spark,
):
    padded_texts = ["A\n\n\n", "\n\nB", "C" + "\n" * 1500 + "D"]
    assert get_deduplicated_texts(
        spark, "p\n\nq", "A\nB\nC\nD", *padded_texts, *padded_texts, rare_documents=1
    )[-3:] == ["", "", ""]


def test_long_duplicate_keeps_only_inserted_lines(spark):
    lines = LONG_TEXT.split("\n")
    for index in (9000, 802, 399, 5):
        lines.insert(index, f"new line {index}")
    result_df = remove_repeated_lines(
        make_documents_df(spark, [(1, LONG_TEXT), (2, "\n".join(lines))])
    )
    assert to_sorted_tuples(result_df, "doc_id text") == [
        (1, LONG_TEXT),
        (2, "\n".join(f"new line {n}" for n in (5, 399, 802, 9000))),
    ]


def test_removes_excerpts_spanning_section_boundaries_of_long_origin(spark):
    lines = [f"{number:04}" for number in range(1300)]
    excerpts = [
        lines[start : start + length]
        for start in (0, 381, 390, 399, 400, 785, 1270)
        for length in (19, 20, 30)
    ]
    documents = [lines, *excerpts, lines[900:] + lines[:900]]
    result_df = remove_repeated_lines(
        make_documents_df(spark, list(enumerate(map("\n".join, documents)))),
        rare_documents=1,
    )
    assert [
        n_removed
        for _, n_removed in to_sorted_tuples(result_df, "doc_id n_lines_removed")
    ] == [0, *[19, 20, 30] * 7, 1300]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    duplicate_row = (None, generate_text(4, 120))
    expected_df = make_documents_df(
        spark,
        [(None, "") if row[:2] == duplicate_row else row for row in EDGE_CASE_ROWS],
    )
    result_df = remove_repeated_lines(docs)
    assert to_sorted_tuples(result_df, "doc_id text") == to_sorted_tuples(
        expected_df, "doc_id text"
    )
    assert to_sorted_tuples(result_df, "doc_id n_lines n_lines_removed key")[:2] == [
        (None, 0, 0, "mine"),
        (None, 10, 10, "mine"),
    ]
    deduplicated_df = drop_repeated_lines(docs)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) - 1,
    )
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_query_keeps_first_occurrences_and_removes_nonblank_duplicates(
    spark, corpus_folder, sample_documents
):
    seen = set()
    actual = to_sorted_tuples(queries.repeated_line_removal(spark, corpus_folder))
    for doc, (_, n_lines, n_removed, text) in zip(
        sample_documents, actual, strict=True
    ):
        before, after = doc["text"].split("\n"), text.split("\n") if text else []
        assert [line for line in after if line not in seen] == [
            line for line in before if line not in seen
        ]
        assert not [line for line in after if line in seen and words(line)]
        assert (n_lines, n_removed) == (len(before), len(before) - len(after))
        seen.update(before)
