"""Tests for quality metrics, rejection rules and rule ordering."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.building import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wattvane.llm import quality_rules as rules
from wattvane.llm import queries
from wattvane.llm.quality_rules import Rule, drop_low_quality, evaluate_quality


def compute_metric(spark, metric, *texts):
    result_df = evaluate_quality(
        make_documents_df(spark, list(enumerate(texts))),
        rules=[],
        report={"value": metric},
    )
    return [value for _, value in to_sorted_tuples(result_df, "doc_id value")]


def test_counts_each_word_in_repeated_ngrams_once(spark):
    texts = [
        "a b c d e x a b c d e",
        "a a a a a",
        "a a a a a a",
        "a b c d x a b c d y",
        "a b c d e f - a b\nc d e f",
    ]
    assert compute_metric(
        spark, rules.n_repeat_words, *texts, None, "a b c d e A b c d e"
    ) == [10, 0, 6, 0, 12, 0, 0]


def test_only_identical_nonblank_lines_count_as_duplicates(spark):
    assert compute_metric(
        spark, rules.n_dup_lines, "a\nb\na\na", "\n\n \n \n", "a\na \na\r\n", None
    ) == [2, 0, 0, 0]


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality texts are synthetic test data.
    clean = generate_text(0, 60)
    texts = {
        None: clean,
        "too_short": generate_text(0, 9),
        "repetitive": f"{clean} {clean}".replace("\n", " "),
        "odd_word_length": " ".join(word * 9 for word in clean.split()),
        "symbols": clean.replace(" ", "## "),
        "few_letters": " ".join(map(str, range(100, 160))),
        "shouting": clean.upper(),
        "stuttering": " ".join(f"{word} {word}" for word in clean.split()),
        "repeated_lines": "\n".join(f"{word}\nread on" for word in clean.split()),
    }
    result_df = evaluate_quality(
        make_documents_df(spark, [(0, text, name) for name, text in texts.items()])
    )
    assert {
        tuple(row) for row in result_df.select("lang", "rejected_by", "kept").collect()
    } == {(name, name, name is None) for name in texts}


def test_thresholds_allow_ten_words_and_twenty_percent_repetition(spark):
    phrase = "one two three four five"
    texts = [
        generate_text(1, 10),
        f"{phrase} {generate_text(1, 40)} {phrase}",
        f"{phrase} {generate_text(1, 39)} {phrase}",
    ]
    assert to_sorted_tuples(
        drop_low_quality(make_documents_df(spark, list(enumerate(texts)))), "doc_id"
    ) == [(0,), (1,)]


def test_greedy_order_weighs_marginal_rejections_against_cost():
    rejected = np.array(
        [
            [1, 1, 1, 0, 0, 0],
            [1, 1, 1, 1, 0, 0],
            [0, 0, 0, 0, 1, 0],
            [1, 1, 1, 1, 1, 0],
        ],
        bool,
    )
    assert rules.greedy_order(
        rejected, np.array([[10], [10], [10], [1000]]).repeat(6, axis=1)
    ) == [1, 2, 0, 3]


def test_selective_rule_is_ordered_first_and_evaluation_short_circuits(spark):
    docs = make_documents_df(spark, [(n, generate_text(n, 9)) for n in range(300)])
    assert rules.order_rules(docs, [rules.REPETITIVE, rules.TOO_SHORT]) == [
        rules.TOO_SHORT,
        rules.REPETITIVE,
    ]
    raising_rule = Rule(
        "trap",
        lambda text: F.raise_error(text.chars).cast("long"),
        lambda value, _: value > 0,
    )
    assert drop_low_quality(
        docs, [rules.TOO_SHORT, raising_rule], sample_rows=0
    ).isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    result_rows = evaluate_quality(docs, report={"n_words": rules.n_words}).collect()
    assert [row.n_words for row in result_rows] == [
        0,
        0,
        0,
        120,
        120,
        120,
        120,
        120,
        0,
        8,
        200_000,
        1,
    ]
    assert all(
        row.kept == (row.n_words >= 10) and row["back`tick"] == "mine"
        for row in result_rows
    )
    assert drop_low_quality(docs).columns == docs.columns
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_query_agrees_with_sample_labels(spark, corpus_folder):
    kept_by_id = dict(
        to_sorted_tuples(queries.quality_verdicts(spark, corpus_folder), "doc_id kept")
    )
    labels = pq.read_table(f"{corpus_folder}/labels.parquet").to_pylist()
    assert (
        np.mean([kept_by_id[label["doc_id"]] for label in labels if label["quality"]])
        > 0.97
    )
    assert (
        np.mean(
            [kept_by_id[label["doc_id"]] for label in labels if not label["quality"]]
        )
        < 0.15
    )
