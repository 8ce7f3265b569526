"""Test prototype-based language identification on unseen texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.building import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from wattvane.errors import ConfigurationError
from wattvane.llm import queries
from wattvane.llm.language_id import (
    train_language_id_model,
    predict_languages,
    compute_trigram_profiles,
)

LABELLED_ROWS = [
    (1, "the weather is warm and the nights are short in the summer", "en"),
    (2, "летом погода тёплая а ночи короткие", "ru"),
    (3, "das wetter ist warm und die nächte sind kurz im sommer", "de"),
]


def test_profiles_are_order_sensitive_additive_and_ignore_case_and_punctuation():
    abc, abc_upper, cba, xyz, combined = compute_trigram_profiles(
        pa.array(["abc", "  ABC!?", "cba", "xyz", "abc xyz"])
    )
    assert (abc == abc_upper).all() and abs(abc @ cba) < 0.1 * (abc @ abc)
    assert set(np.abs(combined - abc - xyz)) == {1}


def test_predicts_from_text_only_and_returns_undetermined_without_letters(spark):
    model = train_language_id_model(make_documents_df(spark, LABELLED_ROWS))
    texts = [
        "the winter nights",
        "зимой ночи длинные",
        "die nächte im winter",
        "12 34 ?!",
        None,
    ]
    predictions = to_sorted_tuples(
        predict_languages(
            make_documents_df(spark, [(n, text, "fr") for n, text in enumerate(texts)]),
            model,
        )
    )
    assert [row[-2] for row in predictions] == ["en", "ru", "de", "und", "und"]
    assert [0 < row[-1] <= 1 for row in predictions] == [True, True, True, False, False]


def test_ties_break_alphabetically_and_model_is_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [(1, "same text", "b"), (2, "same text", "a"), (3, "123", "c")]
    )
    model = train_language_id_model(docs)
    assert model.languages == ["a", "b"]
    assert (
        train_language_id_model(docs.repartition(3)).prototypes == model.prototypes
    ).all()
    assert to_sorted_tuples(predict_languages(docs, model), "lang_pred score") == [
        ("a", 1.0),
        ("a", 1.0),
        ("und", 0.0),
    ]
    with pytest.raises(ConfigurationError):
        train_language_id_model(docs, max_languages=2)


def test_handles_edge_cases_and_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    empty_df = make_documents_df(spark, [])
    model = train_language_id_model(docs)
    predictions = predict_languages(docs, model).collect()
    assert [row.lang_pred == "und" for row in predictions] == [
        not (row[1] or "").strip() for row in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= row.score <= 1 and row["dotted.name"] == "mine" for row in predictions
    )
    assert predict_languages(empty_df, model).isEmpty()
    assert set(
        to_sorted_tuples(
            predict_languages(docs, train_language_id_model(empty_df)),
            "lang_pred score",
        )
    ) == {("und", 0.0)}


def test_document_languages_query_is_accurate_on_held_out_documents(
    spark, corpus_folder, sample_documents
):
    predictions = to_sorted_tuples(queries.document_languages(spark, corpus_folder))
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in sample_documents
    ]
    assert (
        np.mean(
            [
                row[2] == doc["lang"]
                for row, doc in zip(predictions, sample_documents)
                if row[1]
            ]
        )
        > 0.97
    )
