"""End-to-end tests for the corpus pipeline, from raw documents to token IDs."""

from collections import Counter
from hashlib import sha256

import corpus_pipeline
from tests.llm.samples import SCHEMA, make_documents_df, generate_text
from wattvane.llm.bpe import Vocabulary, decode_documents
from wattvane.llm.queries import RANK_FILE

SHARED_PASSAGE = generate_text(1, 36)
TEXTS = {
    1: f"{generate_text(11, 64)}\n{SHARED_PASSAGE}",
    2: f"{SHARED_PASSAGE}\n{generate_text(12, 100)}",
    3: "too short to keep",
    4: generate_text(14, 100),
    5: generate_text(14, 100),
    6: generate_text(14, 99, line_words=7),
    **{doc_id: generate_text(doc_id + 10, 100) for doc_id in range(7, 11)},
}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (doc_id, text, "en", "a" if doc_id == 1 else "b", len(text))
        for doc_id, text in TEXTS.items()
    ]
    docs = make_documents_df(spark, rows)
    stage_outputs = {}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = docs.collect()
        assert docs.columns == SCHEMA.names and all(
            row.n_chars == len(row.text) for row in stage_outputs[name]
        )

    dropped_ids = [
        TEXTS.keys() - {row.doc_id for row in rows} for rows in stage_outputs.values()
    ]
    assert dropped_ids[:3] == [{3}, {3, 5}, {3, 5, 6}]
    assert {
        row.doc_id: row.text
        for row in stage_outputs["near_dedup"]
        if row.text != TEXTS[row.doc_id]
    } == {2: generate_text(12, 100)}
    assert Counter(row.source for row in stage_outputs["source_mix"]) == {
        "a": 3,
        "b": 4,
    }

    decoded_df = decode_documents(
        corpus_pipeline.run(spark, str(tmp_path)), Vocabulary.from_rank_file(RANK_FILE)
    )
    assert sorted(row.decoded for row in decoded_df.collect()) == sorted(
        row.text for row in stage_outputs["source_mix"]
    )


def test_last_stage_round_trips_token_ids_to_text(spark, tmp_path):
    texts = [generate_text(1, 30), "çödé 😀 漢字", "", None]
    _, last_stage = corpus_pipeline.STAGES[-1]
    rows = (
        last_stage(
            spark, make_documents_df(spark, list(enumerate(texts))), str(tmp_path)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded_sha256 for row in rows] == [
        sha256((text or "").encode()).hexdigest() for text in texts
    ]
    assert [bool(row.token_ids) for row in rows] == [True, True, False, False]
