"""Tests for corpus query parity with DuckDB, and for all queries and the pipeline on edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_table, connect_duckdb, recording_plans
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, SCHEMA
from wattvane.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}
JVM_ONLY_QUERIES = [*SQL_BY_QUERY, queries.source_mix]
QUERIES = [
    *JVM_ONLY_QUERIES,
    queries.language_model_scores,
    queries.repeated_line_removal,
    queries.token_round_trip,
    queries.document_languages,
    queries.repeated_substring_removal,
    queries.near_duplicate_groups,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_sql(spark, corpus_folder, query):
    with connect_duckdb(corpus_folder) as connection:
        assert_same_table(
            query(spark, corpus_folder).toArrow(),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_queries_preserve_row_count_and_use_scalable_plans(spark, tmp_path, rows):
    documents = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(name, pa.repeat("mine", len(rows)))
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        documents.rename_columns({"doc_id": "page_id", "text": "url"}),
        tmp_path / "pages.parquet",
    )
    sessions = {query: spark.newSession() for query in [corpus_pipeline.run, *QUERIES]}
    with recording_plans() as plans, ThreadPoolExecutor(4) as pool:
        encoded, *results = pool.map(
            lambda query: query(sessions[query], str(tmp_path)).toArrow(), sessions
        )

    assert [result.num_rows for result in results] == [len(rows)] * len(QUERIES)
    assert bool(encoded.num_rows) == bool(rows)
    for query, session in sessions.items():
        forbidden_nodes = [
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ]
        forbidden_nodes += (
            ["EvalPython", "InArrow", "InPandas"] if query in JVM_ONLY_QUERIES else []
        )
        assert plans[session] and not [
            node for node in forbidden_nodes if node in "".join(plans[session])
        ]
