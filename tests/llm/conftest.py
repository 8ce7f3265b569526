"""Fixtures that provide the sample corpus as a folder path and as a list of records."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(corpus_folder) -> list[dict]:
    return (
        pq.read_table(f"{corpus_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
