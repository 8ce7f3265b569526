"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the columns of the documents table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.llm.bpe import Vocabulary, decode_documents, encode_documents
from wattvane.llm.corpus import read_documents, run_stages
from wattvane.llm.line_dedup import drop_repeated_lines
from wattvane.llm.mixing import assign_cyclic_weights, mix_sources
from wattvane.llm.near_dedup import drop_near_duplicates
from wattvane.llm.quality_rules import drop_low_quality
from wattvane.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from wattvane.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows are kept."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed. Null and empty texts pass through, and duplicate rows are treated identically.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group. Texts with no words are never grouped."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to approximate the target source weights.

    Null is treated as a separate source, and texts with no words are never sampled.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return ``doc_id, lang, source, n_tokens, token_ids, decoded_sha256``.

    The digest is computed from the decoded text. A null or empty text has no tokens and decodes to an empty string.
    """
    vocabulary = Vocabulary.from_rank_file(RANK_FILE)
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty input table produces no rows at any stage."""
    return run_stages(
        spark, read_documents(spark, sf_dir), sf_dir, [stage for _, stage in STAGES]
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new folder for the Parquet table of token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
