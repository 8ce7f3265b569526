"""Named queries that each run one corpus operator, with production settings, on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.llm import quality_rules
from wattvane.llm.bpe import Vocabulary, decode_documents, encode_documents
from wattvane.llm.corpus import (
    document_key,
    read_documents,
    read_pages,
    text_or_empty,
    with_lookup_columns,
)
from wattvane.llm.exact_dedup import find_exact_duplicates
from wattvane.llm.language_id import train_language_id_model, predict_languages
from wattvane.llm.line_dedup import remove_repeated_lines
from wattvane.llm.mixing import assign_cyclic_weights, mix_sources
from wattvane.llm.near_dedup import find_near_duplicates
from wattvane.llm.ngram_model import score_documents, train_ngram_model
from wattvane.llm.substring_dedup import (
    remove_repeated_substrings,
    find_repeated_passages,
)
from wattvane.llm.unigram_model import train_unigram_model, unigram_scores
from wattvane.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Bloom-filter n-gram model and an exact unigram model.

    Both models are trained on 80% of the documents; ``held_out`` flags the rest.
    """
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(1, of=5)
    train_docs = docs.filter(~held_out)
    baseline = unigram_scores(docs, train_unigram_model(train_docs))
    scored = score_documents(docs, train_ngram_model(train_docs)).select(
        "doc_id", "score", document_key().alias("key")
    )
    return scored.join(baseline, "key").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier document."""
    return remove_repeated_lines(read_documents(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_lines_removed", "text"
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace. The longest text is kept, with ties broken by smallest id."""
    return find_exact_duplicates(
        read_documents(spark, sf_dir), prefer=F.length(text_or_empty())
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document word usage for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    docs = read_documents(spark, sf_dir)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_rank_file(RANK_FILE)
    return decode_documents(
        encode_documents(read_documents(spark, sf_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on 75% of the documents."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    predicted = predict_languages(docs, train_language_id_model(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of the other rules.
    """
    metrics = {
        "n_words": quality_rules.n_words,
        "word_chars": quality_rules.word_chars,
        "n_symbols": quality_rules.n_symbols,
        "n_dup_lines": quality_rules.n_dup_lines,
        "n_repeat_words": quality_rules.n_repeat_words,
    }
    words = F.col("n_words")
    repeats = F.col("n_repeat_words")
    base_failed = quality_rules.TOO_SHORT.rejects(
        words, words
    ) | quality_rules.REPETITIVE.rejects(repeats, words)
    evaluated = quality_rules.evaluate_quality(
        read_documents(spark, sf_dir), report=metrics
    )
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def repeated_substring_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics on removing repeated 400-byte substrings, with a digest of the remaining bytes.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, including those too short to remove.
    """
    docs = read_documents(spark, sf_dir)
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    deduped = remove_repeated_substrings(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        document_key().alias("key"),
    )
    return with_lookup_columns(
        deduped,
        F.col("key"),
        find_repeated_passages(docs),
        lambda match: {"n_passage_words": F.zeroifnull(match["n_words"])},
    ).drop("key")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    evaluated = apply_url_rules(
        read_pages(spark, sf_dir), create_rule_table(spark, URL_RULES)
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.8 over four-word shingles."""
    return find_near_duplicates(read_documents(spark, sf_dir), shingle_words=4)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. A document with a null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
