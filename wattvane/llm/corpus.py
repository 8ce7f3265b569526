"""Shared helpers for corpus operators: tokenisation, document keys, and adding result columns.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns pass through
unchanged, unless a result column with the same name overwrites them.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.operators.joins import shuffled
from wattvane.workspace import pin_result, session_settings

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, id: long, text_hash: long>"

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"

# Each step materialises its result, so its shuffle files can be cleaned up immediately.
# Skew join optimisation is forced even if it introduces an extra shuffle.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table (``doc_id, text, lang, source, n_chars``) from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table (``page_id, url, html``) from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_into_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into an array of non-empty words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null document key from the id and a hash of the text. Keys sort by id, nulls last.

    The key is safe to join on even with null or duplicate ids. Rows with the same id and text count as one document.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row despite repeated use or optimiser rewrites."""
    return F.transform(F.array(value), func)[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once per row. ``field_names`` must list its fields."""
    other_cols = [
        _quoted_column(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct_col)))


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``key``, and add the columns returned by ``build_columns``.

    ``build_columns`` receives a struct of the non-key lookup columns, or null for an unmatched row. Lookup tables
    grow with the corpus and compress well, so they are never auto-broadcast based on their on-disk size.
    """
    key_name = unique_column_name()
    match_name = unique_column_name()
    packed_df = lookup_df.select(
        F.col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(match_name),
    )
    joined_df = df.join(shuffled(packed_df), join_key == F.col(key_name), "left")
    return joined_df.withColumns(dict(build_columns(F.col(match_name)))).drop(
        key_name, match_name
    )


def filter_by_document_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is in ``keys_df``, deduplicated by document key."""
    key_name = unique_column_name()
    lookup_df = shuffled(keys_df.select(F.col("key").alias(key_name)))
    return (
        docs.withColumn(key_name, document_key())
        .join(lookup_df, key_name, "left_semi")
        .dropDuplicates([key_name])
        .drop(key_name)
    )


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def run_steps(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Run a computation with materialised intermediate steps, keeping only the final result in the shared directory."""
    with session_settings(spark, _STEP_SPARK_CONF):
        return pin_result(build)


def run_stages(
    spark: SparkSession, docs: DataFrame, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run ``stages`` in order, writing each output to Parquet and deleting it once the next one is written."""
    if not stages:
        return docs
    return run_steps(
        spark,
        lambda: stages[-1](
            spark, run_stages(spark, docs, data_dir, stages[:-1]), data_dir
        ),
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Python workers need many times the batch size in memory."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
