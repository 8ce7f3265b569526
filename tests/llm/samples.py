"""Small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """key kept score size content range piece run place line lines origin digest node component bytes
    start end seed words target taken weight copy host path rule verdict token_ids decoded lang_pred n_words
    rejected_by n_lines kept_bytes count first n_tokens base_score held_out n_shingles keep_id group_size
    text_sha256 source_size component_id n_bytes base_failed dotted.name back`tick""".split()


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of leading column values. The remaining columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate random text. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def words(text: str | None, fold: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^ \t-\r]+",
        (
            text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
            if fold
            else text
        ),
    )


LONG_TEXT = generate_text(99, 200_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, generate_text(4, 120), "en", "a"),
    (4, generate_text(4, 120), "en", "a"),
    (5, generate_text(5, 120), "fr", "b"),
    (5, generate_text(6, 120), "fr", None),
    (None, generate_text(4, 120), None, "b"),
    (None, None, None, None),
    (-7, "Ünï çödé 😀 \x00\x1c\u0085 İ ß 漢字 ONE one", "en", "ä"),
    (2**62, LONG_TEXT, "en", "a"),
    (8, "x" * 100_000, "en", "b"),
]
