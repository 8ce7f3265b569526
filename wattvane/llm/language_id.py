"""Language identification with hyperdimensional vectors.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter maps to a random
+1/-1 vector. An n-gram vector is the element-wise product (binding) of its letter vectors, each rotated by its
position. A text profile is the sum (bundling) of its n-gram vectors, and a language prototype is the sum of its text
profiles. A text is assigned the language whose prototype has the highest cosine similarity to its profile. Letter
vectors are derived from a hash, so the model stores only the prototypes and supports any script.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.errors import ConfigurationError
from wattvane.llm.buffers import as_struct, iter_chunks, extend_hash, mix64
from wattvane.llm.corpus import limit_arrow_batches, text_or_empty, with_struct_fields

UNDETERMINED = "und"
DIMENSIONS = 2_048
# Prototypes are collected to the driver and broadcast. At this limit they take 16 MB.
MAX_LANGUAGES = 1_000

_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
_SEPARATOR_CODE_POINT = ord(" ")
_CHUNK_BYTES = 1 << 17
_CHUNK_ROWS = 128
_GRAMS_AT_ONCE = 256


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained model: ``languages`` in alphabetical order, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_id_model(
    labelled_df: DataFrame,
    dimensions: int = DIMENSIONS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageIdModel:
    """Train one prototype per ``lang`` value by summing the trigram profiles of the ``text`` column.

    Rows with a null language or no letters are ignored, and duplicate rows each count. Sums are integers, so the
    model is independent of partitioning. Each task emits one vector per language, regardless of skew.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ConfigurationError(
            "The number of dimensions must be a positive multiple of 64."
        )
    limit_arrow_batches(labelled_df.sparkSession)
    training_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    if training_df.select("lang").distinct().count() > max_languages:
        raise ConfigurationError(
            f"The column lang has more than {max_languages} values."
        )

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    max_rows=_CHUNK_ROWS,
                ):
                    ngrams, weights = _extract_weighted_trigrams(texts)
                    sums[language.as_py()] += _sum_ngram_vectors(
                        ngrams, weights.sum(axis=0, keepdims=True), dimensions
                    )[0]
        for language, vector in sums.items():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "axis": np.arange(dimensions),
                    "value": vector,
                }
            )

    partial_sums_df = training_df.mapInArrow(
        sum_profiles_by_language, "lang string, axis long, value long"
    )
    totals = (
        partial_sums_df.groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("axis", "ascending")])
    prototypes = totals["value"].to_numpy().reshape(-1, dimensions)
    is_nonzero = prototypes.any(axis=1)
    return LanguageIdModel(
        totals["lang"].unique().filter(is_nonzero).to_pylist(), prototypes[is_nonzero]
    )


def predict_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity clipped to [0, 1]), using only each row's full ``text``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties are
    broken alphabetically. No shuffle is required, and empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    labels = pa.array([UNDETERMINED, *model.languages], pa.string())
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(
        _normalise_rows(model.prototypes)
    )

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        def classify(chunk: pa.Array) -> pa.Array:
            vectors = _normalise_rows(
                compute_trigram_profiles(chunk, prototypes_bc.value.shape[1])
            )
            # Column 0 is the "undetermined" label. Its sentinel score makes argmax prefer it only for texts with no letters.
            cosines = np.column_stack(
                [
                    np.where(vectors.any(axis=1), -2.0, 0.0),
                    vectors @ prototypes_bc.value.T,
                ]
            ).round(12)
            return as_struct(
                lang_pred=labels.take(cosines.argmax(axis=1)),
                score=cosines.max(axis=1).clip(0, 1),
            )

        return pa.concat_arrays(
            [classify(chunk) for chunk in iter_chunks(texts, _CHUNK_BYTES, _CHUNK_ROWS)]
        )

    return with_struct_fields(
        docs, predict_batch(text_or_empty()), ["lang_pred", "score"]
    )


def compute_trigram_profiles(
    texts: pa.Array, dimensions: int = DIMENSIONS
) -> np.ndarray:
    """Return the weighted sum of each text's letter trigram vectors, one row per text."""
    return _sum_ngram_vectors(*_extract_weighted_trigrams(texts), dimensions)


def _extract_weighted_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams as packed code points, and a text-by-trigram weight matrix.

    Text is lowercased, and each run of non-letters collapses to one separator. A trigram's weight is the bit length
    of its count. This log scaling prevents a heavily repeated word from dominating the profile.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1) | (np.diff(text_ids, prepend=-1) > 0)
    letters = np.where(is_letter, code_points, _SEPARATOR_CODE_POINT)[keep_mask].astype(
        np.int64
    )
    text_ids = text_ids[keep_mask]

    num_ngrams = max(len(letters) - _NGRAM_LENGTH + 1, 0)
    packed = sum(
        letters[offset : offset + num_ngrams] << _CODE_POINT_BITS * offset
        for offset in range(_NGRAM_LENGTH)
    )
    within_text = text_ids[:num_ngrams] == text_ids[_NGRAM_LENGTH - 1 :]
    encoded = pa.array(packed[within_text]).dictionary_encode()
    ngrams = encoded.dictionary.to_numpy()
    flat_indices = (
        text_ids[:num_ngrams][within_text].astype(np.int64) * len(ngrams)
        + encoded.indices.to_numpy()
    )
    counts = np.bincount(flat_indices, minlength=len(padded) * len(ngrams)).reshape(
        len(padded), len(ngrams)
    )
    return ngrams, np.frexp(counts.astype(np.float32))[1].astype(np.float32)


def _sum_ngram_vectors(
    ngrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute weighted sums of the n-gram vectors. Signs are stored as bits, so binding reduces to XOR."""
    shifts = _CODE_POINT_BITS * np.arange(_NGRAM_LENGTH)
    alphabet, letter_ids = np.unique(
        (ngrams[:, None] >> shifts) & ((1 << _CODE_POINT_BITS) - 1), return_inverse=True
    )
    letter_ids = letter_ids.reshape(len(ngrams), _NGRAM_LENGTH)
    letter_bits = extend_hash(
        mix64(alphabet.view(np.uint64))[:, None],
        np.arange(dimensions // 64, dtype=np.uint64),
    )
    rotated = [
        np.roll(letter_bits.view(np.uint8), offset, axis=1)
        for offset in range(_NGRAM_LENGTH)
    ]

    negative_weights = np.zeros((len(weights), dimensions), np.float32)
    for start in range(0, len(ngrams), _GRAMS_AT_ONCE):
        chunk = slice(start, start + _GRAMS_AT_ONCE)
        ngram_bits = np.bitwise_xor.reduce(
            [
                rotated[offset][letter_ids[chunk, offset]]
                for offset in range(_NGRAM_LENGTH)
            ]
        )
        negative_weights += weights[:, chunk] @ np.unpackbits(
            ngram_bits, axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True).astype(
        np.int64
    ) - 2 * negative_weights.astype(np.int64)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
