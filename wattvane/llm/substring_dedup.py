"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

Implements Lee et al., "Deduplicating training data makes language models better" (2022), on a sparse suffix array
partitioned by Spark. Only suffixes at anchors (see ``anchors``) are sorted, and those sharing a seed are sorted in the
same task. A seed that occurs once cannot be part of a repeat, so its text is never shuffled. Hashes are only used to
co-locate candidate pieces; equality is checked on the bytes, so the result is exact.

Running the same search on texts encoded as word hashes finds repeats with a minimum number of words.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.errors import ConfigurationError
from wattvane.llm.anchors import (
    Segments,
    find_segments,
    find_repeated_ranges,
    seed_length,
)
from wattvane.llm.buffers import (
    as_binary,
    to_byte_buffer,
    iter_chunks,
    lengths_to_offsets,
    find_run_starts,
    word_hashes,
)
from wattvane.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    limit_arrow_batches,
    run_steps,
    text_or_empty,
    with_lookup_columns,
)
from wattvane.workspace import pin

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51
# A seed bucket with more pieces than this is treated as skewed and split further before sorting.
MAX_BUCKET_PIECES = 500

# Each splitting pass groups windows by anchor offset into cells of this width.
_CELL_WIDTHS = (32, 1)
_WORD_HASH_BYTES = 8

# Encodes texts as the bytes to search. It runs inside the tasks, so full texts are shuffled unencoded.
_TextEncoder = Callable[[pa.Array], pa.Array]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Add ``removed_spans`` (maximal byte ranges ``start, end``), ``kept_bytes`` and ``kept_text`` to every row.

    A byte of the UTF-8 ``text`` is removed if it is part of a ``min_bytes``-long substring that also occurs at another
    position in any document. All occurrences are removed, including overlapping ones. A span may split a multi-byte
    character, whose remaining bytes become U+FFFD in ``kept_text``. Null text is treated as empty. Duplicate rows count
    as repeats of each other, and ids may be null or non-unique. Runtime is linear in text length, even for long or
    periodic texts. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ConfigurationError("A repeat has at least one byte.")
    limit_arrow_batches(docs.sparkSession)
    spans = run_steps(
        docs.sparkSession,
        lambda: _merge_spans(
            _find_repeated_spans(docs, _identity, min_bytes, max_bucket_pieces)
        ),
    )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        text_bytes = text_or_empty().cast("binary")
        kept_bytes = F.coalesce(
            remove_spans_udf(F.when(match.isNotNull(), text_bytes), match["spans"]),
            text_bytes,
        )
        return {
            "removed_spans": F.coalesce(match["spans"], F.array()),
            "kept_bytes": kept_bytes,
            "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
        }

    return with_lookup_columns(docs, document_key(), spans, build_output_columns)


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Return ``key``, ``spans`` (maximal word ranges ``start, end``) and ``n_words`` for each document with repeats.

    A word is covered if it is part of a sequence of ``min_words`` words that also occurs at another position in any
    document, regardless of byte length. Words are compared by 64-bit hash after ASCII lowercasing, and whitespace
    between them is ignored. ``n_words`` counts the covered words, and ``key`` is ``document_key()``.
    """
    if min_words < 1:
        raise ConfigurationError("A passage has at least one word.")
    limit_arrow_batches(docs.sparkSession)

    def build_word_spans() -> DataFrame:
        byte_spans = _find_repeated_spans(
            docs, _encode_word_hashes, min_words * _WORD_HASH_BYTES, max_bucket_pieces
        )
        # A match can extend into part of an adjacent word's hash by chance, so only count whole words.
        start = F.ceil(F.col("start") / _WORD_HASH_BYTES)
        end = F.floor(F.col("end") / _WORD_HASH_BYTES)
        return _merge_spans(
            byte_spans.select("key", start.alias("start"), end.alias("end"))
        )

    n_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return run_steps(docs.sparkSession, build_word_spans).withColumn("n_words", n_words)


def _identity(texts: pa.Array) -> pa.Array:
    return texts


def _encode_word_hashes(texts: pa.Array) -> pa.Array:
    hashed = map(word_hashes, iter_chunks(texts))
    return pa.concat_arrays(
        [as_binary(hashes, lengths_to_offsets(counts)) for hashes, counts in hashed]
    )


def _find_repeated_spans(
    docs: DataFrame, encoder: _TextEncoder, window: int, max_bucket_pieces: int
) -> DataFrame:
    """Return ``key, start, end`` byte ranges that together cover all repeats in the encoded texts.

    Skewed buckets are split without changing the result. Identical pieces are marked as repeats and deduplicated. The
    distinct pieces are then split into narrower ones, whose windows share more bytes and so get a more selective seed.
    After the last split each piece is a single window, so deduplication leaves no equal windows in a skewed bucket.
    """
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    locations = pin(_locate_pieces(texts, encoder, window))
    spans = [locations.filter(F.col("seed").isNull())]
    pieces = pin(
        _with_piece_bytes(
            _filter_shared_seeds(locations, max_bucket_pieces), texts, encoder
        )
    )
    to_sort = []
    for cell_width in (*_CELL_WIDTHS, None):
        to_sort.append(pieces.filter(~F.col("crowded")))
        skewed = pieces.filter("crowded")
        if skewed.isEmpty():
            break
        first_location = F.min(F.struct("key", "start", "anchor")).alias("place")
        distinct = pin(
            skewed.groupBy("bytes").agg(F.count("*").alias("copies"), first_location)
        )
        spans.append(skewed.join(distinct.filter("copies > 1"), "bytes", "left_semi"))
        if cell_width:
            split_pieces = pin(
                _split_by_anchor_offset(
                    distinct.select("bytes", "place.*"), window, cell_width
                )
            )
            pieces = pin(_filter_shared_seeds(split_pieces, max_bucket_pieces))
    spans.append(_repeats_by_sorting(reduce(DataFrame.unionByName, to_sort), window))
    return reduce(
        DataFrame.unionByName, (df.select("key", "start", "end") for df in spans)
    )


def _locate_pieces(texts: DataFrame, encoder: _TextEncoder, window: int) -> DataFrame:
    """Return each piece's byte range in its text and its relative anchor offset. Known repeats have a null ``seed``."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = to_byte_buffer(encoder(batch["bytes"]))
            if parts := list(find_segments(data, offsets, window)):
                pieces = Segments(*map(np.concatenate, zip(*parts)))
                row_ids = np.searchsorted(offsets, pieces.start, side="right") - 1
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_ids),
                        "start": (pieces.start - offsets[row_ids]).astype(np.int32),
                        "end": (pieces.end - offsets[row_ids]).astype(np.int32),
                        "anchor": (pieces.anchor - pieces.start).astype(np.int32),
                        "seed": pa.array(
                            pieces.seed.view(np.int64), mask=pieces.is_repeat
                        ),
                    }
                )

    return texts.mapInArrow(
        locate, f"key {DOCUMENT_KEY_TYPE}, start int, end int, anchor int, seed long"
    )


def _filter_shared_seeds(pieces: DataFrame, max_bucket_pieces: int) -> DataFrame:
    """Keep pieces whose seed occurs more than once, flagging those in skewed buckets as ``crowded``."""
    bucket_sizes = pieces.groupBy("seed").count().filter("count > 1")
    return pieces.join(
        pin(
            bucket_sizes.select(
                "seed", (F.col("count") > max_bucket_pieces).alias("crowded")
            )
        ),
        "seed",
    )


def _with_piece_bytes(
    locations: DataFrame, texts: DataFrame, encoder: _TextEncoder
) -> DataFrame:
    """Add each piece's ``bytes``. Each text is shuffled and copied only once, regardless of its piece count."""
    doc_locations = locations.groupBy("key").agg(
        F.collect_set(F.struct(*locations.drop("key").columns)).alias("places")
    )

    @F.arrow_udf("array<binary>")
    def slice_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(encoder(texts).to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [[text[a:b] for a, b in zip(*bounds)] for text, *bounds in rows],
            pa.list_(pa.binary()),
        )

    sliced = texts.join(doc_locations, "key").withColumn(
        "bytes", slice_texts("bytes", "places.start", "places.end")
    )
    return sliced.select("key", F.inline(F.arrays_zip("places", "bytes"))).select(
        "key", "places.*", "bytes"
    )


def _split_by_anchor_offset(
    pieces: DataFrame, window: int, cell_width: int
) -> DataFrame:
    """Split each piece's windows into cells by anchor offset. The new seed hashes the bytes a cell's windows share."""
    anchor, cell = F.col("anchor"), F.col("cell")
    piece_min = anchor - (F.length("bytes") - window)
    cells = F.sequence(
        F.floor(piece_min / cell_width).cast("int"),
        F.floor(anchor / cell_width).cast("int"),
    )
    cell_min = cell * cell_width
    cell_max = F.least(cell_min + cell_width - 1, F.lit(window - seed_length(window)))
    min_offset = F.greatest(piece_min, cell_min)
    max_offset = F.least(anchor, cell_max)

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.col("bytes").substr(start + 1, end - start)

    return pieces.withColumn("cell", F.explode(cells)).select(
        "key",
        (F.col("start") + anchor - max_offset).alias("start"),
        (F.col("start") + anchor - min_offset + window).alias("end"),
        max_offset.alias("anchor"),
        F.xxhash64(
            cell, slice_bytes(anchor - cell_min, anchor - cell_max + window)
        ).alias("seed"),
        slice_bytes(anchor - max_offset, anchor - min_offset + window).alias("bytes"),
    )


def _repeats_by_sorting(pieces: DataFrame, window: int) -> DataFrame:
    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            row_ids, starts, ends = find_repeated_ranges(
                *to_byte_buffer(batch["bytes"]), batch["anchor"].to_numpy(), window
            )
            piece_starts = batch["start"].to_numpy()[row_ids]
            bounds = {
                "start": (piece_starts + starts).astype(np.int32),
                "end": (piece_starts + ends).astype(np.int32),
            }
            yield pa.record_batch({"key": batch["key"].take(row_ids), **bounds})

    buckets = (
        pieces.select("seed", "key", "start", "anchor", "bytes")
        .repartition("seed")
        .sortWithinPartitions("seed")
    )
    return buckets.mapInArrow(
        sort_buckets, f"key {DOCUMENT_KEY_TYPE}, start int, end int"
    )


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Carry each batch's last bucket over to the next batch so that no bucket is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_bucket_start = find_run_starts(batch["seed"].to_numpy())[-1]
        carryover = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from carryover


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping ranges, returning ``key`` and sorted ``spans``."""
    by_key = Window.partitionBy("key").orderBy("start", "end")
    max_end = F.max("end").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("opens", F.col("start") > max_end).withColumn(
        "run", F.count_if("opens").over(by_key)
    )
    merged = numbered.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(
    text: bytes | None, spans: list[dict[str, int]] | None
) -> bytes | None:
    if text is None:
        return None
    kept_ranges = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(text)],
    )
    return b"".join(text[start:end] for start, end in kept_ranges)
