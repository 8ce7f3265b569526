"""Line-level deduplication: use pairwise alignment to remove blocks that also appear in an earlier document.

A line's origin is the earliest document that contains it. Each run of previously seen lines forms candidate pairs
with the origins of its rare lines. Because a block may contain only frequent lines, every non-blank line also
contributes its origin, as does the block it forms with adjacent blank lines. Each line therefore generates at most
two pairs per document that repeats it, regardless of its document frequency. Patience diff aligns each pair on line
hashes, and every matching block that contains a word is removed from the later document, regardless of length.
Only the final step shuffles text.

Both sides of a pair are sections of a few hundred lines, so the cost is linear in document length.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.llm.buffers import as_lists, hash_slices, lengths_to_offsets
from wattvane.llm.corpus import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    limit_arrow_batches,
    run_steps,
    unique_column_name,
    text_or_empty,
    with_lookup_columns,
)
from wattvane.llm.patience import find_copied_blocks
from wattvane.workspace import pin

# Maximum document frequency for a line to count as rare. Each section of a long document counts separately.
RARE_DOCUMENT_THRESHOLD = 100
# Whitespace-only matches below this size, such as a paragraph break between unique lines, are kept as formatting.
MIN_BLANK_BYTES = 100

# Section length as a multiple of the margin, the number of lines by which it overlaps an adjacent section.
_MARGINS_PER_SECTION = 4


def remove_repeated_lines(
    docs: DataFrame,
    rare_documents: int = RARE_DOCUMENT_THRESHOLD,
    min_blank_bytes: int = MIN_BLANK_BYTES,
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add ``n_lines`` and ``n_lines_removed``, preserving all rows.

    Lines are split on line feeds and matched exactly by 64-bit hash; the terminator counts as one byte. Documents
    are ordered by id (nulls last), then by text hash. Blocks are matched against the original input, and a line is
    always kept in its origin, so no content is lost from the corpus. Non-blank lines are removed from every later
    document. Blank lines are removed only within a matching block that contains a word or has at least
    ``min_blank_bytes`` bytes.

    A full copy becomes empty, even if its blocks are reordered or appear twice. Lines repeated only within one
    document are kept. Duplicate rows count as one document and get the same result. Null text stays null and, like
    empty text, has no lines. Long texts are aligned in sections, and empty input returns no rows.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "text": _text_without_repeated_lines(match),
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_lines_removed": F.coalesce(
                F.array_size(match["line_numbers"]), F.lit(0)
            ).cast("long"),
        }

    return with_lookup_columns(
        docs,
        document_key(),
        repeated_lines(docs, rare_documents, min_blank_bytes),
        build_columns,
    )


def drop_repeated_lines(
    docs: DataFrame,
    rare_documents: int = RARE_DOCUMENT_THRESHOLD,
    min_blank_bytes: int = MIN_BLANK_BYTES,
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop modified documents left with no words."""
    modified_flag = unique_column_name()
    removals_df = repeated_lines(docs, rare_documents, min_blank_bytes)
    deduped_df = with_lookup_columns(
        docs,
        document_key(),
        removals_df,
        lambda match: {
            "text": _text_without_repeated_lines(match),
            modified_flag: match.isNotNull(),
        },
    )
    return deduped_df.filter(
        ~F.col(modified_flag) | F.col("text").rlike(WORD_PATTERN)
    ).drop(modified_flag)


def repeated_lines(
    docs: DataFrame,
    rare_documents: int = RARE_DOCUMENT_THRESHOLD,
    min_blank_bytes: int = MIN_BLANK_BYTES,
) -> DataFrame:
    """Return ``key, line_numbers`` for each document with lines to remove. Line numbers are zero-based."""
    limit_arrow_batches(docs.sparkSession)
    return run_steps(
        docs.sparkSession,
        lambda: _find_lines_to_remove(docs, rare_documents, max(min_blank_bytes, 1)),
    )


def _text_without_repeated_lines(match: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), match["line_numbers"]
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    return F.when(match.isNull(), F.col("text")).otherwise(
        evaluate_once(_split_lines(), join_remaining_lines)
    )


def _split_lines() -> Column:
    return F.when(text_or_empty() != "", F.split("text", "\n")).otherwise(F.array())


def _find_lines_to_remove(
    docs: DataFrame, rare_documents: int, min_blank_bytes: int
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def patience_diff(
        line_numbers: pa.Array,
        line_hashes: pa.Array,
        weights: pa.Array,
        origin_hashes: pa.Array,
    ) -> pa.Array:
        rows = (
            [cell.values.to_numpy() for cell in row]
            for row in zip(line_numbers, line_hashes, weights, origin_hashes)
        )
        return pa.array(
            [_find_duplicate_block_lines(*row, min_blank_bytes) for row in rows],
            pa.list_(pa.int32()),
        )

    def slice_with_margins(start: Column, section_size: int) -> Column:
        padded_start = F.greatest(start - min_blank_bytes, F.lit(0))
        return F.slice(
            "line",
            padded_start + 1,
            start - padded_start + section_size + min_blank_bytes,
        )

    signatures_df = pin(
        _build_line_signatures(docs, min_blank_bytes).dropDuplicates(["key"])
    )
    candidates_df = _build_alignment_candidates(
        _find_previously_seen_lines(signatures_df, min_blank_bytes),
        rare_documents,
        min_blank_bytes,
    )
    pairs_df = candidates_df.join(
        _split_into_sections(
            signatures_df, min_blank_bytes, "earlier", slice_with_margins
        ),
        "origin",
    )
    duplicate_line_numbers = patience_diff(
        "stretch.number", "stretch.line", "stretch.weight", "earlier"
    )
    removals_df = pairs_df.select(
        "key", F.explode(duplicate_line_numbers).alias("number")
    )
    return removals_df.groupBy("key").agg(F.collect_set("number").alias("line_numbers"))


def _build_line_signatures(docs: DataFrame, min_blank_bytes: int) -> DataFrame:
    """Build per-document arrays of each ``line`` hash, its ``weight``, and the hash of any ``block`` starting there.

    A block is removable once its weight reaches ``min_blank_bytes``. A non-blank line meets this threshold alone,
    while a blank line is weighted by its byte length. If a line meets the threshold, its block includes the
    below-threshold lines that follow it. Otherwise, its block is the shortest one that meets the threshold.
    """

    def build_signature(line: Column) -> Column:
        weight = F.when(line.rlike(WORD_PATTERN), min_blank_bytes).otherwise(
            F.octet_length(line) + 1
        )
        return F.struct(F.xxhash64(line).alias("line"), weight.alias("weight"))

    @F.arrow_udf("array<long>")
    def hash_blocks(line_hashes: pa.Array, weights: pa.Array) -> pa.Array:
        line_counts = line_hashes.value_lengths().to_numpy()
        cum_weights = lengths_to_offsets(weights.flatten().to_numpy())
        ends = np.searchsorted(cum_weights, cum_weights[:-1] + min_blank_bytes)
        text_ends = np.cumsum(line_counts).repeat(line_counts)
        starts = np.arange(len(ends))
        flat_hashes = line_hashes.flatten().to_numpy()
        qualifying_indices = np.flatnonzero(ends == starts + 1)
        lengths = np.minimum(
            np.diff(qualifying_indices, append=len(ends)), min_blank_bytes
        )
        ends[qualifying_indices] = np.minimum(
            qualifying_indices + lengths, text_ends[qualifying_indices]
        )
        block_hashes = hash_slices(
            flat_hashes.view(np.uint8), 8 * starts, 8 * np.minimum(ends, text_ends)
        ).view(np.int64)
        # A single-line block reuses the line's hash, so its origin is only looked up once.
        block_hashes = np.where(ends == starts + 1, flat_hashes, block_hashes)
        return as_lists(
            pa.array(block_hashes, mask=ends > text_ends),
            lengths_to_offsets(line_counts),
        )

    signatures_df = docs.select(
        document_key().alias("key"),
        F.transform(_split_lines(), build_signature).alias("lines"),
    )
    return signatures_df.select("key", "lines.line", "lines.weight").withColumn(
        "block", hash_blocks("line", "weight")
    )


def _split_into_sections(
    signatures_df: DataFrame,
    margin: int,
    output_col: str,
    extract: Callable[[Column, int], Column],
) -> DataFrame:
    """Return one row per section, with ``origin`` (document key and start line) and ``output_col`` from ``extract``."""
    section_size = _MARGINS_PER_SECTION * margin

    def build_section(start: Column) -> Column:
        return F.struct(
            F.struct("key", start.alias("start")).alias("origin"),
            extract(start, section_size).alias(output_col),
        )

    starts = F.sequence(F.lit(0), F.size("line") - 1, F.lit(section_size))
    return signatures_df.filter(F.size("line") > 0).select(
        F.inline(F.transform(starts, build_section))
    )


def _find_previously_seen_lines(
    signatures_df: DataFrame, min_blank_bytes: int
) -> DataFrame:
    """Return lines that appear in an earlier document, with their ``origin``, ``documents`` count and ``block_origin``."""

    def get_distinct_hashes(start: Column, section_size: int) -> Column:
        return F.array_union(
            F.slice("line", start + 1, section_size),
            F.array_compact(F.slice("block", start + 1, section_size)),
        )

    hashes_df = _split_into_sections(
        signatures_df, min_blank_bytes, "line", get_distinct_hashes
    ).withColumn("line", F.explode("line"))
    origins_df = hashes_df.groupBy("line").agg(
        F.min("origin").alias("origin"), F.count("*").alias("documents")
    )
    origins_df = pin(origins_df.filter("documents > 1"))
    lines_df = signatures_df.select(
        "key",
        F.posexplode(F.arrays_zip("line", "weight", "block")).alias("number", "entry"),
    )
    return (
        lines_df.select("key", "number", "entry.*")
        .join(origins_df, "line")
        .filter(F.col("origin.key") != F.col("key"))
        .join(
            origins_df.select(
                F.col("line").alias("block"), F.col("origin").alias("block_origin")
            ),
            "block",
            "left",
        )
    )


def _build_alignment_candidates(
    seen_lines_df: DataFrame, rare_documents: int, min_blank_bytes: int
) -> DataFrame:
    """Pair each run of consecutive repeated lines with its candidate origin sections, as ``key, stretch, origin``.

    Long runs are split into sections to bound the work per pair. Sections overlap by the maximum number of lines a
    block needs to reach the weight threshold, so no block is missed at a section boundary.
    """
    section_size = _MARGINS_PER_SECTION * min_blank_bytes
    run_id = F.col("number") - F.row_number().over(
        Window.partitionBy("key").orderBy("number")
    )
    first_section = F.floor(
        F.greatest(F.col("number") - min_blank_bytes, F.lit(0)) / section_size
    )
    sections = F.sequence(first_section, F.floor(F.col("number") / section_size))
    is_candidate = (F.col("documents") <= rare_documents) | (
        F.col("weight") >= min_blank_bytes
    )
    runs_df = (
        seen_lines_df.withColumn("run", run_id)
        .withColumn("section", F.explode(sections))
        .groupBy("key", "run", "section")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "line", "weight"))).alias(
                "stretch"
            ),
            F.sum("weight").alias("weight"),
            F.collect_set(F.when(is_candidate, F.col("origin"))).alias("of_lines"),
            F.collect_set(
                F.when(F.col("block_origin.key") != F.col("key"), F.col("block_origin"))
            ).alias("of_blocks"),
        )
    )
    origins = F.array_union("of_lines", "of_blocks")
    qualifying_runs_df = runs_df.filter(F.col("weight") >= min_blank_bytes)
    return qualifying_runs_df.select(
        "key", "stretch", F.explode(origins).alias("origin")
    )


def _find_duplicate_block_lines(
    line_numbers: np.ndarray,
    line_hashes: np.ndarray,
    weights: np.ndarray,
    origin_hashes: np.ndarray,
    min_blank_bytes: int,
) -> list[int]:
    """Return the line numbers in matching blocks that meet the weight threshold.

    Runs of unmatched origin lines are collapsed before diffing, since one line is enough to separate blocks.
    """
    is_shared = np.isin(origin_hashes, line_hashes)
    origin_hashes = origin_hashes[is_shared | np.roll(is_shared, 1)]
    blocks = (
        slice(start, start + length)
        for start, _, length in find_copied_blocks(
            line_hashes.tolist(), origin_hashes.tolist()
        )
    )
    qualifying_blocks = (
        block for block in blocks if weights[block].sum() >= min_blank_bytes
    )
    return [
        number for block in qualifying_blocks for number in line_numbers[block].tolist()
    ]
