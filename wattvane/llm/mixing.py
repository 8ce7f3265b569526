"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are reshuffled every epoch and packed into blocks with a fixed word count. Each source is
assigned a range of an interval, proportional to its block count. The van der Corput sequence samples that interval
evenly, so any contiguous window of the mix approximates the target proportions. Each slot is assigned to the source
whose range contains its point, and a source's n-th slot receives its n-th block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.llm.corpus import (
    WORD_PATTERN,
    document_key,
    run_steps,
    unique_column_name,
    text_or_empty,
)
from wattvane.operators.joins import null_safe_join, shuffled
from wattvane.operators.ordering import with_running_total
from wattvane.workspace import pin

BLOCK_WORDS = 2_048
MAX_EPOCHS = 3


@dataclass(frozen=True)
class Mixture:
    """The DataFrames that describe a data mixture.

    ``documents``: ``key, source, size, copies``, one row per document, where ``copies`` is its input row count.
    ``sources``: ``source, source_size, weight, target``.
    ``spans``: ``slot, block_offset, key, source, copy, pass_no, first_word, words``. Ordered by ``slot`` and
    ``block_offset``, these document spans form the training stream.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per input row. ``taken`` sums over all epochs."""
        words_taken_df = self.spans.groupBy("key", "source", "copy").agg(
            F.sum("words").alias("taken")
        )
        usage_df = null_safe_join(
            _explode_copies(self.documents),
            words_taken_df,
            ["key", "source", "copy"],
            "left",
        )
        return null_safe_join(usage_df, self.sources, ["source"]).select(
            F.col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, untruncated, once per epoch that samples at least half of its words."""
        epochs_df = self.spans.groupBy("key", "source", "copy", "pass_no").agg(
            F.sum("words").alias("words")
        )
        epochs_df = null_safe_join(epochs_df, self.documents, ["key", "source"]).filter(
            2 * F.col("words") >= F.col("size")
        )
        key_name = unique_column_name()
        deduped_df = docs.withColumn(
            key_name, F.struct(document_key().alias("key"), "source")
        ).dropDuplicates([key_name])
        return deduped_df.join(
            shuffled(epochs_df.select(F.struct("key", "source").alias(key_name))),
            key_name,
        ).drop(key_name)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources_df = docs.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    ranked_df = with_running_total(
        sources_df, [], ["unnamed", "source"], F.lit(1), "place"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked_df.select(
        "source",
        F.get(weights, ((F.col("place") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count, allocated across ``source`` values by ``weights_df``.

    Each target is capped at ``max_epochs`` times the source size, and any shortfall is redistributed to the other
    sources by weight. Each source contributes exactly its target, rounded to the nearest word, and only its last
    block may be partial.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights
    for one source are summed. Null or empty texts have no words and are never sampled; long texts span multiple
    blocks. Duplicate rows and rows with a null id each count. Empty input produces empty DataFrames. The result is
    deterministic for a given seed, regardless of partitioning.
    """
    spark = docs.sparkSession
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes_df = docs.select(
        document_key().alias("key"), "source", word_count.alias("size")
    )
    documents_df = run_steps(
        spark,
        lambda: sizes_df.groupBy("key", "source", "size").agg(
            F.count("*").alias("copies")
        ),
    )
    sources_df = run_steps(
        spark,
        lambda: _with_block_ranges(
            _targets(documents_df, weights_df, share, max_epochs), block_words
        ),
    )

    def build_spans() -> DataFrame:
        scheduled_df = _pack_blocks(documents_df, sources_df, block_words, seed).join(
            _schedule_blocks(sources_df), "block"
        )
        return scheduled_df.select(
            "slot",
            "block_offset",
            "key",
            "source",
            "copy",
            "pass_no",
            "first_word",
            "words",
        )

    return Mixture(
        documents_df,
        sources_df.select("source", "source_size", "weight", "target"),
        run_steps(spark, build_spans),
    )


def _targets(
    documents_df: DataFrame, weights_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by water-filling: each source gets ``min(level * weight, capacity)``.

    Each source yields a candidate level by assuming that only the sources with a lower capacity-to-weight ratio are
    saturated. A wrong assumption underestimates the level, so taking the maximum finds it without iterating.
    """
    sizes_df = documents_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size")
    )
    valid_weights_df = weights_df.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    source_weights_df = valid_weights_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = pin(
        null_safe_join(sizes_df, source_weights_df, ["source"], "left").withColumns(
            {
                "weight": F.coalesce("weight", F.lit(0.0)),
                "capacity": F.col("source_size") * max_epochs,
            }
        )
    )
    total_words, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    active_df = sources_df.filter(F.col("weight") > 0).withColumn(
        "room", F.col("capacity") / F.col("weight")
    )
    for column in ("capacity", "weight"):
        active_df = with_running_total(
            active_df, [], ["room", "source"], F.col(column), f"{column}_so_far"
        )
    remaining_words = share * (total_words or 0) - (
        F.col("capacity_so_far") - F.col("capacity")
    )
    remaining_weight = (total_weight or 0.0) - (
        F.col("weight_so_far") - F.col("weight")
    )
    level = (
        active_df.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    return sources_df.withColumn(
        "target", F.least(F.col("capacity").cast("double"), level * F.col("weight"))
    )


def _with_block_ranges(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its block range ``[first_block, end_block)``."""
    sources_df = sources_df.withColumn("quota", F.round("target").cast("long"))
    num_blocks = _ceil_div(F.col("quota"), F.lit(block_words))
    ranges_df = with_running_total(sources_df, [], ["source"], num_blocks, "end_block")
    return ranges_df.withColumn("first_block", F.col("end_block") - num_blocks)


def _pack_blocks(
    documents_df: DataFrame, sources_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, splitting documents at block boundaries."""
    df = null_safe_join(
        _explode_copies(documents_df).filter("size > 0"),
        sources_df.filter("quota > 0"),
        ["source"],
    )
    last_epoch = _ceil_div(F.col("quota"), F.col("source_size")) - 1
    df = (
        df.withColumn("pass_no", F.explode(F.sequence(F.lit(0), last_epoch)))
        .select("key", "source", "copy", "size", "quota", "first_block", "pass_no")
        .withColumn("draw", F.xxhash64(F.lit(seed), "pass_no", "key", "copy"))
    )
    offsets_df = with_running_total(
        df, ["first_block"], ["pass_no", "draw", "key", "copy"], F.col("size"), "end"
    )

    start = F.col("end") - F.col("size")
    stop = F.least("end", "quota")
    block_size = F.lit(block_words)
    spans_df = offsets_df.filter(start < stop).withColumn(
        "rank",
        F.explode(
            F.sequence(_floor_div(start, block_size), _floor_div(stop - 1, block_size))
        ),
    )
    block_start = F.col("rank") * block_size
    span_start = F.greatest(start, block_start)
    return spans_df.withColumns(
        {
            "block": F.col("first_block") + F.col("rank"),
            "block_offset": span_start - block_start,
            "first_word": span_start - start,
            "words": F.least(stop, block_start + block_size) - span_start,
        }
    )


def _schedule_blocks(sources_df: DataFrame) -> DataFrame:
    """Return ``slot, block`` for every block. Points beyond the last block are skipped to keep the counts exact."""
    active_df = sources_df.filter("end_block > first_block").select(
        "first_block", "end_block"
    )
    num_sources, total_blocks = active_df.agg(
        F.count("*"), F.coalesce(F.max("end_block"), F.lit(0))
    ).first()
    num_bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed_id = F.conv(F.reverse(F.lpad(F.bin("id"), num_bits, "0")), 2, 10).cast(
        "long"
    )
    points_df = (
        sources_df.sparkSession.range(1 << num_bits)
        .withColumn("point", bit_reversed_id)
        .filter(F.col("point") < total_blocks)
    )

    # Bin by the mean number of blocks per source to turn the point-to-source range join into an equi-join.
    bin_size = F.lit(max(total_blocks // max(num_sources, 1), 1))
    bins = F.sequence(
        _floor_div(F.col("first_block"), bin_size),
        _floor_div(F.col("end_block") - 1, bin_size),
    )
    assigned_df = (
        points_df.withColumn("cell", _floor_div(F.col("point"), bin_size))
        .join(active_df.withColumn("cell", F.explode(bins)), "cell")
        .filter(
            (F.col("first_block") <= F.col("point"))
            & (F.col("point") < F.col("end_block"))
        )
    )
    rank = _count_earlier_points_below(
        F.col("end_block"), num_bits
    ) - _count_earlier_points_below(F.col("first_block"), num_bits)
    slot = _count_earlier_points_below(F.lit(total_blocks), num_bits)
    return assigned_df.select(
        slot.alias("slot"), (F.col("first_block") + rank).alias("block")
    )


def _count_earlier_points_below(bound: Column, num_bits: int) -> Column:
    """Count the points before index ``id`` that are less than ``bound``. This ranks slots without a per-source sort.

    Each set bit of ``id`` corresponds to a segment of earlier points whose values form an arithmetic progression.
    """

    def add_segment_count(acc: Column, bit: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1).cast("long"), num_bits - bit)
        min_point = F.col("point") % _floor_div(stride, F.lit(2))
        return acc + F.bit_get("id", bit) * _ceil_div(bound - min_point, stride)

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(num_bits - 1)),
        F.lit(0).cast("long"),
        add_segment_count,
    )


def _explode_copies(documents_df: DataFrame) -> DataFrame:
    return documents_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    ).drop("copies")


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend.cast("long"), divisor.cast("long"))


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)
