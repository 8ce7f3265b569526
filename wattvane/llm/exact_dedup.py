"""Sort-based exact deduplication using only DataFrame functions.

Normalised texts are range-partitioned using sampled splitters. Spark's external sort makes equal texts adjacent
within each range, and a full comparison with the previous text marks the start of each group. Equality never relies
on a hash. To handle skew, a text frequent enough to span several splitters is salted across that many buckets, and
the rows kept in each bucket are deduplicated in a second pass.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.llm.corpus import (
    WHITESPACE,
    document_key,
    filter_by_document_keys,
    evaluate_once,
    run_steps,
    text_or_empty,
)

# These limits cap the collected sample at about 80 MB and the splitters, which are embedded in the query plan, at 4 MB.
MAX_RANGES = 50_000
_PREFIX_BYTES = 32
_SAMPLES_PER_RANGE = 20
_RANGES_PER_PARTITION = 8


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    prefer: Column | None = None,
) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Texts are compared after applying ``normalise``, and ``text_sha256`` is the digest of the normalised text. Each
    group keeps the row with the highest ``prefer`` value, breaking ties by lowest id. Exactly one row per group is
    marked ``kept``, even among identical rows. Null text is treated as empty, null ids and preferences sort last,
    and empty input returns no rows. Texts are compared in full regardless of length.
    """
    groups_df = _build_duplicate_groups(docs, normalise, prefer)
    return groups_df.select(
        F.col("key.id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    prefer: Column | None = None,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    return filter_by_document_keys(
        docs, _build_duplicate_groups(docs, normalise, prefer).filter("kept")
    )


def _build_duplicate_groups(
    docs: DataFrame, normalise: Callable[[Column], Column], prefer: Column | None
) -> DataFrame:
    def select_dedup_columns(df: DataFrame) -> DataFrame:
        return df.select(
            document_key().alias("key"),
            (F.lit(0) if prefer is None else prefer).alias("preference"),
            normalise(text_or_empty()).cast("binary").alias("content"),
        )

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(_RANGES_PER_PARTITION * num_partitions, MAX_RANGES)
    sample_df = docs.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(docs.count(), 1)), seed=0
    )
    sort_keys = sorted(
        key
        for (key,) in select_dedup_columns(sample_df)
        .select(_prefix_sort_key(F.col("content")))
        .collect()
    )
    splitters = Counter(sort_keys[::_SAMPLES_PER_RANGE])
    runs_df = run_steps(
        docs.sparkSession,
        lambda: _group_sorted_runs(
            _assign_range_partitions(select_dedup_columns(docs), splitters)
        ),
    )
    return (
        _merge_split_groups(runs_df)
        if any(count > 1 for count in splitters.values())
        else runs_df
    )


def _prefix_sort_key(content: Column) -> Column:
    """Build a compact sort key from the text's prefix and hash. The hash avoids skew from boilerplate prefixes."""
    return F.concat_ws(
        " ", F.hex(F.substring(content, 1, _PREFIX_BYTES)), F.hex(F.xxhash64(content))
    )


def _assign_range_partitions(df: DataFrame, splitters: Counter) -> DataFrame:
    """Assign each row a ``range`` by binary search, plus a salt (``piece``) if its text matches a repeated splitter."""
    sorted_splitters = sorted(splitters) or [""]
    bounds = F.split(F.lit(",".join(sorted_splitters)), ",")
    salt_counts = F.split(
        F.lit(",".join(str(splitters[key]) for key in sorted_splitters)), ","
    ).cast("array<int>")
    steps = F.lit(
        [1 << power for power in reversed(range(len(sorted_splitters).bit_length()))]
    )

    def find_partition(sort_key: Column) -> Column:
        def advance_search(index: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(bounds, index + step) < sort_key, index + step
            ).otherwise(index)

        def add_salt(range_index: Column) -> Column:
            is_hot_key = (F.get(bounds, range_index) == sort_key) & (
                F.get(salt_counts, range_index) > 1
            )
            salt = F.when(
                is_hot_key, F.pmod(F.xxhash64("key"), F.get(salt_counts, range_index))
            )
            return F.struct(range_index.alias("range"), salt.alias("piece"))

        return evaluate_once(F.aggregate(steps, F.lit(0), advance_search), add_salt)

    return df.select(
        "*",
        F.inline(
            F.array(evaluate_once(_prefix_sort_key(F.col("content")), find_partition))
        ),
    )


def _preference_order() -> list[Column]:
    return [F.desc_nulls_last("preference"), F.asc("key")]


def _group_sorted_runs(df: DataFrame) -> DataFrame:
    """Sort each salted range and mark the row to keep in each run of equal texts. All windows share one shuffle."""
    sort_window = Window.partitionBy("range", "piece").orderBy(
        "content", *_preference_order()
    )
    flagged_df = df.withColumns(
        {
            "place": F.row_number().over(sort_window),
            "kept": ~F.col("content").eqNullSafe(F.lag("content").over(sort_window)),
        }
    )
    pruned_df = flagged_df.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.when(
                F.col("kept") & F.col("piece").isNotNull(), F.col("content")
            ),
        }
    )
    cumulative_window = (
        Window.partitionBy("range", "piece")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "piece", "run")
    return pruned_df.withColumn(
        "run", F.count_if("kept").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.max(F.when(F.col("kept"), F.col("key.id"))).over(run_window),
            "group_size": F.count("*").over(run_window),
        }
    )


def _merge_split_groups(runs_df: DataFrame) -> DataFrame:
    """Merge duplicate groups that were split by salting. There is at most about one salted run per splitter."""
    content_window = Window.partitionBy("content")
    rank_window = content_window.orderBy(*_preference_order())
    merged_df = runs_df.filter(F.col("content").isNotNull()).select(
        "range",
        "piece",
        "run",
        F.first("keep_id").over(rank_window).alias("winner"),
        F.sum("group_size").over(content_window).alias("total"),
        (F.row_number().over(rank_window) == 1).alias("wins"),
    )
    return runs_df.join(
        F.broadcast(merged_df), ["range", "piece", "run"], "left"
    ).withColumns(
        {
            "keep_id": F.when(F.col("wins").isNull(), F.col("keep_id")).otherwise(
                F.col("winner")
            ),
            "group_size": F.coalesce("total", "group_size"),
            "kept": F.col("kept") & F.coalesce("wins", F.lit(True)),
        }
    )
