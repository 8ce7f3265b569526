"""Exact ranks and quantiles within groups of any size.

A window sorts each group in a single task. That is fastest for regular groups, but a bottleneck for a skewed
group that holds a large share of the table. ``apply_to_ordered_groups`` estimates group sizes first and runs the
caller's logic twice: with windows on the regular groups, and on the oversized ones with operations that
range-partition each group, sort the partitions in parallel and sum their sizes. Both give the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.columns import alias_columns
from wattvane.operators.joins import null_safe_join, prepare_for_skew_join
from wattvane.workspace import pin

MAX_GROUP_ROWS_SETTING = "spark.wattvane.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
# Maximum number of oversized group keys to broadcast. Above this, all groups are range-partitioned.
MAX_LISTED_GROUPS = 50_000
_SAMPLE_ROWS_AT_LIMIT = 400


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group. Only identical rows may tie in ``order``.

    No task sees more than one range partition: each sums its own rows, after an offset row that holds the total
    of the preceding partitions. The partitions are materialised because their sampled bounds are nondeterministic.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    if not keys:
        partitioned = partitioned.withColumn("_all", F.lit(0))
        keys = ["_all"]
    partitioned = pin(partitioned).withColumns(
        {"_weight": weight, "_is_row": F.lit(True)}
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns(
            {"_weight": F.sum("_weight").over(offset_window), "_is_row": F.lit(False)}
        )
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy("_is_row", *order)
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumn(
            name,
            F.sum("_weight").over(
                partition_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("_is_row")
        .drop("_all", "_slice", "_weight", "_is_row")
    )


@dataclass(frozen=True)
class GroupOps:
    """Order-dependent operations on groups that each fit in a single task."""

    keys: Sequence[str]

    def for_reuse(self, df: DataFrame) -> DataFrame:
        """Prepare an expensive DataFrame for reuse across several of the operations below."""
        return df

    def with_count(self, df: DataFrame, name: str) -> DataFrame:
        """Add the number of rows in the group."""
        return df.withColumn(name, F.count("*").over(Window.partitionBy(*self.keys)))

    def numbered(self, df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
        """Add a 1-based row number within each group. Only identical rows may tie in ``order``."""
        return df.withColumn(
            name, F.row_number().over(Window.partitionBy(*self.keys).orderBy(*order))
        )

    def leading(
        self, df: DataFrame, order: Sequence[str], count: int, name: str
    ) -> DataFrame:
        """Return the first ``count`` rows of each group, with their row numbers."""
        return self.numbered(df, order, name).filter(F.col(name) <= count)

    def with_neighbour(
        self, df: DataFrame, place: str, value: str, offset: int, name: str
    ) -> DataFrame:
        """Add ``value`` from row number ``place + offset`` (lead or lag), or null if there is no such row."""
        return df.withColumn(
            name,
            F.lead(value, offset).over(Window.partitionBy(*self.keys).orderBy(place)),
        )

    def with_mid_rank(self, df: DataFrame, value: str, name: str) -> DataFrame:
        """Add the rank of ``value``, assigning tied values their average rank."""
        rank_window = Window.partitionBy(*self.keys).orderBy(value)
        return df.withColumn(
            name, (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
        )

    def with_median(self, df: DataFrame, value: str, name: str) -> DataFrame:
        """Add the group's exact median of ``value``."""
        return df.withColumn(name, F.median(value).over(Window.partitionBy(*self.keys)))

    def quantiles(
        self, counts: DataFrame, value: str, levels: Mapping[str, float]
    ) -> DataFrame:
        """Compute linearly interpolated quantiles from a ``histogram``, returning one row per group."""
        return counts.groupBy(*self.keys).agg(
            *alias_columns(
                {
                    name: F.percentile(value, level, F.col("count"))
                    for name, level in levels.items()
                }
            )
        )


@dataclass(frozen=True)
class OversizedGroupOps(GroupOps):
    """``GroupOps`` for oversized groups, distributing each group across many tasks."""

    # True if the group count is known to be at most MAX_LISTED_GROUPS, so one row per group can be broadcast.
    are_few: bool = False

    def _attach(self, df: DataFrame, group_stats: DataFrame) -> DataFrame:
        group_stats = prepare_for_skew_join(group_stats)
        return null_safe_join(
            df,
            F.broadcast(group_stats) if self.are_few else group_stats,
            self.keys,
            "left",
        )

    def for_reuse(self, df: DataFrame) -> DataFrame:
        return pin(df)

    def with_count(self, df: DataFrame, name: str) -> DataFrame:
        return self._attach(df, df.groupBy(*self.keys).agg(F.count("*").alias(name)))

    def numbered(self, df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
        return with_running_total(df, self.keys, order, F.lit(1), name)

    def leading(
        self, df: DataFrame, order: Sequence[str], count: int, name: str
    ) -> DataFrame:
        """Return the first ``count`` rows of each group, pruning candidates before the sort.

        Pruning uses cumulative counts by ``order[0]``, which must have low cardinality.
        """
        sort_col = order[0]
        preceding_count = F.sum("count").over(
            Window.partitionBy(*self.keys).orderBy(sort_col)
        ) - F.col("count")
        counts = (
            df.groupBy(*self.keys, sort_col)
            .count()
            .withColumn("_before", preceding_count)
        )
        candidate_keys = prepare_for_skew_join(
            counts.filter(F.col("_before") < count).select(*self.keys, sort_col)
        )
        candidates = null_safe_join(
            df, candidate_keys, [*self.keys, sort_col], "left_semi"
        )
        return super().leading(candidates, order, count, name)

    def with_neighbour(
        self, df: DataFrame, place: str, value: str, offset: int, name: str
    ) -> DataFrame:
        shifted = df.select(
            *self.keys, (F.col(place) - offset).alias(place), F.col(value).alias(name)
        )
        return null_safe_join(df, shifted, [*self.keys, place], "left")

    def with_mid_rank(self, df: DataFrame, value: str, name: str) -> DataFrame:
        counts = histogram(df, self.keys, value)
        cumulative = with_running_total(
            counts, self.keys, [value], F.col("count"), "_last"
        )
        ranks = cumulative.select(
            *self.keys, value, (F.col("_last") - (F.col("count") - 1) / 2).alias(name)
        )
        return null_safe_join(df, prepare_for_skew_join(ranks), [*self.keys, value])

    def with_median(self, df: DataFrame, value: str, name: str) -> DataFrame:
        return self._attach(
            df, self.quantiles(histogram(df, self.keys, value), value, {name: 0.5})
        )

    def quantiles(
        self, counts: DataFrame, value: str, levels: Mapping[str, float]
    ) -> DataFrame:
        cumulative = with_running_total(
            counts, self.keys, [value], F.col("count"), "_last"
        )
        sizes = cumulative.groupBy(*self.keys).agg(F.sum("count").alias("_size"))
        cumulative = (
            self._attach(cumulative, sizes)
            if self.keys
            else cumulative.withColumn("_size", sizes.scalar())
        )

        def quantile(level: float) -> Column:
            position = (F.col("_size") - 1) * level
            lower = F.min(F.when(F.col("_last") > F.floor(position), F.col(value)))
            upper = F.min(F.when(F.col("_last") > F.ceil(position), F.col(value)))
            fraction = F.max(position - F.floor(position))
            return F.when(lower == upper, lower).otherwise(
                (1 - fraction) * lower + fraction * upper
            )

        return cumulative.groupBy(*self.keys).agg(
            *alias_columns({name: quantile(p) for name, p in levels.items()})
        )


def apply_to_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to all groups of ``df``, passing it the ``GroupOps`` implementation suited to their size.

    One Spark job runs eagerly to estimate group sizes. The estimates only choose between two exact methods, so
    every row is processed and the results do not depend on them. Without ``keys`` the whole table is one group.
    """
    spark = df.sparkSession
    max_group_rows = int(
        spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_group_rows)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_size"))
    )
    oversized = (
        sizes.filter(F.col("_size") > max_group_rows)
        .limit(MAX_LISTED_GROUPS + 1)
        .toArrow()
    )
    if oversized.num_rows == 0:
        return transform(df, GroupOps(keys))
    if not keys or oversized.num_rows > MAX_LISTED_GROUPS:
        return transform(df, OversizedGroupOps(keys))
    oversized_keys = F.broadcast(spark.createDataFrame(oversized).select(*keys))
    regular, skewed = (
        null_safe_join(df, oversized_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(regular, GroupOps(keys)).unionByName(
        transform(skewed, OversizedGroupOps(keys, are_few=True))
    )


def histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its frequency in ``count``."""
    return df.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of the non-null values per group, interpolated at position ``level * (n - 1)``."""
    counts = histogram(df, keys, value)
    return apply_to_ordered_groups(
        counts, keys, lambda subset, ops: ops.quantiles(subset, value, levels)
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Each task deduplicates before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def sort_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys`` for display, ascending with nulls last. Use only as the final step."""
    return df.orderBy(*[F.asc_nulls_last(key) for key in keys])


def sort_categories(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    """Sort rows in the given category order, such as cold to hot, instead of alphabetically."""
    return df.orderBy(F.array_position(F.lit(list(order)), F.col(column)))
