"""Bounded-size summaries of the energy table, using approximate quantiles and HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.functions.dates import month_start
from wattvane.operators.sites import attach_state

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# The rank error is at most 1 / 1000 of the group size.
QUANTILE_ACCURACY = 1000
# 2**15 registers give a standard error of about 0.6% in at most 32 KB per sketch.
SKETCH_BITS = 15


def demand_quantiles(
    energy: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate demand percentiles per city and type, and per type across all cities (null ``city``)."""
    valid_rows = energy.dropna(subset=["type_code", "demand"])
    quantiles = F.percentile_approx(
        "demand", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    agg_exprs = [F.count("*").alias("value_count"), quantiles.alias("levels")]
    summary = valid_rows.groupBy("city", "type_code").agg(*agg_exprs)
    summary = summary.unionByName(
        valid_rows.groupBy("type_code").agg(*agg_exprs), allowMissingColumns=True
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "levels")).alias(
        "pct", "demand"
    )
    return summary.select("*", by_percent).select(
        "city", "type_code", "pct", "value_count", "demand"
    )


def coverage_summaries(energy: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and mergeable sketches of distinct city-days and series per state and month.

    A city's days in a month are encoded as one bitmask, so only about one row per series and month is shuffled.
    """
    series_keys = ["subregion", "type_code", "report_zone"]
    # xxhash64 skips nulls, so hash the null flags too to distinguish which columns are null.
    series_hash = F.xxhash64(
        "city", *series_keys, *[F.isnull(key) for key in series_keys]
    )
    series_months = (
        energy.filter(F.col("obs_date").isNotNull())
        .groupBy(
            "city",
            month_start("obs_date").alias("month_start"),
            series_hash.alias("series"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(F.expr("shiftleft(1L, day(obs_date))")).alias("days"),
        )
    )
    city_months = series_months.groupBy("city", "month_start").agg(
        F.sum("rows").alias("rows"),
        F.bit_or("days").alias("days"),
        F.hll_sketch_agg("series", SKETCH_BITS).alias("series"),
    )
    reported_days = F.filter(
        F.sequence(F.lit(1), F.lit(31)), lambda day: F.bit_get("days", day) == 1
    )
    is_first = F.col("position") == 0
    return (
        attach_state(city_months, sites)
        .select("*", F.posexplode(reported_days).alias("position", "day"))
        .withColumns(
            {name: F.when(is_first, F.col(name)) for name in ("rows", "series")}
        )
        .groupBy("state_name", "month_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_agg(
                F.xxhash64("city", "month_start", "day"), SKETCH_BITS
            ).alias("city_day_sketch"),
            F.hll_union_agg("series", True).alias("series_sketch"),
        )
    )


def coverage_counts(summaries: DataFrame) -> DataFrame:
    """Roll up ``coverage_summaries`` into distinct count estimates per state and month, per state, and overall."""
    grain = F.get(F.lit(["state_month", "state", "all"]), F.bit_count(F.grouping_id()))
    counts = summaries.rollup("state_name", "month_start").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("city_day_sketch")).alias("city_days"),
        F.hll_sketch_estimate(F.hll_union_agg("series_sketch")).alias("series_count"),
    )
    return counts.select(
        "grain", "state_name", "month_start", "row_count", "city_days", "series_count"
    )
