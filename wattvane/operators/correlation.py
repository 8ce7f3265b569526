"""Correlation between demand and daily maximum temperature, with each paired energy row as one observation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.columns import alias_columns, has_variance
from wattvane.operators.joins import prepare_for_skew_join
from wattvane.operators.ordering import GroupOps, apply_to_ordered_groups
from wattvane.operators.pairing import complete_pairs, merge_inner, paired_days
from wattvane.operators.regression import merge_moments, ols_fit, pearson
from wattvane.schemas import CITY_DAY_KEY
from wattvane.workspace import pin

# Initial oversampling factor: the expected number of candidates per sampled row.
CONTENDERS_PER_PLACE = 2.0


def _city_moments(days: DataFrame) -> DataFrame:
    """Compute per-city moments. Daily aggregates suffice, since all points of a city-day share one temperature."""
    count = F.col("demand_count")
    moments = {
        "n": count,
        **dict.fromkeys(["mean_x", "min_x", "max_x"], F.col("tmax")),
        **dict.fromkeys(["sxx", "sxy"], F.lit(0.0)),
        "mean_y": F.col("demand_sum") / count,
        "min_y": F.col("demand_min"),
        "max_y": F.col("demand_max"),
        "syy": F.col("demand_variance") * count,
    }
    return merge_moments(
        days.filter(F.col("tmax").isNotNull() & (count > 0)).select(
            "city", *alias_columns(moments)
        ),
        ["city"],
    )


def _regression_statistics() -> list[Column]:
    return [
        F.coalesce("n", F.lit(0)).alias("pair_count"),
        pearson().alias("r"),
        *ols_fit(),
    ]


def ols_by_city(days: DataFrame) -> DataFrame:
    """Compute each city's correlation and OLS fit of demand on ``tmax`` from ``paired_days``."""
    return _city_moments(days).select("city", *_regression_statistics())


def demand_correlation(days: DataFrame) -> DataFrame:
    """Return one row with the correlation and OLS fit of demand on ``tmax``, pooling all cities in ``paired_days``."""
    return merge_moments(_city_moments(days), []).select(*_regression_statistics())


def correlation_points(
    weather: DataFrame, energy: DataFrame, city_fits: DataFrame
) -> DataFrame:
    """Return every point with its ``fitted`` value, using the ``city_fits`` from ``ols_by_city``.

    Fitted values are computed on the weather side of the join, so energy rows are never shuffled by city alone.
    """
    fitted = F.col("intercept") + F.col("slope") * F.col("tmax")
    with_coefficients = weather.join(
        prepare_for_skew_join(city_fits.select("city", "slope", "intercept")), "city"
    )
    fitted_days = with_coefficients.select(
        *CITY_DAY_KEY, "tmax", fitted.alias("fitted")
    )
    return complete_pairs(merge_inner(fitted_days, energy)).select(
        "seq", *CITY_DAY_KEY, "tmax", "demand", "fitted"
    )


def scatter_sample(
    weather: DataFrame, energy: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` points per city uniformly; ``weight`` is the number of points each one represents.

    Each point is hashed to a key between 0 and 1 and the lowest keys are kept (bottom-k sampling), so the sample
    is independent of row order and partitioning. Only candidates below a threshold are sorted. If any city gets
    too few, sampling is retried with a higher threshold, so the result matches that of a full sort.
    """
    days = paired_days(weather, energy).filter(F.col("tmax").isNotNull())
    totals = prepare_for_skew_join(
        days.groupBy("city").agg(F.sum("demand_count").alias("points"))
    )
    city_sample_size = F.least("points", F.lit(size))
    expected_count, max_points = (
        totals.agg(F.sum(city_sample_size), F.max("points")).fillna(0).first()
    )
    sample_key = F.xxhash64("city", "seq", "obs_date", F.lit(seed)) / 2.0**64 + 0.5
    points = complete_pairs(merge_inner(weather.join(totals, "city"), energy))
    points = points.select(
        "seq", *CITY_DAY_KEY, "tmax", "demand", "points", sample_key.alias("ticket")
    )

    city_groups = GroupOps(["city"])
    threshold = CONTENDERS_PER_PLACE * size
    while True:
        candidates = points.filter(F.col("ticket") * F.col("points") <= threshold)
        sampled = pin(
            city_groups.leading(
                candidates, ["ticket", "seq", "obs_date"], size, "place"
            )
        )
        if threshold >= max_points or sampled.count() == expected_count:
            break
        threshold *= 4
    numbered = city_groups.numbered(
        sampled, ["seq", "obs_date"], "sample_no"
    ).withColumn("weight", F.col("points") / city_sample_size)
    return numbered.select(
        "city", "sample_no", "seq", "obs_date", "tmax", "demand", "weight"
    )


def safe_corr(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null where ``corr`` would fail on a constant column."""
    return F.when(
        has_variance(x) & has_variance(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def rank_correlation(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Compute Spearman's ``rho``, which is robust to outliers, between ``tmax`` and demand per city and type."""
    keys = ["city", "type_code"]

    def correlate_ranks(df: DataFrame, groups: GroupOps) -> DataFrame:
        points = groups.for_reuse(
            complete_pairs(merge_inner(weather, df)).select(*keys, "tmax", "demand")
        )
        ranked = groups.with_mid_rank(
            groups.with_mid_rank(points, "tmax", "tmax_rank"), "demand", "demand_rank"
        )
        return ranked.groupBy(*keys).agg(
            F.count("*").alias("pair_count"),
            safe_corr("tmax_rank", "demand_rank").alias("rho"),
        )

    return apply_to_ordered_groups(
        energy.select(*keys, "obs_date", "demand"), keys, correlate_ranks
    )
