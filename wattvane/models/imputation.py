"""Impute demand for days that have weather data but no usable demand."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.columns import clamp
from wattvane.models.baseline import fit_baseline, residual_level, with_baseline
from wattvane.schemas import CITY_DAY_KEY
from wattvane.workspace import pin

MIN_KNOWN_DAYS = 60
LEVEL_RADIUS_DAYS = 10
# Weight and cap applied to the adjacent days' deviation from the local residual level.
_ADJACENT_WEIGHT = 0.5
_MAX_DEVIATION = 0.1


def impute_demand(
    days: DataFrame, holdout_days_of_month: Collection[int] = ()
) -> DataFrame:
    """Return an ``estimate`` for each day with missing demand, given ``demand_days`` with degree days.

    The estimate is the city's baseline for that day's weather, adjusted by the residuals of nearby observed days.
    Demand on ``holdout_days_of_month`` is masked and returned as ``actual``, to measure the imputation error.
    """
    is_holdout = F.dayofmonth("obs_date").isin(list(holdout_days_of_month))
    masked = pin(
        days.filter(F.col("mean_temp").isNotNull()).withColumns(
            {"actual": F.col("demand"), "demand": F.when(~is_holdout, F.col("demand"))}
        )
    )
    model = fit_baseline(masked).filter(F.col("known_days") >= MIN_KNOWN_DAYS)
    day_window = Window.partitionBy("city").orderBy("day_no")
    features = (
        with_baseline(masked, model)
        .withColumn("day_no", F.unix_date("obs_date"))
        .withColumns(
            {
                "level": residual_level(
                    day_window.rangeBetween(-LEVEL_RADIUS_DAYS, LEVEL_RADIUS_DAYS)
                ),
                "adjacent": F.avg("residual").over(day_window.rangeBetween(-1, 1)),
            }
        )
    )
    deviation = F.coalesce(
        clamp(F.col("adjacent") - F.col("level"), _MAX_DEVIATION), F.lit(0.0)
    )
    estimate = F.exp(F.col("baseline") + F.col("level") + _ADJACENT_WEIGHT * deviation)
    return features.filter(F.col("demand").isNull()).select(
        *CITY_DAY_KEY, "actual", estimate.alias("estimate")
    )
