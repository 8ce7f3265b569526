"""Baseline demand model using only weather and calendar features, which the forecasting models then refine.

It is fitted on log demand, so effects are relative and can be pooled across locations of any size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattvane.functions.columns import clamp
from wattvane.functions.temperature import cooling_degrees, heating_degrees
from wattvane.operators.regression import fitted_value, pooled_least_squares

# Knots of the piecewise linear temperature response, in addition to the standard 65 degrees Fahrenheit.
COLD_BELOW = 58.0
HEAT_ABOVE = 72.0
# Weather does not move demand this far from its median, so such a day is as likely to be bad data as valid.
FAULT_LOG_RATIO = math.log(3)
PRIOR_DAYS = 5
# Large enough to track a change of units, while keeping forecasts finite after an extreme outlier.
_MAX_RESIDUAL = math.log(10_000)

_TERMS = {name: f"{name}_effect" for name in ("hdd", "cdd", "weekend", "cold", "heat")}


def _with_predictors(days: DataFrame) -> DataFrame:
    return days.withColumns(
        {
            "cold": heating_degrees("mean_temp", COLD_BELOW),
            "heat": cooling_degrees("mean_temp", HEAT_ABOVE),
            "log_demand": F.log("demand"),
        }
    )


def robust_weight(log_deviation: Column) -> Column:
    """Return a weight that is near 1 for deviations well within ``FAULT_LOG_RATIO`` and decays steeply beyond it."""
    return 1 / (1 + (clamp(log_deviation, _MAX_RESIDUAL) / FAULT_LOG_RATIO) ** 8)


def fit_baseline(
    days: DataFrame, keys: Sequence[str] = ("city",), weight: Column | float = 1.0
) -> DataFrame:
    """Fit coefficients per key on the ``with_degree_days`` rows that have both demand and temperature.

    ``known_days`` counts those rows, and ``median_demand`` is their exact median. Each row is weighted by ``weight``
    times its ``robust_weight``, so outliers are downweighted rather than dropped.
    """
    key_window = Window.partitionBy(*keys)
    observed = _with_predictors(
        days.dropna(subset=["demand", "mean_temp"])
    ).withColumns(
        {
            "known_days": F.count("*").over(key_window),
            "median_demand": F.median("demand").over(key_window),
        }
    )
    log_median = F.log("median_demand")
    deviation = F.col("log_demand") - log_median
    weighted = observed.withColumns(
        {
            "target": log_median + clamp(deviation, FAULT_LOG_RATIO),
            "weight": weight * robust_weight(deviation),
        }
    )
    group_cols = [*keys, "known_days", "median_demand"]
    fits = pooled_least_squares(
        weighted, group_cols, "target", _TERMS, "weight", PRIOR_DAYS
    )
    return fits.select(
        *group_cols,
        "intercept",
        *_TERMS.values(),
        F.sqrt("residual_variance").alias("noise"),
    )


def with_baseline(
    days: DataFrame, model: DataFrame, keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Add the predicted log demand as ``baseline`` and, where demand is observed, the ``residual``."""
    log_median = F.log("median_demand")
    return (
        _with_predictors(days)
        .join(model, list(keys))
        .withColumn(
            "baseline",
            log_median + clamp(fitted_value(_TERMS) - log_median, FAULT_LOG_RATIO),
        )
        .withColumn(
            "residual", clamp(F.col("log_demand") - F.col("baseline"), _MAX_RESIDUAL)
        )
    )


def residual_level(window: WindowSpec) -> Column:
    """Return the trimmed mean of ``residual`` over the window, or 0 if it has fewer than three values.

    The minimum and maximum are excluded so that a single spike cannot skew the mean.
    """
    count = F.count("residual").over(window)
    total = F.sum("residual").over(window)
    extremes = F.min("residual").over(window) + F.max("residual").over(window)
    return F.when(count > 2, (total - extremes) / (count - 2)).otherwise(0.0)
