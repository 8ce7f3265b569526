"""Bootstrap confidence intervals and robust regression for each city's demand-temperature slope.

Both methods make hundreds of passes over a city's data. Spark reduces the tables to one point per city-day
and distributes the cities across the cluster; NumPy then iterates over each city's few hundred points.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.errors import ConvergenceError
from wattvane.functions.temperature import is_plausible

MIN_POINTS = 60
MIN_DISTINCT_VALUES = 10
MAX_HUBER_STEPS = 500


def _fit_each_city(
    days: DataFrame, fit: Callable[[str, np.ndarray, np.ndarray], tuple], schema: str
) -> DataFrame:
    """Apply ``fit(city, tmax, demand)`` to each city with enough data points, sorted by date."""
    series = (
        days.where(F.col("demand").isNotNull() & is_plausible("tmax"))
        .repartition("city")
        .groupBy("city")
        .agg(
            F.sort_array(F.collect_list(F.struct("obs_date", "tmax", "demand"))).alias(
                "points"
            )
        )
        .select(
            "city",
            F.size("points").cast("long").alias("day_count"),
            "points.tmax",
            "points.demand",
        )
    )
    distinct_count = F.least(
        F.size(F.array_distinct("tmax")), F.size(F.array_distinct("demand"))
    )

    @F.pandas_udf(schema)
    def fit_batch(city: pd.Series, tmax: pd.Series, demand: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(fit, city, tmax, demand)))

    return (
        series.where(
            (F.col("day_count") >= MIN_POINTS) & (distinct_count >= MIN_DISTINCT_VALUES)
        )
        .select("city", "day_count", fit_batch("city", "tmax", "demand").alias("fit"))
        .select("city", "day_count", "fit.*")
    )


def bootstrap_slope_interval(
    days: DataFrame, resamples: int = 400, seed: int = 0
) -> DataFrame:
    """Estimate each city's slope of demand on ``tmax`` in ``demand_days``, with a 95% percentile bootstrap interval.

    Sampling is seeded by city name, so results are deterministic across reruns and task retries.
    """

    def fit(
        city: str, tmax: np.ndarray, demand: np.ndarray
    ) -> tuple[float, float, float]:
        x, y = tmax - tmax.mean(), demand - demand.mean()
        rng = np.random.default_rng(
            [seed, int.from_bytes(hashlib.sha256(city.encode()).digest()[:8])]
        )
        sample_idx = rng.integers(len(x), size=(resamples, len(x)))
        xs = x[sample_idx]
        xs -= xs.mean(axis=1, keepdims=True)
        sum_xx = np.einsum("ij,ij->i", xs, xs)
        sum_xy = np.einsum("ij,ij->i", xs, y[sample_idx])
        low, high = np.percentile(sum_xy[sum_xx > 0] / sum_xx[sum_xx > 0], [2.5, 97.5])
        return x @ y / (x @ x), low, high

    return _fit_each_city(
        days, fit, "slope double, slope_low double, slope_high double"
    )


def fit_robust_trend(days: DataFrame) -> DataFrame:
    """Fit a Huber regression of demand on ``tmax`` for each city in ``demand_days``.

    The loss is quadratic up to ``cutoff``, twice the median absolute OLS residual, and linear beyond it.
    """
    schema = "cutoff double, slope double, intercept double, huber_loss double"
    return _fit_each_city(
        days, lambda _, tmax, demand: _fit_huber_regression(tmax, demand), schema
    )


def _fit_huber_regression(
    tmax: np.ndarray, demand: np.ndarray
) -> tuple[float, float, float, float]:
    design = np.column_stack([np.ones_like(tmax), tmax - tmax.mean()])
    coeffs = np.linalg.solve(design.T @ design, design.T @ demand)
    cutoff = 2 * np.median(np.abs(demand - design @ coeffs))

    def huber_loss(candidate: np.ndarray) -> float:
        abs_error = np.abs(demand - design @ candidate)
        return np.where(
            abs_error <= cutoff,
            abs_error * abs_error / 2,
            cutoff * (abs_error - cutoff / 2),
        ).sum()

    for _ in range(MAX_HUBER_STEPS):
        if not cutoff > 0:
            break
        residual = demand - design @ coeffs
        gradient = design.T @ np.clip(residual, -cutoff, cutoff)
        weights = cutoff / np.maximum(np.abs(residual), cutoff)
        # A Newton step converges once the inlier set is stable; a reweighted (IRLS) step always reduces the loss.
        steps = [
            np.linalg.lstsq((design.T * w) @ design, gradient, rcond=None)[0]
            for w in (weights == 1, weights)
        ]
        new_coeffs = min((coeffs + step for step in steps), key=huber_loss)
        if not huber_loss(new_coeffs) < huber_loss(coeffs):
            break
        coeffs = new_coeffs
    else:
        raise ConvergenceError(
            f"A robust line did not settle in {MAX_HUBER_STEPS} steps"
        )
    return cutoff, coeffs[1], coeffs[0] - coeffs[1] * tmax.mean(), huber_loss(coeffs)
