"""Estimate pooled heating and cooling effects on log demand, with city and date fixed effects.

Demeaning by city removes the city fixed effects exactly. The panel is unbalanced, so the date fixed effects
require solving a linear system with one unknown per date. A matrix-free conjugate gradient method solves it:
each iteration is one pass over the cities, and only vectors with one entry per date are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattvane.errors import ConvergenceError
from wattvane.workspace import pin

_VARIABLES = ("hdd", "cdd", "log_demand")
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("day_count", "city_count", "date_count")]
    + [(name, pa.float64()) for name in ("heating_effect", "cooling_effect")]
)
# Both are relative to a variable's raw sum of squares: the maximum squared solver residual, and the minimum
# variation that must remain after removing the fixed effects.
_CONVERGENCE_TOLERANCE = 1e-18
_IDENTIFIABILITY_THRESHOLD = 1e-11
# Exact arithmetic would need at most one iteration per date.
MAX_STEPS_PER_DATE = 4


def panel_temperature_effect(days: DataFrame) -> DataFrame:
    """Return one row with the change in log demand per heating and per cooling degree, fitted on ``usable_days``.

    Both effects are null unless both are identifiable.
    """
    city_window = Window.partitionBy("city")
    demeaned = pin(
        days.withColumn("log_demand", F.log("demand")).select(
            "city",
            F.unix_date("obs_date").alias("day"),
            *_VARIABLES,
            *[
                (F.col(name) - F.avg(name).over(city_window)).alias(f"{name}_within")
                for name in _VARIABLES
            ],
        )
    )
    within_cols = [F.col(f"{name}_within") for name in _VARIABLES]
    date_stats = sorted(
        demeaned.groupBy("day")
        .agg(
            F.count("*").alias("cities"),
            F.array(*[F.sum(a) for a in within_cols]).alias("sums"),
            F.array(*[F.sum(a * b) for a in within_cols for b in within_cols]).alias(
                "products"
            ),
            F.array(*[F.sum(F.col(name) * F.col(name)) for name in _VARIABLES]).alias(
                "raw_squares"
            ),
        )
        .collect()
    )
    result = (0, 0, 0, None, None)
    if date_stats:
        dates, cities, sums, products, raw_squares = map(
            np.array, zip(*date_stats, strict=True)
        )
        city_dates = pin(
            demeaned.groupBy("city")
            .agg(F.collect_list("day").alias("days"))
            .select("days")
        )
        scale = raw_squares.sum(axis=0)
        date_effects, residual = _solve_date_fixed_effects(
            city_dates, dates, cities, sums, scale
        )
        gram_matrix = (
            products.sum(axis=0).reshape(3, 3)
            - sums.T @ date_effects
            - date_effects.T @ residual
        )
        result = (
            int(cities.sum()),
            city_dates.count(),
            len(dates),
            *_solve_temperature_effects(gram_matrix, scale),
        )
    return days.sparkSession.createDataFrame(
        pa.table([[value] for value in result], schema=_RESULT_SCHEMA)
    )


def _solve_date_fixed_effects(
    city_dates: DataFrame,
    dates: np.ndarray,
    cities: np.ndarray,
    sums: np.ndarray,
    scale: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run preconditioned conjugate gradient on all three variables at once and return the solution and residual."""
    weights = cities[:, None]
    date_effects = np.zeros_like(sums)
    residual = sums.copy()
    direction = residual / weights
    rho = (residual * direction).sum(axis=0)
    for _ in range(MAX_STEPS_PER_DATE * len(dates)):
        active = rho > _CONVERGENCE_TOLERANCE * scale
        if not active.any():
            return date_effects, residual
        matvec = weights * direction - _sum_of_city_means(city_dates, dates, direction)
        step_size = np.divide(
            rho, (direction * matvec).sum(axis=0), out=np.zeros_like(rho), where=active
        )
        date_effects += step_size * direction
        residual -= step_size * matvec
        rho, prev_rho = (residual * residual / weights).sum(axis=0), rho
        direction = (
            residual / weights
            + np.divide(rho, prev_rho, out=np.zeros_like(rho), where=active) * direction
        )
    raise ConvergenceError(
        f"The date constants did not settle in {MAX_STEPS_PER_DATE} steps per date"
    )


def _sum_of_city_means(
    city_dates: DataFrame, dates: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Average per-date ``values`` over each city's dates, then sum these means over each date's cities."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(values)
        for batch in batches:
            lengths = batch["days"].value_lengths().to_numpy()
            city_idx = np.repeat(np.arange(len(lengths)), lengths)
            date_idx = np.searchsorted(dates, batch["days"].flatten().to_numpy())
            for column in range(len(_VARIABLES)):
                means = np.bincount(city_idx, values[date_idx, column]) / lengths
                totals[:, column] += np.bincount(date_idx, means[city_idx], len(dates))
        yield pa.record_batch([dates, *totals.T], names=["day", *_VARIABLES])

    schema = ", ".join(["day long", *[f"{name} double" for name in _VARIABLES]])
    totals = (
        city_dates.mapInArrow(compute_partial_sums, schema)
        .groupBy("day")
        .sum(*_VARIABLES)
    )
    return np.array(sorted(totals.collect()))[:, 1:]


def _solve_temperature_effects(
    gram_matrix: np.ndarray, scale: np.ndarray
) -> tuple[float | None, float | None]:
    xtx = gram_matrix[:2, :2]
    norms = np.sqrt(scale[:2])
    if (
        not norms.all()
        or np.linalg.eigvalsh(xtx / np.outer(norms, norms)).min()
        <= _IDENTIFIABILITY_THRESHOLD
    ):
        return None, None
    return tuple(np.linalg.solve(xtx, gram_matrix[:2, 2]).tolist())
