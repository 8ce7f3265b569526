"""Least squares regression that aggregates moments in parallel and solves each fit with column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.columns import clip_lower, alias_columns, has_variance
from wattvane.workspace import pin

# A predictor is collinear if the earlier predictors leave less than this fraction of its variance unexplained.
COLLINEARITY_THRESHOLD = 1e-10


def merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial regression moments per group, or globally if ``keys`` is empty.

    The moments of a set of points are ``n``, the ``mean_``, ``min_`` and ``max_`` of ``x`` and ``y``, and the
    centred sums ``sxx``, ``sxy`` and ``syy``.

    Sums of squares are centred on the combined mean for numerical stability on large, low-variance values.
    With ``keys``, each group is processed by a single task, so it must have few rows, such as one per day.
    """
    n = F.col("n")
    if keys:
        window = Window.partitionBy(*keys)
        centre_x, centre_y = (
            F.sum(n * F.col(m)).over(window) / F.sum(n).over(window)
            for m in ("mean_x", "mean_y")
        )
    else:
        moments = pin(moments)
        centre_x, centre_y = (
            moments.agg(F.sum(n * F.col(m)) / F.sum(n)).scalar()
            for m in ("mean_x", "mean_y")
        )
    dx, dy = F.col("dx"), F.col("dy")
    centred = moments.withColumns(
        {"dx": F.col("mean_x") - centre_x, "dy": F.col("mean_y") - centre_y}
    )
    return centred.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        (F.sum(n * F.col("mean_x")) / F.sum(n)).alias("mean_x"),
        (F.sum(n * F.col("mean_y")) / F.sum(n)).alias("mean_y"),
        F.sum(F.col("sxx") + n * dx * dx).alias("sxx"),
        F.sum(F.col("sxy") + n * dx * dy).alias("sxy"),
        F.sum(F.col("syy") + n * dy * dy).alias("syy"),
        *[F.min(name).alias(name) for name in ("min_x", "min_y")],
        *[F.max(name).alias(name) for name in ("max_x", "max_y")],
    )


def pearson() -> Column:
    """Compute the Pearson correlation from merged moments, or null if either variable is constant."""
    both_vary = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return F.when(both_vary, F.try_divide("sxy", F.sqrt("sxx") * F.sqrt("syy")))


def ols_fit() -> list[Column]:
    """Compute ``r2``, ``slope`` and ``intercept`` from merged moments: null for constant x, slope 0 for constant y."""
    x_varies = F.col("min_x") < F.col("max_x")
    y_is_constant = F.col("min_y") == F.col("max_y")
    slope = F.try_divide("sxy", "sxx")
    fit = {
        "r2": F.when(y_is_constant, 1.0).otherwise(
            F.try_divide(slope * F.col("sxy"), "syy")
        ),
        "slope": F.when(y_is_constant, 0.0).otherwise(slope),
        "intercept": F.when(y_is_constant, F.col("min_y")).otherwise(
            F.col("mean_y") - slope * F.col("mean_x")
        ),
    }
    return [F.when(x_varies, value).alias(name) for name, value in fit.items()]


def least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    coefficients: Mapping[str, str],
    **extra_aggs: Column,
) -> DataFrame:
    """Fit a multiple linear regression with an intercept, returning one row per group. Inputs must be non-null.

    ``coefficients`` maps each predictor to its coefficient column name. The other output columns are ``n``,
    ``intercept``, ``target_mean``, ``target_variance``, ``residual_variance``, ``target_varies`` and
    ``is_unique``, plus the aggregates in ``extra_aggs``. A constant predictor gets coefficient 0. So does one
    that is collinear with earlier predictors, in which case ``is_unique`` is false.
    """
    moments = df.groupBy(*keys).agg(
        *alias_columns(_covariances([*coefficients, target]) | extra_aggs)
    )
    return _solve_normal_equations(moments, list(coefficients.values()))


def pooled_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    coefficients: Mapping[str, str],
    weight: str,
    prior_weight: float,
) -> DataFrame:
    """Fit weighted ``least_squares``, adding ``prior_weight`` pseudo-observations of pooled covariance per group.

    A group with plenty of data keeps its own coefficients. If a predictor barely varies within a group, its
    otherwise unstable coefficient shrinks to the pooled estimate. Weights must be positive; ``n`` is their sum.
    """
    moments = pin(
        df.groupBy(*keys).agg(
            *alias_columns(
                _weighted_covariances([*coefficients, target], F.col(weight))
            )
        )
    )
    n = F.col("n")
    cov_columns = [name for name in moments.columns if name.startswith("_cov")]
    variance_flags = [name for name in moments.columns if name.startswith("_varies")]
    pooled = moments.agg(
        *[(F.sum(n * F.col(name)) / F.sum(n)).alias(name) for name in cov_columns],
        *[F.max(name).alias(name) for name in variance_flags],
    ).first()
    regularised = {
        name: F.col(name) + F.lit(pooled[name]) * prior_weight / n
        for name in cov_columns
    }
    regularised |= {name: F.lit(bool(pooled[name])) for name in variance_flags}
    return _solve_normal_equations(
        moments.withColumns(regularised), list(coefficients.values())
    )


def fitted_value(coefficients: Mapping[str, str]) -> Column:
    """Compute the prediction for a row that has both the predictor and coefficient columns."""
    return sum(
        (F.col(name) * F.col(predictor) for predictor, name in coefficients.items()),
        F.col("intercept"),
    )


def _covariances(columns: Sequence[str]) -> dict[str, Column]:
    variables = [F.col(name) for name in columns]
    moments = {"n": F.count("*")}
    for i, variable in enumerate(variables):
        moments |= {f"_mean{i}": F.avg(variable), f"_varies{i}": has_variance(variable)}
        moments |= {
            f"_cov{i}{j}": F.covar_pop(variable, variables[j])
            for j in range(i, len(variables))
        }
    return moments


def _weighted_covariances(columns: Sequence[str], weight: Column) -> dict[str, Column]:
    """Build weighted moments from uncentred sums. Loses precision if spread is tiny relative to magnitude."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variables = [F.col(name) for name in columns]
    moments = {"n": F.sum(weight)}
    for i, x_i in enumerate(variables):
        moments |= {f"_mean{i}": weighted_mean(x_i), f"_varies{i}": has_variance(x_i)}
        for j, x_j in enumerate(variables[i:], start=i):
            moments[f"_cov{i}{j}"] = weighted_mean(x_i * x_j) - weighted_mean(
                x_i
            ) * weighted_mean(x_j)
    return moments


def _solve_normal_equations(moments: DataFrame, coef_names: Sequence[str]) -> DataFrame:
    """Run Gaussian elimination on the upper triangle of the covariance matrix, whose last column is the target."""
    target_idx = len(coef_names)
    cov = {
        (i, j): F.col(f"_cov{i}{j}")
        for i in range(target_idx + 1)
        for j in range(i, target_idx + 1)
    }
    varies = [F.col(f"_varies{i}") for i in range(target_idx + 1)]
    df = moments.withColumns(
        {
            "target_mean": F.col(f"_mean{target_idx}"),
            "target_variance": cov[target_idx, target_idx],
            "target_varies": varies[target_idx],
            **{
                f"_floor{k}": cov[k, k] * COLLINEARITY_THRESHOLD
                for k in range(target_idx)
            },
        }
    )
    is_unique = F.lit(True)
    for k in range(target_idx):
        is_valid_pivot = varies[k] & (cov[k, k] > F.col(f"_floor{k}"))
        df = df.withColumn(
            f"_scale{k}", F.when(is_valid_pivot, 1 / cov[k, k]).otherwise(0.0)
        )
        scale = F.col(f"_scale{k}")
        is_unique &= ~varies[k] | (scale > 0)
        df = df.withColumns(
            {
                f"_cov{i}{j}": cov[i, j] - cov[k, i] * cov[k, j] * scale
                for i, j in cov
                if i > k
            }
        )
    intercept = F.col("target_mean")
    for k in reversed(range(target_idx)):
        explained = sum(
            (cov[k, j] * F.col(coef_names[j]) for j in range(k + 1, target_idx)),
            F.lit(0.0),
        )
        scale = F.col(f"_scale{k}")
        df = df.withColumn(
            coef_names[k],
            F.when(scale > 0, (cov[k, target_idx] - explained) * scale).otherwise(0.0),
        )
        intercept -= F.col(coef_names[k]) * F.col(f"_mean{k}")
    df = df.withColumns(
        {
            "intercept": intercept,
            "residual_variance": clip_lower(cov[target_idx, target_idx], 0.0),
            "is_unique": is_unique,
        }
    )
    temp_prefixes = ("_mean", "_varies", "_cov", "_floor", "_scale")
    return df.drop(*[name for name in df.columns if name.startswith(temp_prefixes)])
