"""Model each city's demand as a base load plus linear heating, cooling and weekend effects.

All functions take ``usable_days``, which has one row per city-day, so a city's rows fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.dates import month_start
from wattvane.functions.temperature import cooling_degrees, heating_degrees
from wattvane.operators.daily import with_degree_days
from wattvane.operators.joins import shuffled
from wattvane.operators.regression import fitted_value, least_squares
from wattvane.schemas import CITY_DAY_KEY

MIN_DAYS = 60
_WEATHER_TERMS = {"hdd": "heating_slope", "cdd": "cooling_slope"}
_TERMS = {**_WEATHER_TERMS, "weekend": "weekend_effect"}
# Fits whose errors differ by less than this fraction of the demand variance are treated as tied.
_TIE_TOLERANCE = 1e-12


def _is_valid_fit() -> Column:
    return F.col("target_varies") & F.col("is_unique")


def _fit_eligible_cities(days: DataFrame) -> DataFrame:
    return least_squares(days, ["city"], "demand", _TERMS).filter(
        _is_valid_fit() & (F.col("n") >= MIN_DAYS)
    )


def fit_degree_day_model(days: DataFrame) -> DataFrame:
    """Return one row of coefficients per city with enough days, non-constant demand and a unique solution."""
    return _fit_eligible_cities(days).select(
        "city",
        F.col("n").alias("day_count"),
        F.col("intercept").alias("base_load"),
        *_TERMS.values(),
        (1 - F.col("residual_variance") / F.col("target_variance")).alias("r2"),
    )


def _with_coefficients(days: DataFrame) -> DataFrame:
    """Join each fitted city's days to its coefficients. The fit and the join share one shuffle by city."""
    days = with_degree_days(
        days.select(*CITY_DAY_KEY, "mean_temp", "demand").repartition("city")
    )
    return days.join(shuffled(_fit_eligible_cities(days)), "city")


def weather_normalized_demand(days: DataFrame) -> DataFrame:
    """Decompose each fitted city's monthly mean demand into heating, cooling and weather-normalized components."""
    monthly = _with_coefficients(days).groupBy(
        "city", month_start("obs_date").alias("month_start")
    )
    return monthly.agg(
        F.count("*").alias("day_count"),
        F.avg("demand").alias("mean_demand"),
        F.avg(F.col("hdd") * F.col("heating_slope")).alias("heating_part"),
        F.avg(F.col("cdd") * F.col("cooling_slope")).alias("cooling_part"),
    ).withColumn(
        "normalized_demand",
        F.col("mean_demand") - F.col("heating_part") - F.col("cooling_part"),
    )


def warming_scenarios(days: DataFrame, degrees: Sequence[int] = (2, 4, 6)) -> DataFrame:
    """Estimate the change in mean and peak daily demand per fitted city for each Fahrenheit increase in ``degrees``."""
    scenario_temp = F.col("mean_temp") + F.col("warming")
    heating_change = (heating_degrees(scenario_temp) - F.col("hdd")) * F.col(
        "heating_slope"
    )
    cooling_change = (cooling_degrees(scenario_temp) - F.col("cdd")) * F.col(
        "cooling_slope"
    )
    fitted = fitted_value(_TERMS)
    scenarios = _with_coefficients(days).withColumn(
        "warming", F.explode(F.lit(list(degrees)))
    )
    return scenarios.groupBy("city", "warming").agg(
        F.avg(heating_change).alias("heating_change"),
        F.avg(cooling_change).alias("cooling_change"),
        (F.avg(heating_change + cooling_change) / F.avg("demand")).alias(
            "change_share"
        ),
        (F.max(fitted + heating_change + cooling_change) - F.max(fitted)).alias(
            "peak_change"
        ),
    )


def detect_level_shifts(days: DataFrame, min_segment_days: int = 30) -> DataFrame:
    """Find the best single change point in each city's residuals and the size of the mean shift.

    Cumulative sums give the mean on both sides of every candidate split in one pass.
    """
    date_window = Window.partitionBy("city").orderBy("obs_date")
    residual = F.col("residual")
    n_before = F.col("days_before")
    n_after = F.col("n") - F.col("days_before")
    mean_shift = (F.col("total") - F.col("total_before")) / n_after - F.col(
        "total_before"
    ) / n_before
    splits = (
        _with_coefficients(days)
        .withColumn("residual", F.col("demand") - fitted_value(_TERMS))
        .withColumns(
            {
                "days_before": F.row_number().over(date_window) - 1,
                "total_before": F.sum(residual).over(
                    date_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "total": F.sum(residual).over(Window.partitionBy("city")),
            }
        )
        .filter((n_before >= min_segment_days) & (n_after >= min_segment_days))
        .withColumn("step", mean_shift)
    )
    sort_key = F.struct(
        (-n_before * n_after * F.col("step") * F.col("step")).alias("weakness"),
        F.col("obs_date").alias("shift_date"),
        F.col("step").alias("shift_size"),
        (F.col("step") / F.col("target_mean")).alias("shift_share"),
    )
    return (
        splits.groupBy("city")
        .agg(F.min(sort_key).alias("best"))
        .select("city", "best.*")
        .drop("weakness")
    )


def fit_balance_points(
    days: DataFrame, min_temp: int = 50, max_temp: int = 75, min_side_days: int = 20
) -> DataFrame:
    """Grid search for the integer heating/cooling balance point temperature that best fits each city's demand.

    Rows are repartitioned by city before being exploded per candidate, so the exploded rows are never shuffled.
    """
    balance_point = F.col("balance_point")
    mean_temp = F.col("mean_temp")
    candidates = (
        days.select("city", "mean_temp", "demand")
        .repartition("city")
        .withColumn(
            "balance_point", F.explode(F.sequence(F.lit(min_temp), F.lit(max_temp)))
        )
        .withColumns(
            {
                "hdd": heating_degrees(mean_temp, balance_point),
                "cdd": cooling_degrees(mean_temp, balance_point),
            }
        )
    )
    smaller_side = F.least(
        F.count_if(mean_temp < balance_point), F.count_if(mean_temp > balance_point)
    )
    fits = least_squares(
        candidates,
        ["city", "balance_point"],
        "demand",
        _WEATHER_TERMS,
        smaller_side=smaller_side,
    )
    city_window = Window.partitionBy("city")
    error = F.col("residual_variance")
    best_fits = (
        fits.filter(_is_valid_fit() & (F.col("smaller_side") >= min_side_days))
        .withColumn("least_error", F.min(error).over(city_window))
        .filter(
            error <= F.col("least_error") + _TIE_TOLERANCE * F.col("target_variance")
        )
        .withColumn("lowest_tied", F.min(balance_point).over(city_window))
        .filter(balance_point == F.col("lowest_tied"))
    )
    return best_fits.select(
        "city",
        F.col("n").alias("day_count"),
        balance_point,
        F.col("intercept").alias("base_load"),
        *_WEATHER_TERMS.values(),
        F.sqrt(error).alias("rmse"),
    )
