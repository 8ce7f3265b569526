"""Forecast a city's daily demand from its demand history, the calendar and that day's weather.

The city's baseline captures the weather effect. Its recent residuals give the current level, which tracks
persistent shifts. A single regression across all cities then estimates the carry-over from the previous day.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.functions.columns import clamp
from wattvane.models.baseline import fit_baseline, residual_level, with_baseline
from wattvane.operators.regression import fitted_value, least_squares
from wattvane.schemas import CITY_DAY_KEY
from wattvane.sources.tables import write_tables
from wattvane.sources.versioned import VersionedTable
from wattvane.workspace import pin

MIN_TRAINING_DAYS = 60
LEVEL_DAYS = 14
# Log deviations beyond this indicate bad data rather than signal, so they are clamped.
_MAX_INNOVATION = 0.2
_TERMS = {
    name: f"{name}_effect" for name in ("last_surprise", "hdd_change", "cdd_change")
}


@dataclass(frozen=True)
class NextDayModel:
    """Next-day demand model. ``baselines`` has one row per city; ``carry_over`` has one row of shared coefficients."""

    baselines: DataFrame
    carry_over: DataFrame

    @classmethod
    def train(cls, days: DataFrame, end_date: date) -> "NextDayModel":
        """Train on ``demand_days`` with degree days, up to and including ``end_date``."""
        training = days.filter(F.col("obs_date") <= end_date)
        baselines = pin(
            fit_baseline(training).filter(F.col("known_days") >= MIN_TRAINING_DAYS)
        )
        examples = (
            _with_features(training, baselines)
            .withColumn(
                "surprise", clamp(F.col("residual") - F.col("level"), _MAX_INNOVATION)
            )
            .filter(F.col("residual").isNotNull())
        )
        return cls(
            baselines,
            least_squares(examples, [], "surprise", _TERMS).select(
                "intercept", *_TERMS.values()
            ),
        )

    def save(self, folder: str) -> None:
        write_tables(
            {"baselines": self.baselines, "carry_over": self.carry_over}, folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NextDayModel":
        return cls(
            *(
                VersionedTable(spark, f"{folder}/{name}").read()
                for name in ("baselines", "carry_over")
            )
        )

    def predict(self, days: DataFrame) -> DataFrame:
        """Return ``predicted`` and ``naive`` (the most recent prior demand) for each day with weather data.

        The day's own ``demand`` is passed through and may be null, for example when forecasting tomorrow.
        """
        coeffs = {
            name: F.lit(value or 0.0)
            for name, value in self.carry_over.first().asDict().items()
        }
        predicted = F.exp(F.col("baseline") + F.col("level") + fitted_value(_TERMS))
        scored = (
            _with_features(days, self.baselines)
            .filter(F.col("baseline").isNotNull())
            .withColumns(coeffs)
        )
        return scored.select(
            *CITY_DAY_KEY, "demand", "naive", predicted.alias("predicted")
        )


def _with_features(days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add baseline and lag features. Every window frame excludes the current day to prevent target leakage."""
    day_window = Window.partitionBy("city").orderBy("day_no")
    is_consecutive = F.lag("day_no").over(day_window) == F.col("day_no") - 1
    previous_day = {
        name: F.when(is_consecutive, F.lag(name).over(day_window))
        for name in ("residual", "hdd", "cdd")
    }
    return (
        with_baseline(days, baselines)
        .withColumn("day_no", F.unix_date("obs_date"))
        .withColumns(
            {
                "naive": F.last("demand", True).over(
                    day_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "level": residual_level(day_window.rowsBetween(-LEVEL_DAYS, -1)),
                "last_residual": previous_day["residual"],
                "hdd_change": F.col("hdd") - previous_day["hdd"],
                "cdd_change": F.col("cdd") - previous_day["cdd"],
            }
        )
        .withColumn(
            "last_surprise",
            clamp(F.col("last_residual") - F.col("level"), _MAX_INNOVATION),
        )
        .fillna(0.0, list(_TERMS))
    )


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Return the mean and approximate median relative error of the model and of the naive forecast."""
    forecasts = scored.unpivot(
        "demand", [F.col("predicted").alias("model"), "naive"], "method", "forecast"
    )
    error = F.abs(F.col("forecast") - F.col("demand")) / F.col("demand")
    return forecasts.groupBy("method").agg(
        F.count(error).alias("day_count"),
        F.avg(error).alias("mean_error"),
        F.percentile_approx(error, 0.5).alias("median_error"),
    )
