"""Predict the probability that a day's demand exceeds the city's median, using only weather and calendar inputs.

A city's baseline gives a day's expected margin above the median, in standard errors. A logistic regression across
all cities maps that margin and the city's latest residual level to a calibrated probability.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.errors import ConvergenceError
from wattvane.functions.columns import clamp
from wattvane.models.baseline import FAULT_LOG_RATIO, fit_baseline, with_baseline
from wattvane.operators.panels import low_or_high
from wattvane.schemas import CITY_DAY_KEY
from wattvane.sources.tables import write_table
from wattvane.sources.versioned import VersionedTable
from wattvane.workspace import pin

MIN_TRAINING_DAYS = 180
# A city's level is its mean residual over a block of this many days. Each block uses the previous block's level
# as a feature; the first block uses 0.
LEVEL_BLOCK_DAYS = 60
MAX_STEPS = 200
_FEATURES = ["margin", "drift"]
_MAX_STANDARD_ERRORS = 8.0


@dataclass(frozen=True)
class HighDemandModel:
    """Classifier stored as one row per city: its baseline, latest level and the shared logistic regression weights."""

    cities: DataFrame

    @classmethod
    def train(cls, days: DataFrame, end_date: date) -> "HighDemandModel":
        """Train on ``usable_days`` up to and including ``end_date``."""
        training = days.filter(F.col("obs_date") <= end_date)
        baselines = pin(
            fit_baseline(training).filter(F.col("known_days") >= MIN_TRAINING_DAYS)
        )
        recency_rank = (
            F.row_number().over(Window.partitionBy("city").orderBy(F.desc("obs_date")))
            - 1
        )
        history = pin(
            with_baseline(training, baselines).select(
                "city",
                "baseline",
                "median_demand",
                "noise",
                clamp(F.col("residual"), FAULT_LOG_RATIO).alias("residual"),
                (F.col("demand") > F.col("median_demand"))
                .cast("double")
                .alias("label"),
                F.floor(recency_rank / LEVEL_BLOCK_DAYS).alias("block"),
            )
        )
        levels = history.groupBy("city", (F.col("block") - 1).alias("block")).agg(
            F.avg("residual").alias("level")
        )
        weights = _fit_logistic_regression(
            _with_features(history.join(levels, ["city", "block"], "left"))
        )
        city_stats = history.groupBy("city").agg(
            F.avg(F.when(F.col("block") == 0, F.col("residual"))).alias("level"),
            (F.max("label") > 0).alias("ever_high"),
        )
        return cls(
            baselines.join(city_stats, "city").withColumns(
                {name: F.lit(w) for name, w in weights.items()}
            )
        )

    def save(self, folder: str) -> None:
        write_table(self.cities, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HighDemandModel":
        return cls(VersionedTable(spark, folder).read())

    def predict(self, days: DataFrame) -> DataFrame:
        """Return ``p_high`` for each day, with the actual ``demand_level`` where demand is observed."""
        log_odds = sum(
            (F.col(name) * F.col(f"{name}_weight") for name in _FEATURES), F.col("bias")
        )
        return _with_features(with_baseline(days, self.cities)).select(
            *CITY_DAY_KEY,
            low_or_high(F.col("demand"), F.col("median_demand")).alias("demand_level"),
            F.when(F.col("ever_high"), 1 / (1 + F.exp(-log_odds)))
            .otherwise(0.0)
            .alias("p_high"),
        )


def _with_features(days: DataFrame) -> DataFrame:
    raw = {
        "margin": F.col("baseline") - F.log("median_demand"),
        "drift": F.col("level"),
    }
    scaled = {
        name: clamp(F.try_divide(value, "noise"), _MAX_STANDARD_ERRORS)
        for name, value in raw.items()
    }
    return days.withColumns(scaled).fillna(0.0, _FEATURES)


def _fit_logistic_regression(examples: DataFrame) -> dict[str, float]:
    names = ["bias", *[f"{name}_weight" for name in _FEATURES]]
    examples = pin(examples.select("label", *_FEATURES))
    if examples.isEmpty():
        return dict.fromkeys(names, 0.0)
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(
            family="binomial", regParam=0.001, tol=1e-9, maxIter=MAX_STEPS
        ),
    ]
    model = Pipeline(stages=stages).fit(examples).stages[-1]
    if model.summary.totalIterations >= MAX_STEPS:
        raise ConvergenceError(
            f"The logistic regression did not settle in {MAX_STEPS} steps"
        )
    return dict(
        zip(names, [model.intercept, *model.coefficients.tolist()], strict=True)
    )


def brier_score(scored: DataFrame) -> DataFrame:
    """Return one row with the Brier score of ``p_high`` and that of always predicting the base rate of High days."""
    is_high = (F.col("demand_level") == "High").cast("double")
    return scored.agg(
        F.count(is_high).alias("day_count"),
        F.avg(is_high).alias("high_share"),
        F.avg(F.pow(F.col("p_high") - is_high, 2)).alias("brier_score"),
        F.var_pop(is_high).alias("constant_guess_score"),
    )
