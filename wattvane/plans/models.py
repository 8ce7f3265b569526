"""Models of demand as a function of weather, and forecasts built on them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattvane.jobs import training
from wattvane.models import (
    degree_days,
    imputation,
    panel_effect,
    slopes,
    smoothing,
    week_ahead,
)
from wattvane.operators.daily import (
    daily_demand,
    demand_days,
    usable_days,
    with_degree_days,
)
from wattvane.operators.outlook import observed_temperatures, region_outlook
from wattvane.plans.defaults import (
    CLASSIFIER_TRAIN_END_DATE,
    FEED_CAPTURE_DATE,
    FORECAST_TRAIN_END_DATE,
)
from wattvane.sources.catalog import Catalog
from wattvane.sources.tables import write_table
from wattvane.workspace import new_scratch_path

# Days of the month whose demand is held out to measure imputation error.
HOLDOUT_DAYS = (5, 15, 25)


def degree_day_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save each city's base load and its heating, cooling and weekend coefficients."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "model")
    coefficients = degree_days.fit_degree_day_model(
        usable_days(tables.weather, tables.energy)
    )
    return write_table(coefficients, f"{out_dir}/degree_day_model")


def balance_point_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's balance point, the temperature at which it switches from heating to cooling."""
    tables = Catalog(spark, data_dir)
    return degree_days.fit_balance_points(usable_days(tables.weather, tables.energy))


def weather_normalized_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly demand with the fitted heating and cooling effects removed."""
    tables = Catalog(spark, data_dir)
    return degree_days.weather_normalized_demand(
        usable_days(tables.weather, tables.energy)
    )


def warming_scenario_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each city's mean and peak demand under 2, 4 and 6 degrees Fahrenheit of warming."""
    tables = Catalog(spark, data_dir)
    return degree_days.warming_scenarios(usable_days(tables.weather, tables.energy))


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest level shift in each city's demand that weather does not explain."""
    tables = Catalog(spark, data_dir)
    return degree_days.detect_level_shifts(usable_days(tables.weather, tables.energy))


def panel_temperature_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled heating and cooling effects, controlling for city and date fixed effects."""
    tables = Catalog(spark, data_dir)
    return panel_effect.panel_temperature_effect(
        usable_days(tables.weather, tables.energy)
    )


def bootstrap_slope_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each city's demand change per degree."""
    tables = Catalog(spark, data_dir)
    return slopes.bootstrap_slope_interval(demand_days(tables.weather, tables.energy))


def robust_trend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear regression of demand on temperature for each city."""
    tables = Catalog(spark, data_dir)
    return slopes.fit_robust_trend(demand_days(tables.weather, tables.energy))


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's exponentially smoothed demand and the one-step-ahead forecast for each day."""
    return smoothing.smooth_demand(daily_demand(Catalog(spark, data_dir).energy))


def next_day_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_until: date = FORECAST_TRAIN_END_DATE,
) -> DataFrame:
    """Train and save the next-day forecast model, and evaluate it on the days after the training period."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "model")
    return training.train_next_day_forecast(
        tables.weather, tables.energy, out_dir, train_until
    )


def high_demand_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_until: date = CLASSIFIER_TRAIN_END_DATE,
) -> DataFrame:
    """Train and save the high-demand day classifier, and evaluate it on the days after the training period."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "model")
    return training.train_high_demand_classifier(
        tables.weather, tables.energy, out_dir, train_until
    )


def impute_missing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute demand for days where it is missing, and for holdout days used to measure imputation error."""
    tables = Catalog(spark, data_dir)
    return imputation.impute_demand(
        with_degree_days(demand_days(tables.weather, tables.energy)), HOLDOUT_DAYS
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the daily profiles of all hourly series into four typical load shapes."""
    return training.find_load_shapes(
        Catalog(spark, data_dir).hourly_points,
        out_dir or new_scratch_path(spark, "model"),
    )


def week_ahead_hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Write each region's hourly load forecast for the seven days after `as_of`, with a 90% interval and a backtest."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "model")
    loads = week_ahead.region_loads(tables.hourly_points, tables.series_map)
    temperatures = week_ahead.region_temperatures(tables.station_readings, tables.sites)
    return training.publish_week_ahead(loads, temperatures, out_dir, as_of)


def week_ahead_from_weather_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Write the week-ahead hourly load forecast using bias-corrected forecasts from the weather service."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "model")
    loads = week_ahead.region_loads(tables.hourly_points, tables.series_map)
    temperatures = week_ahead.region_temperatures(tables.station_readings, tables.sites)
    observed = observed_temperatures(tables.station_readings)
    outlook_fn = partial(
        region_outlook, tables.weather_forecasts, observed, tables.sites
    )
    return training.publish_week_ahead(loads, temperatures, out_dir, as_of, outlook_fn)
