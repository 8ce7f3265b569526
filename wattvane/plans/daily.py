"""Queries for daily demand and temperature trends by city."""

from pyspark.sql import DataFrame, SparkSession

from wattvane.operators import daily
from wattvane.operators.pairing import with_latest_weather
from wattvane.sources.catalog import Catalog
from wattvane.sources.tables import write_table
from wattvane.workspace import new_scratch_path


def city_day_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per city-day with its weather and the grid measures pivoted into columns."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "panel")
    return write_table(
        daily.city_day_panel(catalog.weather, catalog.energy, catalog.sites),
        f"{out_dir}/city_days",
    )


def monthly_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days and mean demand per city and month."""
    catalog = Catalog(spark, data_dir)
    return daily.monthly_degree_days(catalog.weather, catalog.energy)


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand and temperature by month, state and city, with subtotals."""
    catalog = Catalog(spark, data_dir)
    return daily.demand_rollup(catalog.weather, catalog.energy, catalog.sites)


def rolling_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day means of demand and temperature per city."""
    catalog = Catalog(spark, data_dir)
    return daily.rolling_trends(catalog.weather, catalog.energy)


def peak_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days by demand per city and year, with their weather."""
    catalog = Catalog(spark, data_dir)
    return daily.peak_demand_days(catalog.weather, catalog.energy)


def heat_wave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat waves per city and compute the demand uplift during each."""
    catalog = Catalog(spark, data_dir)
    return daily.heat_waves(catalog.weather, catalog.energy)


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's demand with temperature at lags of up to seven days."""
    catalog = Catalog(spark, data_dir)
    return daily.lagged_correlation(catalog.weather, catalog.energy)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly demand and temperature with the prior year, aligned by weekday."""
    catalog = Catalog(spark, data_dir)
    return daily.year_over_year(catalog.weather, catalog.energy)


def demand_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each energy row to its city's latest temperature on or before that date (as-of join)."""
    catalog = Catalog(spark, data_dir)
    return with_latest_weather(catalog.weather, catalog.energy)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the grid operator's day-ahead forecast by city and temperature range."""
    catalog = Catalog(spark, data_dir)
    return daily.forecast_accuracy(catalog.weather, catalog.energy)
