"""Correlation and regression queries for temperature and demand."""

from pyspark.sql import DataFrame, SparkSession

from wattvane.operators import correlation
from wattvane.operators.pairing import paired_days
from wattvane.sources.catalog import Catalog


def demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and OLS fit of demand against maximum temperature, pooled across cities."""
    catalog = Catalog(spark, data_dir)
    return correlation.demand_correlation(paired_days(catalog.weather, catalog.energy))


def city_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and OLS fit of demand against maximum temperature for each city."""
    catalog = Catalog(spark, data_dir)
    return correlation.ols_by_city(paired_days(catalog.weather, catalog.energy))


def correlation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature-demand point with the fitted value from its city's regression."""
    catalog = Catalog(spark, data_dir)
    return correlation.correlation_points(
        catalog.weather, catalog.energy, city_trend_lines(spark, data_dir)
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 points per city, small enough to plot."""
    catalog = Catalog(spark, data_dir)
    return correlation.scatter_sample(catalog.weather, catalog.energy)


def rank_correlation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between temperature and each grid measure, per city."""
    catalog = Catalog(spark, data_dir)
    return correlation.rank_correlation(catalog.weather, catalog.energy)
