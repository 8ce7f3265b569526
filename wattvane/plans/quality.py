"""Data quality queries for the stored weather and energy tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattvane.jobs import reports
from wattvane.operators import quality
from wattvane.operators.weather import interpolate_gaps
from wattvane.plans.defaults import DASHBOARD_AS_OF_DATE, QUALITY_AS_OF_DATE
from wattvane.sources.catalog import Catalog
from wattvane.workspace import new_scratch_path


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = QUALITY_AS_OF_DATE,
) -> DataFrame:
    """Write the quality report and return its totals: missing values, outliers, stale cities and regions."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "quality")
    return reports.quality_report(
        spark, tables.path("weather_days"), tables.path("energy_days"), out_dir, as_of
    )


def merge_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of weather and energy, with missing-value counts and outlier flags."""
    tables = Catalog(spark, data_dir)
    return quality.merge_and_flag(tables.weather, tables.energy)


def dataset_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DASHBOARD_AS_OF_DATE
) -> DataFrame:
    """Return each table's date range and whether it is stale or outdated."""
    tables = Catalog(spark, data_dir)
    return quality.freshness_summary(tables.weather, tables.energy, as_of)


def freshness_by_entity(
    spark: SparkSession, data_dir: str, as_of: date = QUALITY_AS_OF_DATE
) -> DataFrame:
    """Return the latest weather date per city and latest energy date per region, each with a staleness flag."""
    tables = Catalog(spark, data_dir)
    return quality.freshness_by_entity(tables.weather, tables.energy, as_of)


def city_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's gaps, nulls, outliers, inconsistencies and duplicates, and flag whether it is in the site list."""
    tables = Catalog(spark, data_dir)
    return quality.city_quality_profile(tables.sites, tables.weather, tables.energy)


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and outliers per date to show when a feed's volume or quality dropped."""
    tables = Catalog(spark, data_dir)
    return quality.quality_counts(tables.weather, tables.energy, ["obs_date"])


def energy_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose demand, generation and net export do not reconcile."""
    return quality.balance_violations(Catalog(spark, data_dir).energy)


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy rows that are outliers relative to the median for their city, measure and month."""
    return quality.demand_anomalies(Catalog(spark, data_dir).energy)


def interpolate_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's temperatures for every day, with missing and out-of-range values interpolated."""
    return interpolate_gaps(Catalog(spark, data_dir).weather)
