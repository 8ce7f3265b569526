"""Queries for dashboard panels and filter options."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattvane.jobs.reports import refresh_dashboard
from wattvane.operators import pairing, panels, selection
from wattvane.plans.defaults import DASHBOARD_AS_OF_DATE
from wattvane.sources.catalog import Catalog
from wattvane.workspace import new_scratch_path


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cities: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    as_of: date = DASHBOARD_AS_OF_DATE,
) -> DataFrame:
    """Publish each dashboard panel's table and return the row counts."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "dashboard")
    weather = catalog.path("weather_days")
    energy = catalog.path("energy_days")
    return refresh_dashboard(
        weather,
        energy,
        catalog.sites,
        out_dir,
        selection.Selection(cities, start, end),
        as_of,
    )


def merge_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join energy and weather on city and date to produce the source rows for the charts."""
    catalog = Catalog(spark, data_dir)
    return pairing.merge_inner(catalog.weather, catalog.energy)


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest joined date and last non-null temperatures and demand. Needs no sites table."""
    catalog = Catalog(spark, data_dir)
    return panels.latest_per_city(pairing.paired_days(catalog.weather, catalog.energy))


def geo_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest weather and demand with its map coordinates, demand level and marker size."""
    catalog = Catalog(spark, data_dir)
    return panels.geo_overview(
        pairing.paired_days(catalog.weather, catalog.energy), catalog.sites
    )


def time_series_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperatures and demand across all cities."""
    catalog = Catalog(spark, data_dir)
    return panels.time_series(catalog.weather, catalog.energy)


def time_series_one_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unaggregated temperatures and demand for each saved filter's focus city."""
    catalog = Catalog(spark, data_dir)
    return panels.focus_city_series(
        catalog.weather, catalog.energy, catalog.view_filters
    )


def usage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by temperature bin and day of week, pooled across cities."""
    catalog = Catalog(spark, data_dir)
    return panels.usage_matrix(pairing.paired_days(catalog.weather, catalog.energy))


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by city, temperature range and day of week, including empty cells."""
    catalog = Catalog(spark, data_dir)
    return panels.demand_heatmap(pairing.paired_days(catalog.weather, catalog.energy))


def saved_filter_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heatmap cells for each saved filter."""
    catalog = Catalog(spark, data_dir)
    return panels.saved_filter_heatmaps(
        catalog.weather, catalog.energy, catalog.view_filters
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered city filter options with the default date range."""
    return selection.filter_options(Catalog(spark, data_dir).weather)
