"""Queries for archives and summaries that persist across runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattvane.functions.dates import DEFAULT_WINDOW_DAYS, trailing_window
from wattvane.jobs import archive
from wattvane.operators import sketches
from wattvane.operators.history import revision_history
from wattvane.plans.defaults import FEED_CAPTURE_DATE
from wattvane.schemas import ENERGY_RECORD_KEY
from wattvane.sources.catalog import Catalog
from wattvane.sources.tables import write_table
from wattvane.sources.versioned import MONTHLY_LAYOUT
from wattvane.workspace import new_scratch_path


def upsert_weather_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and late-arriving station readings into the weather archive."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "archive")
    return archive.upsert_weather_archive(
        catalog.weather, catalog.station_readings, catalog.sites, out_dir
    )


def upsert_energy_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest grid records into the energy archive, dropping duplicates and superseded fallback rows."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "archive")
    merged = archive.upsert_energy_archive(
        catalog.energy, catalog.grid_records, catalog.sites, out_dir
    )
    return merged.select(*ENERGY_RECORD_KEY, "demand", "feed_source", "merge_action")


def publish_monthly_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Write weather and energy by month, overwrite the trailing window's partitions, and return the manifest."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "monthly")
    datasets = {"weather": catalog.weather, "energy": catalog.energy}
    archive.overwrite_month_partitions(datasets, out_dir)
    archive.overwrite_month_partitions(
        datasets, out_dir, since=trailing_window(as_of, days).start
    )
    return archive.build_monthly_manifest(spark, out_dir, list(datasets))


def grid_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each grid record with its validity interval (SCD Type 2)."""
    history = revision_history(Catalog(spark, data_dir).grid_records)
    return write_table(
        history,
        f"{out_dir or new_scratch_path(spark, 'revisions')}/revision_history",
        MONTHLY_LAYOUT,
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand percentiles per city and measure, and across all cities."""
    return sketches.demand_quantiles(Catalog(spark, data_dir).energy)


def approx_coverage_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches per state and month, and estimate distinct city-days and series from them."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "coverage")
    summaries = sketches.coverage_summaries(catalog.energy, catalog.sites)
    return sketches.coverage_counts(
        write_table(summaries, f"{out_dir}/coverage_summaries")
    )
