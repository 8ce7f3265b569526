"""Queries over the hourly load series."""

from pyspark.sql import DataFrame, SparkSession

from wattvane.jobs.landing import publish_repaired_load
from wattvane.operators import hourly
from wattvane.sources.catalog import Catalog
from wattvane.workspace import new_scratch_path


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' load profile by hour of day, for weekdays and weekends."""
    return hourly.load_profile(Catalog(spark, data_dir).hourly_points)


def daily_peak_and_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak hour, load factor and maximum hourly ramp per series and day."""
    return hourly.daily_peak_and_ramp(Catalog(spark, data_dir).hourly_points)


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load that each series reaches or exceeds for a given percentage of its hours."""
    return hourly.load_duration_curve(Catalog(spark, data_dir).hourly_points)


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monthly system-wide peak hour and each series' contribution to it."""
    return hourly.coincident_peaks(Catalog(spark, data_dir).hourly_points)


def stuck_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flatline periods, where a series is constant for six or more consecutive hours."""
    return hourly.stuck_stretches(Catalog(spark, data_dir).hourly_points)


def reconcile_hourly_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's daily demand with its hourly series, filling missing days from the hourly data."""
    catalog = Catalog(spark, data_dir)
    return hourly.reconcile_with_daily(
        catalog.grid_records, catalog.hourly_points, catalog.series_map
    )


def repair_hourly_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every hourly series with units normalized and missing or invalid values imputed and flagged."""
    return publish_repaired_load(
        Catalog(spark, data_dir).hourly_points,
        out_dir or new_scratch_path(spark, "repair"),
    )
