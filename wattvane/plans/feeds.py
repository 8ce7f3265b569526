"""Feed monitoring queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattvane.functions.dates import DEFAULT_WINDOW_DAYS, trailing_window
from wattvane.operators import feeds, outlook
from wattvane.plans.defaults import FEED_CAPTURE_DATE
from wattvane.sources.catalog import Catalog


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly success counts, failure counts and latency per feed."""
    return feeds.feed_health(Catalog(spark, data_dir).feed_responses)


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in feed records to detect schema drift."""
    return feeds.detect_schema_drift(Catalog(spark, data_dir).feed_responses)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's arrival lag distribution, for sizing the refetch lookback window."""
    catalog = Catalog(spark, data_dir)
    return feeds.arrival_lag(
        catalog.station_readings, catalog.grid_records, catalog.hourly_points
    )


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Return each site's missing date ranges within the trailing window."""
    catalog = Catalog(spark, data_dir)
    return feeds.backfill_plan(
        catalog.sites, catalog.weather, catalog.energy, trailing_window(as_of, days)
    )


def weather_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast bias and error by station and lead time in days."""
    catalog = Catalog(spark, data_dir)
    return outlook.forecast_skill(
        catalog.weather_forecasts,
        outlook.observed_temperatures(catalog.station_readings),
    )
