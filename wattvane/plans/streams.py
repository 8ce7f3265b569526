"""Streaming jobs that run on a replay of the stored feed tables. Each job returns its final output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattvane.plans.defaults import FEED_CAPTURE_DATE
from wattvane.sources.catalog import Catalog
from wattvane.streaming import grid, hourly, landing, monitoring, weather
from wattvane.streaming.inputs import replay_tables
from wattvane.workspace import new_scratch_path


def stream_payload_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest API responses exactly once and return the written counts per feed and key."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (responses,), settings = replay_tables(catalog, out_dir, "feed_responses")
    return landing.land_responses(responses, out_dir, settings)


def stream_daily_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily weather table from station readings."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (readings,), settings = replay_tables(catalog, out_dir, "station_readings")
    return weather.keep_daily_weather(readings, catalog.sites, out_dir, settings)


def stream_hourly_to_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly points into each region's fallback daily demand."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (points,), settings = replay_tables(catalog, out_dir, "hourly_points")
    return hourly.keep_daily_means(points, catalog.series_map, out_dir, settings)


def stream_latest_grid_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value for each grid record key as revisions arrive."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (records,), settings = replay_tables(catalog, out_dir, "grid_records")
    return grid.keep_latest_figures(records, out_dir, settings)


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each out-of-range temperature or negative grid value."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (readings, records), settings = replay_tables(
        catalog, out_dir, "station_readings", "grid_records"
    )
    return monitoring.raise_alerts(readings, records, out_dir, settings)


def stream_weather_demand_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally join temperature and demand by city and date from the station and grid streams."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (readings, records), settings = replay_tables(
        catalog, out_dir, "station_readings", "grid_records"
    )
    return grid.keep_weather_demand_pairs(
        readings, records, catalog.sites, out_dir, settings
    )


def stream_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Track which configured stations and regions are stale or have never reported."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (readings, records), settings = replay_tables(
        catalog, out_dir, "station_readings", "grid_records"
    )
    return monitoring.monitor_freshness(
        readings, records, catalog.sites, out_dir, settings, as_of
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each hourly series into reporting periods and track the outages between them."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (points,), settings = replay_tables(catalog, out_dir, "hourly_points")
    return hourly.keep_sessions(points, out_dir, settings)


def stream_sliding_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the mean, minimum and maximum load per series over 24-hour sliding windows."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "stream")
    (points,), settings = replay_tables(catalog, out_dir, "hourly_points")
    return hourly.keep_sliding_load(points, out_dir, settings)
