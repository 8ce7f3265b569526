"""Ingestion queries: requests, fetching, flattening and CSV exports. Recorded responses replace the live APIs by default."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.dates import DEFAULT_WINDOW_DAYS, trailing_window
from wattvane.jobs import backfill, ingest, landing, nightly, reports
from wattvane.operators import energy, landed, selection, weather
from wattvane.operators.pairing import without_nan
from wattvane.operators.sites import resolve_series
from wattvane.plans.defaults import FEED_CAPTURE_DATE
from wattvane.schemas import CITY_DAY_KEY, PAGE_KEY
from wattvane.sources import payloads, requests
from wattvane.sources.catalog import Catalog
from wattvane.sources.fetch import (
    RecordedResponseSource,
    filter_successful_attempts,
    fetch_pages,
    summarize_page_outcomes,
)
from wattvane.sources.live import LiveResponseSource, resolve_endpoints
from wattvane.sources.tables import write_csv_table
from wattvane.workspace import new_scratch_path


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Ingest weather and energy for every site into CSV tables and return a per-city audit."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    source = RecordedResponseSource(tables.feed_responses)
    return ingest.ingest(
        tables.sites, tables.series_map, source, out_dir, days, as_of
    ).audit


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Write each city's daily maximum and minimum temperature in Fahrenheit from the weather API responses."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    run = ingest.FeedRun(
        spark,
        RecordedResponseSource(tables.feed_responses),
        out_dir,
        trailing_window(as_of, days),
    )
    return ingest.ingest_weather(run, tables.sites)


def ingest_energy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Write each city's daily grid records, falling back to daily means of the hourly series if it has none."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    run = ingest.FeedRun(
        spark,
        RecordedResponseSource(tables.feed_responses),
        out_dir,
        trailing_window(as_of, days),
    )
    return ingest.ingest_energy(run, tables.sites, tables.series_map).select(
        *CITY_DAY_KEY,
        "seq",
        "region_code",
        "type_code",
        "report_zone",
        "demand",
        "value_units",
        "feed_source",
    )


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Ingest to CSV, then count each city's outliers and fit its trend line from those files."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "nightly")
    source = RecordedResponseSource(tables.feed_responses)
    return nightly.nightly_refresh(
        tables.sites, tables.series_map, source, out_dir, days, as_of
    )


def csv_handoff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Publish the CSV tables to fixed paths for two consecutive run dates and summarize the final contents by city."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "handoff")
    for run_date in (as_of - timedelta(1), as_of):
        ingest.ingest(
            tables.sites,
            tables.series_map,
            RecordedResponseSource(tables.feed_responses),
            out_dir,
            days,
            run_date,
        )
    return reports.build_handoff_report(spark, out_dir)


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Backfill the gaps in each site's stored history and report the gaps that remain."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "backfill")
    feed_args = (
        tables.sites,
        tables.series_map,
        RecordedResponseSource(tables.feed_responses),
    )
    return backfill.backfill(
        *feed_args, tables.weather, tables.energy, out_dir, days, as_of
    )


def fetch_attempt_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
    services: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fetch the feeds for all sites and return the attempt log. Calls the live APIs if service URLs are given."""
    tables = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "fetch")
    source = (
        RecordedResponseSource(tables.feed_responses)
        if services is None
        else LiveResponseSource(resolve_endpoints(services))
    )
    attempts = ingest.fetch_feeds(
        tables.sites, tables.series_map, source, out_dir, days, as_of
    )
    return attempts.select(
        *PAGE_KEY,
        "attempt_no",
        "outcome",
        "http_status",
        "elapsed_ms",
        "wait_s",
        "gave_up",
    )


def plan_requests(
    spark: SparkSession,
    data_dir: str,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Return the planned first request for each site and feed."""
    tables = Catalog(spark, data_dir)
    return requests.plan_requests(
        resolve_series(tables.sites, tables.series_map), trailing_window(as_of, days)
    )


def fetch_with_retry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch and land every recorded page, and report the attempt count and backoff time per page."""
    source = RecordedResponseSource(Catalog(spark, data_dir).feed_responses)
    attempt_log = ingest.get_attempt_log(
        spark, out_dir or new_scratch_path(spark, "fetch")
    )
    return summarize_page_outcomes(
        fetch_pages(source.all_pages(), source, attempt_log), source.policy
    )


def _fetch_successful_pages(
    spark: SparkSession, data_dir: str, feed: requests.Feed
) -> DataFrame:
    source = RecordedResponseSource(
        Catalog(spark, data_dir).feed_responses.filter(F.col("feed") == feed.name)
    )
    return filter_successful_attempts(source.fetch(source.all_pages()))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station reading in the weather API responses, before filtering or averaging."""
    return payloads.read_observations(
        _fetch_successful_pages(spark, data_dir, requests.WEATHER)
    )


def read_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the daily grid feed responses, with its region and position in the feed."""
    return payloads.read_daily_energy(
        _fetch_successful_pages(spark, data_dir, requests.DAILY)
    ).drop("other_fields")


def read_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data point of the first series in each hourly feed response."""
    return payloads.read_hourly_series(
        _fetch_successful_pages(spark, data_dir, requests.HOURLY)
    )


def flatten_feed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the responses from all three feeds into typed records with a validation status."""
    responses = Catalog(spark, data_dir).feed_responses
    return landing.flatten_responses(
        responses, out_dir or new_scratch_path(spark, "records")
    ).select(
        "response_id",
        "record_no",
        "feed",
        "feed_key",
        "event_time",
        "measure_code",
        "amount",
        "verdict",
    )


def load_weather_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load weather exports with differing headers into one typed table, quarantining invalid rows."""
    files = Catalog(spark, data_dir).csv_files
    return landing.load_exports(
        files, "weather", out_dir or new_scratch_path(spark, "exports")
    )


def load_energy_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load energy exports with differing schemas into one typed table, quarantining invalid rows."""
    files = Catalog(spark, data_dir).csv_files
    return landing.load_exports(
        files, "energy", out_dir or new_scratch_path(spark, "exports")
    )


def export_weather_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored weather history to CSV with a header and return the table read back from it."""
    path = f"{out_dir or new_scratch_path(spark, 'export')}/weather"
    return write_csv_table(without_nan(Catalog(spark, data_dir).weather), path)


def export_energy_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored energy history to CSV with a header and return the table read back from it."""
    path = f"{out_dir or new_scratch_path(spark, 'export')}/energy"
    return write_csv_table(without_nan(Catalog(spark, data_dir).energy), path)


def filter_landed_readings(
    spark: SparkSession,
    data_dir: str,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date = FEED_CAPTURE_DATE,
) -> DataFrame:
    """Return deduplicated landed temperature readings for configured stations within the date window."""
    tables = Catalog(spark, data_dir)
    columns = ["reading_id", "station_id", "obs_date", "datatype", "reading"]
    date_window = trailing_window(as_of, days)
    readings = (
        landed.parse_station_readings(tables.station_readings)
        .select(*columns)
        .distinct()
    )
    return selection.filter_feed(
        readings, tables.sites, "station_id", date_window, landed.TEMPERATURE_TYPES
    ).select(columns)


def pivot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot landed readings to daily Fahrenheit maximums and minimums per station, including unconfigured stations."""
    readings = landed.temperature_readings(
        Catalog(spark, data_dir).station_readings
    ).distinct()
    return weather.convert_to_fahrenheit(weather.pivot_observations(readings))


def resample_hourly_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every hourly series to daily means, with null demand for days without data."""
    return energy.resample_daily(
        landed.parse_hourly_points(Catalog(spark, data_dir).hourly_points).distinct()
    )


def first_page_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each city's energy rows, using the daily feed's sort order and page size."""
    energy_df = Catalog(spark, data_dir).energy.select(
        "seq", *CITY_DAY_KEY, "type_code", "demand"
    )
    return selection.first_rows_per_site(energy_df).select(
        "city", "row_no", "seq", "obs_date", "type_code", "demand"
    )
