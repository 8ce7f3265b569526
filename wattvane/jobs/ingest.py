"""Fetch the feeds for every site and overwrite the weather and energy CSV tables.

The output directory contains the ``weather.csv`` and ``energy.csv`` tables, plus ``feed_responses``, a log of every
fetch attempt and its response body. A rerun for the same window requests only pages without a successful response.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane import schemas
from wattvane.functions.dates import DEFAULT_WINDOW_DAYS, DateWindow, trailing_window
from wattvane.operators.energy import (
    fallback_days,
    primary_or_fallback,
    exclude_primary_regions,
)
from wattvane.operators.quality import ingest_audit
from wattvane.operators.sites import fan_out_to_sites
from wattvane.operators.weather import daily_weather
from wattvane.sources.fetch import (
    OK,
    ResponseSource,
    filter_successful_attempts,
    fetch_payloads,
)
from wattvane.sources.handoff import publish_energy, publish_weather
from wattvane.sources.payloads import (
    read_daily_energy,
    read_hourly_series,
    read_observations,
    find_regions_with_records,
)
from wattvane.sources.requests import (
    DAILY,
    FEEDS,
    HOURLY,
    WEATHER,
    Feed,
    build_feed_requests,
)
from wattvane.sources.versioned import LARGE_ROW_LAYOUT, VersionedTable
from wattvane.workspace import (
    pin,
    releasing_pins,
    run_concurrently,
    repartition_for_parallelism,
)


@dataclass(frozen=True)
class IngestResult:
    """The rows written by a run, read back from the output files, and a per-site audit."""

    weather: DataFrame
    energy: DataFrame
    audit: DataFrame


class FeedRun:
    """Fetches feeds for one date window and output directory. Weather and energy can be fetched concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        source: ResponseSource,
        out_dir: str,
        window: DateWindow,
    ):
        self.source = source
        self.out_dir = out_dir
        self.window = window
        self.log = get_attempt_log(spark, out_dir)

    def answers(self, sites: DataFrame, feed: Feed) -> DataFrame:
        """Fetch one feed for the given sites and return its successful responses from the attempt log."""
        partition = _log_partition_name(self.window, feed)
        fetch_payloads(
            build_feed_requests(sites, feed, self.window),
            self.source,
            self.log,
            partition,
        )
        return filter_successful_attempts(self.log.read([partition]))

    def weather(self, sites: DataFrame) -> DataFrame:
        """Fetch each city's daily maximum and minimum temperature in Fahrenheit."""
        readings = read_observations(
            repartition_for_parallelism(self.answers(sites, WEATHER), *schemas.PAGE_KEY)
        )
        return daily_weather(readings.filter(self.window.contains("obs_date")), sites)

    def energy(self, sites: DataFrame, series_map: DataFrame) -> DataFrame:
        """Fetch each city's daily grid records.

        Only regions with no daily record in the window fall back to the hourly series. That service has no
        date filter, so the full series it returns is kept and aggregated to daily means.
        """
        daily_pages = repartition_for_parallelism(
            self.answers(sites, DAILY), *schemas.PAGE_KEY
        )
        primary_regions = pin(find_regions_with_records(daily_pages, self.window))
        fallback_series = exclude_primary_regions(
            series_map.join(sites, "region_code", "left_semi"), primary_regions
        )
        hourly = read_hourly_series(
            repartition_for_parallelism(
                self.answers(fallback_series, HOURLY), *schemas.PAGE_KEY
            )
        )
        primary = read_daily_energy(daily_pages).filter(
            self.window.contains("obs_date")
        )
        region_energy = primary_or_fallback(
            primary, fallback_days(hourly, series_map), primary_regions
        )
        return fan_out_to_sites(region_energy, sites, "region_code")


def get_attempt_log(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the log of all fetch attempts: ``feed_responses`` columns plus ``outcome, reason, wait_s, gave_up``."""
    return VersionedTable(spark, f"{out_dir}/feed_responses", LARGE_ROW_LAYOUT)


def ingest(
    sites: DataFrame,
    series_map: DataFrame,
    source: ResponseSource,
    out_dir: str,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date | None = None,
) -> IngestResult:
    """Ingest both tables for the ``days`` up to ``as_of``. Cities whose feeds fail are omitted without an error."""
    run = FeedRun(sites.sparkSession, source, out_dir, trailing_window(as_of, days))
    weather, energy = run_concurrently(
        sites.sparkSession,
        lambda: ingest_weather(run, sites),
        lambda: ingest_energy(run, sites, series_map),
    )
    return IngestResult(weather, energy, ingest_audit(sites, weather, energy))


def ingest_weather(run: FeedRun, sites: DataFrame) -> DataFrame:
    """Fetch and write the weather table. An empty result leaves the existing table unchanged."""
    return publish_weather(run.weather(sites), run.out_dir)


@releasing_pins()
def ingest_energy(run: FeedRun, sites: DataFrame, series_map: DataFrame) -> DataFrame:
    """Fetch and write the energy table. An empty result leaves the existing table unchanged."""
    return publish_energy(run.energy(sites, series_map), run.out_dir)


@releasing_pins()
def fetch_feeds(
    sites: DataFrame,
    series_map: DataFrame,
    source: ResponseSource,
    out_dir: str,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Send the same requests as ``ingest`` without writing its tables, and return the full attempt log."""
    run = FeedRun(sites.sparkSession, source, out_dir, trailing_window(as_of, days))
    run_concurrently(
        sites.sparkSession,
        lambda: run.answers(sites, WEATHER),
        lambda: run.energy(sites, series_map),
    )
    return run.log.read()


def count_fetch_failures(
    spark: SparkSession, out_dir: str, window: DateWindow
) -> DataFrame:
    """Count the window's pages with no successful attempt, by feed and latest ``reason``. Call after an ingest."""
    attempts = get_attempt_log(spark, out_dir).read(
        [_log_partition_name(window, feed) for feed in FEEDS.values()]
    )
    page_status = attempts.groupBy(*schemas.PAGE_KEY).agg(
        F.max(F.col("outcome") == OK).alias("succeeded"),
        F.max_by("reason", F.struct("fetched_at", "attempt_no")).alias("reason"),
    )
    return page_status.filter(~F.col("succeeded")).groupBy("feed", "reason").count()


def _log_partition_name(window: DateWindow, feed: Feed) -> str:
    return f"{window.label}/{feed.name}"
