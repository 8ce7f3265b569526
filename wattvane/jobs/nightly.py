"""Nightly pipeline: ingest the feeds, then compute quality counts and trend lines from the published files."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wattvane.functions.dates import DEFAULT_WINDOW_DAYS, trailing_window
from wattvane.jobs.ingest import count_fetch_failures, ingest
from wattvane.operators.correlation import ols_by_city
from wattvane.operators.pairing import paired_days
from wattvane.operators.quality import city_counts
from wattvane.sources.csv_tables import CsvTable
from wattvane.sources.fetch import ResponseSource
from wattvane.sources.files import StoragePath
from wattvane.sources.handoff import ENERGY_FILE, WEATHER_FILE, read_published
from wattvane.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def nightly_refresh(
    sites: DataFrame,
    series_map: DataFrame,
    source: ResponseSource,
    out_dir: str,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Run the three stages and return each city's quality counts joined with its trend line.

    A completed stage writes a marker under ``stages/<window>`` recording its input and output table versions.
    Reruns skip a stage while those versions are current, and so resume at the first stage that is incomplete or
    was invalidated by a run for another window. Ingest is complete only once every page is fetched successfully.
    """
    spark = sites.sparkSession
    window = trailing_window(as_of, days)
    published = [
        CsvTable(spark, f"{out_dir}/{name}") for name in (WEATHER_FILE, ENERGY_FILE)
    ]
    counts, trends = (
        VersionedTable(spark, f"{out_dir}/{name}")
        for name in ("quality_counts", "trend_lines")
    )

    def run_stage(
        name: str,
        tables: Sequence[CsvTable | VersionedTable],
        stage_fn: Callable[[], object],
        is_complete: Callable[[], bool] = lambda: True,
    ) -> None:
        def get_marker_path() -> StoragePath:
            versions = "-".join(str(table.version) for table in tables)
            return StoragePath(
                spark, f"{out_dir}/stages/{window.label}/{name}-{versions}.done"
            )

        if get_marker_path().exists():
            log.info("Stage %s for %s is already finished", name, window.label)
            return
        log.info("Running stage %s for %s", name, window.label)
        stage_fn()
        if is_complete():
            get_marker_path().create_text("")

    def read_tables() -> tuple[DataFrame, DataFrame]:
        return read_published(spark, out_dir)

    run_stage(
        "ingest",
        published,
        lambda: ingest(sites, series_map, source, out_dir, days, window.end),
        is_complete=lambda: count_fetch_failures(spark, out_dir, window).isEmpty(),
    )
    run_stage(
        "quality_counts",
        [*published, counts],
        lambda: counts.replace(city_counts(*read_tables())),
    )
    run_stage(
        "trend_lines",
        [*published, trends],
        lambda: trends.replace(ols_by_city(paired_days(*read_tables()))),
    )

    coefficients = trends.read().select("city", "pair_count", "slope", "intercept")
    return counts.read().join(coefficients, "city", "left").fillna(0, "pair_count")
