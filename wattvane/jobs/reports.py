"""Reporting jobs for the stored tables: content summaries, data quality reports and dashboard tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.operators import panels, quality
from wattvane.operators.correlation import correlation_points, ols_by_city
from wattvane.operators.pairing import (
    split_by_dataset,
    filter_paired_days,
    summarised_days,
)
from wattvane.operators.selection import Selection
from wattvane.sources.files import StoragePath
from wattvane.sources.handoff import ENERGY_FILE, WEATHER_FILE, read_published
from wattvane.sources.tables import (
    read_energy,
    read_weather,
    find_unparseable_dates,
    write_table,
    write_tables,
)
from wattvane.workspace import pin, releasing_pins, run_concurrently


def build_handoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ``weather.csv`` and ``energy.csv`` per city, writing unparseable dates to ``unreadable_dates``."""
    paths = {
        "weather": f"{data_dir}/{WEATHER_FILE}",
        "energy": f"{data_dir}/{ENERGY_FILE}",
    }
    if existing_paths := {
        dataset: path
        for dataset, path in paths.items()
        if StoragePath(spark, path).exists()
    }:
        write_table(
            _find_invalid_dates(spark, existing_paths), f"{data_dir}/unreadable_dates"
        )
    return quality.summarise_tables(*read_published(spark, data_dir))


def _find_invalid_dates(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    dfs = [
        find_unparseable_dates(spark, path).withColumn("dataset", F.lit(dataset))
        for dataset, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def quality_report(
    spark: SparkSession,
    weather_path: str,
    energy_path: str,
    out_dir: str,
    as_of: date | None = None,
) -> DataFrame:
    """Write ``totals``, ``city_freshness``, ``region_freshness`` and ``unreadable_dates``.

    Returns the totals and the counts of stale cities and regions.
    """
    weather = read_weather(spark, weather_path)
    energy = read_energy(spark, energy_path)
    outputs = write_tables(
        {
            "totals": quality.quality_summary(weather, energy),
            "city_freshness": quality.freshness_by(weather, "city", as_of),
            "region_freshness": quality.freshness_by(energy, "region_code", as_of),
            "unreadable_dates": _find_invalid_dates(
                spark, {"weather": weather_path, "energy": energy_path}
            ),
        },
        out_dir,
    )
    return outputs["totals"].withColumns(
        {
            "stale_cities": outputs["city_freshness"].agg(F.count_if("stale")).scalar(),
            "stale_regions": outputs["region_freshness"]
            .agg(F.count_if("stale"))
            .scalar(),
        }
    )


@releasing_pins()
def refresh_dashboard(
    weather_path: str,
    energy_path: str,
    sites: DataFrame,
    out_dir: str,
    selection: Selection | None = None,
    as_of: date | None = None,
    focus_city: str | None = None,
) -> DataFrame:
    """Write the five panel tables and return the ``row_count`` of each.

    Freshness covers the unfiltered tables, regardless of ``selection``. If ``focus_city`` is set, the series
    panel contains only that city's rows. All panels are committed atomically. Energy is scanned once to build
    the city-day summary behind the panels, and again for the scatter plot points.
    """
    spark = sites.sparkSession
    selection = selection or Selection()
    weather = read_weather(spark, weather_path)
    energy = read_energy(spark, energy_path)
    filtered = selection.narrow(weather), selection.narrow(energy)
    # Unset filters default to the coverage of the full weather table, so summarise weather unfiltered.
    summary = pin(summarised_days(weather, filtered[1]))
    paired = filter_paired_days(summary)
    unfiltered = (
        split_by_dataset(summary) if selection == Selection() else (weather, energy)
    )

    def build_series_panel() -> DataFrame:
        if focus_city is None:
            return panels.summarised_time_series(summary, selection)
        return panels.time_series(weather, energy, selection, focus_city)

    builders = {
        "freshness": lambda: quality.freshness_summary(*unfiltered, as_of),
        "map": lambda: panels.geo_overview(paired, sites),
        "series": build_series_panel,
        "scatter": lambda: correlation_points(*filtered, ols_by_city(paired)),
        "heatmap": lambda: panels.usage_matrix(paired),
    }
    outputs = write_tables(
        dict(zip(builders, run_concurrently(spark, *builders.values()), strict=True)),
        out_dir,
    )
    counts = [
        df.agg(F.lit(name).alias("panel"), F.count("*").alias("row_count"))
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, counts)
