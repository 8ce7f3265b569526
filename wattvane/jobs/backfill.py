"""Backfill the stored history: detect each site's gaps, fetch the missing data and merge it in."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.functions.dates import DEFAULT_WINDOW_DAYS, trailing_window
from wattvane.jobs.ingest import FeedRun
from wattvane.operators import gaps
from wattvane.operators.feeds import backfill_plan
from wattvane.sources.fetch import ResponseSource
from wattvane.sources.tables import write_table
from wattvane.sources.versioned import (
    MONTHLY_LAYOUT,
    Manifest,
    VersionedTable,
    commit_atomically,
)
from wattvane.workspace import pin, releasing_pins, run_concurrently


@releasing_pins()
def backfill(
    sites: DataFrame,
    series_map: DataFrame,
    source: ResponseSource,
    weather: DataFrame,
    energy: DataFrame,
    out_dir: str,
    days: int = DEFAULT_WINDOW_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Backfill the window in ``weather_days`` and ``energy_days``, initialising them from history on the first run.

    Fetches only sites with gaps and rewrites only monthly partitions with backfilled rows. Both tables are
    committed atomically. Writes remaining gaps to ``open_gaps`` and returns the ``summary`` per site and dataset.
    """
    spark = sites.sparkSession
    window = trailing_window(as_of, days)
    history = {"weather": weather, "energy": energy}
    tables = {
        dataset: VersionedTable(spark, f"{out_dir}/{dataset}_days", MONTHLY_LAYOUT)
        for dataset in history
    }
    new_datasets = [dataset for dataset, table in tables.items() if not table.exists()]
    run_concurrently(
        spark,
        *[
            partial(tables[dataset].replace, history[dataset])
            for dataset in new_datasets
        ],
    )

    def read_tables() -> list[DataFrame]:
        return [table.read() for table in tables.values()]

    initial_gaps = pin(backfill_plan(sites, *read_tables(), window))
    run = FeedRun(spark, source, out_dir, window)
    fetchers = {
        "weather": run.weather,
        "energy": partial(run.energy, series_map=series_map),
    }

    def stage_backfill(dataset: str) -> Manifest:
        table = tables[dataset]
        dataset_gaps = initial_gaps.filter(F.col("dataset") == dataset)
        updates = pin(
            gaps.filter_to_gaps(
                fetchers[dataset](sites.join(dataset_gaps, "city", "left_semi")),
                dataset_gaps,
            )
        )
        existing = table.read(table.parts_of(updates))
        if dataset == "weather":
            return table.stage_parts(gaps.fill_weather(existing, updates))
        return table.stage_parts(
            gaps.fill_energy(
                existing, updates, table.read().agg(F.max("seq")).first()[0] or 0
            )
        )

    manifests = run_concurrently(
        spark, *[partial(stage_backfill, dataset) for dataset in tables]
    )
    commit_atomically(dict(zip(tables.values(), manifests, strict=True)))
    open_gaps = write_table(
        backfill_plan(sites, *read_tables(), window), f"{out_dir}/open_gaps"
    )
    return write_table(
        gaps.backfill_summary(sites, initial_gaps, open_gaps, *read_tables()),
        f"{out_dir}/summary",
    )
