"""Long-term archives partitioned by month. Each run overwrites only the partitions it has data for."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.dates import month_start
from wattvane.operators import history
from wattvane.operators.joins import prepare_for_skew_join
from wattvane.operators.landed import temperature_readings, parse_grid_records
from wattvane.operators.weather import daily_weather
from wattvane.sources.versioned import (
    MONTHLY_LAYOUT,
    PARQUET_LAYOUT,
    TableLayout,
    VersionedTable,
)
from wattvane.workspace import pin, releasing_pins, run_concurrently, session_settings

# An energy row takes a few bytes in Parquet but over a hundred in memory, so default-sized input splits would
# spill to disk during the shuffle write.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


@releasing_pins()
def upsert_weather_archive(
    weather: DataFrame, station_readings: DataFrame, sites: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert landed readings into ``weather_archive``, initialising it from ``weather`` on the first run.

    Readings are deduplicated and stored in ``readings``. A batch may contain partial days, because each
    affected station-day is recomputed from all readings received so far.
    """
    archive = VersionedTable(
        sites.sparkSession, f"{out_dir}/weather_archive", MONTHLY_LAYOUT
    )
    if not archive.exists():
        archive.replace(history.initial_weather_archive(weather))
    incoming = pin(temperature_readings(station_readings))
    readings = _append_new_rows(
        incoming, f"{out_dir}/readings", "reading_id", MONTHLY_LAYOUT
    )

    join_keys = ["station_id", "obs_date"]
    partitions = archive.parts_of(incoming)
    affected = readings.read(partitions).join(
        prepare_for_skew_join(incoming.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    archive.replace_parts(
        history.merge_weather(archive.read(partitions), daily_weather(affected, sites))
    )
    return archive.read()


@releasing_pins()
def upsert_energy_archive(
    energy: DataFrame, grid_records: DataFrame, sites: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert the latest grid records into ``energy_archive``. ``energy`` is read only for the initial load.

    Rows without a valid date are deduplicated and quarantined in ``undated_history`` and ``undated_records``.
    """
    spark = sites.sparkSession
    is_undated = F.col("obs_date").isNull()
    archive = VersionedTable(spark, f"{out_dir}/energy_archive", MONTHLY_LAYOUT)

    def init_archive() -> None:
        if not archive.exists():
            _append_new_rows(
                energy.filter(is_undated), f"{out_dir}/undated_history", "seq"
            )
            archive.replace(history.initial_energy_archive(energy), gathered=True)

    undated_records = (
        parse_grid_records(grid_records)
        .filter(is_undated)
        .select(*grid_records.columns)
    )
    with session_settings(spark, _SMALL_SPLIT_CONF):
        updates, *_ = run_concurrently(
            spark,
            lambda: pin(history.fresh_energy_slots(grid_records, sites)),
            lambda: _append_new_rows(
                undated_records, f"{out_dir}/undated_records", "record_id"
            ),
            init_archive,
        )
        archive.replace_parts(
            history.merge_energy(archive.read(archive.parts_of(updates)), updates),
            gathered=True,
        )
    return archive.read()


def _append_new_rows(
    df: DataFrame, path: str, key_col: str, layout: TableLayout = PARQUET_LAYOUT
) -> VersionedTable:
    """Append rows that are not already in the table. Rows sharing ``key_col`` are assumed to be duplicates."""
    table = VersionedTable(df.sparkSession, path, layout)
    new_rows = df.distinct()
    if table.exists():
        new_rows = new_rows.join(
            table.read(table.parts_of(df)), key_col, "left_anti"
        ).select(*df.columns)
    table.append(new_rows)
    return table


def overwrite_month_partitions(
    datasets: Mapping[str, DataFrame], out_dir: str, since: date | None = None
) -> None:
    """Overwrite each dataset's monthly partitions with its rows, without transforming them.

    If ``since`` is set, only that month and later months are written. Partitions with no input rows are unchanged.
    """
    spark = next(iter(datasets.values())).sparkSession
    date_filter = (
        F.lit(True) if since is None else F.col("obs_date") >= since.replace(day=1)
    )
    write_tasks = [
        partial(
            VersionedTable(spark, f"{out_dir}/{name}", MONTHLY_LAYOUT).replace_parts,
            df.filter(date_filter),
        )
        for name, df in datasets.items()
    ]
    run_concurrently(spark, *write_tasks)


def build_monthly_manifest(
    spark: SparkSession, out_dir: str, datasets: list[str]
) -> DataFrame:
    """Compute the row count, city count and date range per dataset and month from the stored files."""
    dataset_dfs = [
        VersionedTable(spark, f"{out_dir}/{name}")
        .read()
        .select(F.lit(name).alias("dataset"), "city", "obs_date")
        for name in datasets
    ]
    return (
        reduce(DataFrame.unionByName, dataset_dfs)
        .groupBy("dataset", month_start("obs_date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("city").alias("city_count"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
