"""Upsert new feed data into the archives and build the revision history of grid measurements.

``merge_action`` records how a row differs from the archive's initial snapshot: ``kept``, ``updated`` or
``inserted``. Merges are therefore idempotent, including that label.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.operators.landed import REVISION_ORDER, figure_records, latest_figures
from wattvane.operators.ordering import GroupOps, apply_to_ordered_groups, last_per_key
from wattvane.operators.pairing import without_nan
from wattvane.operators.sites import fan_out_to_sites
from wattvane.operators.weather import TEMPERATURES
from wattvane.schemas import (
    CITY_DAY_KEY,
    FALLBACK,
    GRID_RECORD_KEY,
    PRIMARY,
    ENERGY_RECORD_KEY,
)
from wattvane.workspace import estimate_task_count

_SLOT_VALUES = ["demand", "feed_source", "region_code", "value_units", *REVISION_ORDER]


def _merge_action(is_incoming: Column) -> Column:
    prior = F.col("merge_action")
    action = (
        F.when(prior.isNull(), "inserted")
        .when(is_incoming & (prior == "kept"), "updated")
        .otherwise(prior)
    )
    return action.alias("merge_action")


def _repartition_by_date_range(df: DataFrame, num_tasks: int) -> DataFrame:
    """Range-partition by the record key, date first, so one shuffle serves per-key windows and monthly files."""
    return df.repartitionByRange(
        num_tasks,
        "obs_date",
        *(name for name in ENERGY_RECORD_KEY if name != "obs_date"),
    )


def initial_weather_archive(weather: DataFrame) -> DataFrame:
    return without_nan(weather).select(
        *CITY_DAY_KEY, *TEMPERATURES, F.lit("kept").alias("merge_action")
    )


def merge_weather(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert city-days into the weather archive, keeping the stored temperature where the update is null."""
    merged = archive.join(
        updates.select(*CITY_DAY_KEY, F.struct(*TEMPERATURES).alias("fresh")),
        CITY_DAY_KEY,
        "full",
    )
    temperatures = [
        F.coalesce(f"fresh.{name}", name).alias(name) for name in TEMPERATURES
    ]
    return merged.select(
        *CITY_DAY_KEY, *temperatures, _merge_action(F.col("fresh").isNotNull())
    )


def initial_energy_archive(energy: DataFrame) -> DataFrame:
    """Build the initial archive from the last dated row per record key, range-partitioned by date.

    The revision columns are null, so any incoming record takes precedence.
    """
    dated = without_nan(energy).filter(F.col("obs_date").isNotNull())
    latest = last_per_key(
        _repartition_by_date_range(dated, estimate_task_count(energy)),
        ENERGY_RECORD_KEY,
        ["seq"],
    )
    unversioned = latest.withColumns(
        {
            "received_at": F.lit(None).cast("timestamp_ntz"),
            "record_id": F.lit(None).cast("long"),
        }
    )
    return unversioned.select(
        *ENERGY_RECORD_KEY, *_SLOT_VALUES, F.lit("kept").alias("merge_action")
    )


def fresh_energy_slots(grid_records: DataFrame, sites: DataFrame) -> DataFrame:
    """Fan out the latest revision of each grid measurement to one energy record per city in its region."""
    latest = latest_figures(figure_records(grid_records))
    renamed = latest.withColumnsRenamed(
        {"respondent": "region_code", "amount": "demand"}
    )
    city_records = fan_out_to_sites(renamed, sites, "region_code").withColumn(
        "feed_source", F.lit(PRIMARY)
    )
    return city_records.select(*ENERGY_RECORD_KEY, *_SLOT_VALUES)


def merge_energy(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert records into the energy archive, after dropping fallback rows for city-days present in ``updates``.

    An older revision never overwrites one stored by an earlier merge. The result is range-partitioned by date.
    """
    is_fallback = F.col("feed_source").eqNullSafe(FALLBACK)
    fallbacks = archive.filter(is_fallback).join(
        updates.select(*CITY_DAY_KEY).distinct(), CITY_DAY_KEY, "left_anti"
    )
    retained = archive.filter(~is_fallback).unionByName(fallbacks)
    unioned = retained.withColumn("is_fresh", F.lit(False)).unionByName(
        updates.select(
            *ENERGY_RECORD_KEY, *_SLOT_VALUES, F.lit(True).alias("is_fresh")
        ),
        allowMissingColumns=True,
    )

    key_window = Window.partitionBy(*ENERGY_RECORD_KEY)
    is_incoming = F.col("is_fresh")
    stored = F.first(
        F.when(~is_incoming, F.struct(*_SLOT_VALUES, "merge_action")), ignorenulls=True
    )
    merged = (
        _repartition_by_date_range(unioned, estimate_task_count(archive, updates))
        .withColumns(
            {
                "stored": stored.over(key_window),
                "has_fresh": F.bool_or(is_incoming).over(key_window),
            }
        )
        .filter(is_incoming | ~F.col("has_fresh"))
        .withColumn("merge_action", F.col("stored.merge_action"))
    )
    is_latest = F.struct(*REVISION_ORDER) >= F.struct(
        *[f"stored.{name}" for name in REVISION_ORDER]
    )
    values = [
        F.when(is_latest, F.col(name)).otherwise(F.col(f"stored.{name}")).alias(name)
        for name in _SLOT_VALUES
    ]
    return merged.select(*ENERGY_RECORD_KEY, *values, _merge_action(is_incoming))


def revision_history(grid_records: DataFrame) -> DataFrame:
    """Build each measurement's SCD Type 2 history: numbered versions, each valid until the next is received."""
    records = figure_records(grid_records).select(
        *GRID_RECORD_KEY, *REVISION_ORDER, "amount"
    )

    def build_versions(df: DataFrame, ops: GroupOps) -> DataFrame:
        # A duplicate sorts next to its original and has the same amount, so it does not start a new version.
        df = ops.with_neighbour(
            ops.numbered(df, REVISION_ORDER, "place"), "place", "amount", -1, "previous"
        )
        changes = df.filter(
            (F.col("place") == 1) | ~F.col("amount").eqNullSafe(F.col("previous"))
        )
        versions = ops.numbered(changes, ["place"], "version_no")
        return ops.with_neighbour(versions, "version_no", "received_at", 1, "valid_to")

    return apply_to_ordered_groups(records, GRID_RECORD_KEY, build_versions).select(
        "record_id",
        *GRID_RECORD_KEY,
        "amount",
        F.col("version_no").cast("int"),
        F.col("received_at").alias("valid_from"),
        "valid_to",
    )
