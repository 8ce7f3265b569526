"""Backfill the gaps from ``backfill_plan`` with fetched rows, leaving all other stored history unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.functions.columns import nan_to_null
from wattvane.operators.joins import prepare_for_skew_join
from wattvane.operators.ordering import with_running_total
from wattvane.operators.quality import dataset_values
from wattvane.operators.weather import TEMPERATURES
from wattvane.schemas import CITY_DAY_KEY


def filter_to_gaps(fetched: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the fetched rows whose city and date fall within one of a dataset's gaps."""
    gap_days = gaps.select(
        "city", F.explode(F.sequence("gap_start", "gap_end")).alias("obs_date")
    )
    return fetched.join(gap_days, CITY_DAY_KEY, "left_semi")


def fill_weather(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fill missing temperatures from ``fetched``, inserting new city-days as needed. Stored values take precedence."""
    merged = stored.join(
        fetched.select(*CITY_DAY_KEY, F.struct(*TEMPERATURES).alias("fetched")),
        CITY_DAY_KEY,
        "full",
    )
    filled_cols = {
        name: F.coalesce(nan_to_null(name), f"fetched.{name}", name)
        for name in TEMPERATURES
    }
    return merged.withColumns(filled_cols).select(*stored.columns)


def fill_energy(stored: DataFrame, fetched: DataFrame, last_seq: int) -> DataFrame:
    """Replace a city-day's stored rows with all its fetched rows, if any of them has a non-null demand.

    The new rows keep their feed order and get sequence numbers starting after ``last_seq``.
    """
    upsert_keys = prepare_for_skew_join(
        fetched.filter(F.col("demand").isNotNull()).select(*CITY_DAY_KEY).distinct()
    )
    replacements = fetched.join(upsert_keys, CITY_DAY_KEY, "left_semi")
    numbered = with_running_total(
        replacements, [], [*CITY_DAY_KEY, "seq"], F.lit(1), "place"
    )
    new_rows = numbered.withColumn("seq", last_seq + F.col("place"))
    return (
        stored.join(upsert_keys, CITY_DAY_KEY, "left_anti")
        .select(*stored.columns)
        .union(new_rows.select(*stored.columns))
    )


def backfill_summary(
    sites: DataFrame,
    initial_gaps: DataFrame,
    remaining_gaps: DataFrame,
    weather: DataFrame,
    energy: DataFrame,
) -> DataFrame:
    """Report initial and remaining gap days per site and dataset, with the row count and mean value of its history."""
    keys = ["city", "dataset"]
    summary = sites.select(
        "city", F.explode(F.lit(["weather", "energy"])).alias("dataset")
    )
    for name, gaps in {"gap_days": initial_gaps, "open_days": remaining_gaps}.items():
        summary = summary.join(
            gaps.groupBy(*keys).agg(F.sum("gap_days").cast("int").alias(name)),
            keys,
            "left",
        )
    history_stats = F.count("*").alias("row_count"), F.avg("value").alias("mean_value")
    summary = summary.join(
        dataset_values(weather, energy).groupBy(*keys).agg(*history_stats), keys, "left"
    )
    return summary.fillna(0, ["gap_days", "open_days", "row_count"])
