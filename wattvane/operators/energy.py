"""Build the energy table from daily records and hourly series."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.dates import timestamp_to_date
from wattvane.operators.sites import tag_site
from wattvane.schemas import FALLBACK, PRIMARY


def mean_of_type(type_code: str) -> Column:
    """Return an aggregate expression for the mean ``demand`` of rows with the given ``type_code``."""
    return F.avg(F.when(F.col("type_code") == type_code, F.col("demand")))


def resample_daily(
    points: DataFrame, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Compute each series' mean ``demand`` and ``point_count`` for every day from its first point to its last."""
    days = points.groupBy(*keys, timestamp_to_date("hour_start").alias("reported")).agg(
        F.avg("demand").alias("demand"), F.count("demand").alias("point_count")
    )
    next_reported_date = F.lead("reported").over(
        Window.partitionBy(*keys).orderBy("reported")
    )
    filled = (
        days.filter(F.col("reported").isNotNull())
        .withColumn(
            "last_day", F.coalesce(F.date_sub(next_reported_date, 1), "reported")
        )
        .withColumn("obs_date", F.explode(F.sequence("reported", "last_day")))
    )
    is_reported = F.col("obs_date") == F.col("reported")
    return filled.select(
        *keys,
        "obs_date",
        F.when(is_reported, F.col("demand")).alias("demand"),
        F.when(is_reported, F.col("point_count")).otherwise(0).alias("point_count"),
    )


def fallback_days(points: DataFrame, series_map: DataFrame) -> DataFrame:
    """Return daily means of the hourly series as energy rows, using a ``(region_code, series_id)`` mapping."""
    days = resample_daily(points, ["series_id", "value_units"]).join(
        series_map, "series_id"
    )
    return days.select(
        "region_code",
        "obs_date",
        F.lit(0).cast("long").alias("seq"),
        "demand",
        "value_units",
    )


def exclude_primary_regions(df: DataFrame, primary: DataFrame) -> DataFrame:
    """Return the rows whose region does not appear in ``primary``."""
    return df.join(primary.select("region_code").distinct(), "region_code", "left_anti")


def primary_or_fallback(
    primary: DataFrame, fallback: DataFrame, primary_regions: DataFrame | None = None
) -> DataFrame:
    """Return all primary rows, plus fallback rows for regions with none. Individual missing days are not filled.

    Pass ``primary_regions``, if already known, to avoid a second scan of ``primary``.
    """
    return union_energy(
        tag_site(primary, feed_source=PRIMARY),
        tag_site(
            exclude_primary_regions(
                fallback, primary if primary_regions is None else primary_regions
            ),
            feed_source=FALLBACK,
        ),
    )


def union_energy(*tables: DataFrame) -> DataFrame:
    """Union energy tables by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
