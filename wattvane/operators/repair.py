"""Validate hourly load and impute missing or invalid hours.

Points are first aggregated to one load per series and hour, so the size of a series is bounded by its time range.
All later steps are window functions within a series and share one shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.dates import hour_index_to_timestamp, hour_index
from wattvane.functions.parsing import parse_hour
from wattvane.operators.hourly import loads_by_series

STUCK_HOURS = 6
SPIKE_RATIO = 3


def repair_hourly_load(hourly_points: DataFrame) -> DataFrame:
    """Validate and impute each hour between the first and last load of each series.

    Returns ``series_id, hour_start, raw_load, verdict, clean_load``, with loads in megawatt-hours. The verdict is the
    first match of ``missing``, ``not_positive``, ``stuck`` (one of six or more consecutive equal loads), ``spike``
    (over three times the median of the day's positive loads) and ``ok``. Valid hours keep their load. Others are
    imputed with the series' mean for that hour of day, scaled by a ratio interpolated from the surrounding valid
    hours. ``clean_load`` stays null if that hour of day has no valid readings.
    """
    # Average in whole kilowatt-hours so that floating-point error does not make equal loads compare unequal.
    demand_kwh = F.col("demand") * F.when(
        F.col("value_units") == "kilowatthours", 1.0
    ).otherwise(1000.0)
    loads = loads_by_series(hourly_points.withColumn("demand", demand_kwh)).select(
        "series_id",
        hour_index("hour_start").alias("hour"),
        (F.col("load") / 1000).alias("raw_load"),
    )
    repaired = _with_estimates(_with_missing_hours(_classify_loads(loads)))
    return repaired.select(
        "series_id",
        hour_index_to_timestamp("hour").alias("hour_start"),
        "raw_load",
        "verdict",
        "clean_load",
    )


def rejected_points(hourly_points: DataFrame) -> DataFrame:
    """Return the distinct points with a null series ID or an invalid hour, with a rejection ``reason``."""
    reason = F.when(F.col("series_id").isNull(), "no_series").when(
        parse_hour("hour_text").isNull(), "invalid_hour"
    )
    return (
        hourly_points.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def _classify_loads(loads: DataFrame) -> DataFrame:
    load = F.col("raw_load")
    run_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("series_id", "raw_load").orderBy("hour")
    )
    run_length = F.count("*").over(Window.partitionBy("series_id", "raw_load", "run"))
    daily_median = F.median(F.when(load > 0, load)).over(
        Window.partitionBy("series_id", F.floor(F.col("hour") / 24))
    )
    verdict = (
        F.when(load <= 0, "not_positive")
        .when(run_length >= STUCK_HOURS, "stuck")
        .when(load > SPIKE_RATIO * daily_median, "spike")
        .otherwise("ok")
    )
    return loads.withColumn("run", run_id).withColumn("verdict", verdict)


def _with_missing_hours(loads: DataFrame) -> DataFrame:
    next_hour = F.lead("hour").over(Window.partitionBy("series_id").orderBy("hour"))
    intervals = loads.withColumn("last_hour", F.coalesce(next_hour - 1, "hour"))
    hours = intervals.select(
        "series_id",
        "raw_load",
        "verdict",
        F.posexplode(F.sequence("hour", "last_hour")).alias("step", "hour"),
    )
    is_reported = F.col("step") == 0
    return hours.withColumns(
        {
            "raw_load": F.when(is_reported, F.col("raw_load")),
            "verdict": F.when(is_reported, F.col("verdict")).otherwise("missing"),
        }
    )


def _with_estimates(hours: DataFrame) -> DataFrame:
    is_valid = F.col("verdict") == "ok"
    load = F.col("raw_load")
    profile = F.avg(F.when(is_valid, load)).over(
        Window.partitionBy("series_id", F.pmod("hour", 24))
    )
    last_valid = F.last(
        F.when(is_valid, F.struct("hour", (load / F.col("profile")).alias("ratio"))),
        ignorenulls=True,
    )
    window = Window.partitionBy("series_id").rowsBetween(Window.unboundedPreceding, 0)
    with_neighbours = hours.withColumn("profile", profile).withColumns(
        {
            "before": last_valid.over(window.orderBy("hour")),
            "after": last_valid.over(window.orderBy(F.desc("hour"))),
        }
    )
    before, after = F.col("before"), F.col("after")
    gap_fraction = F.try_divide(
        F.col("hour") - before["hour"], after["hour"] - before["hour"]
    )
    interpolated_ratio = (
        before["ratio"] + (after["ratio"] - before["ratio"]) * gap_fraction
    )
    imputed_load = F.col("profile") * F.coalesce(
        interpolated_ratio, before["ratio"], after["ratio"]
    )
    return with_neighbours.withColumn(
        "clean_load", F.when(is_valid, load).otherwise(imputed_load)
    )
