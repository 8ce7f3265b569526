"""Load profiles, peak analysis and fault detection for the hourly load series.

Points are first aggregated to one load per series and hour. The date range then bounds the rows per series,
regardless of input volume, so windows partitioned by series are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.dates import (
    timestamp_to_date,
    hour_index,
    is_weekend,
    month_start,
)
from wattvane.operators.landed import (
    DEMAND_TYPE,
    figure_records,
    latest_figures,
    valid_load_points,
)
from wattvane.operators.runs import group_by_run
from wattvane.workspace import estimate_task_count

DURATION_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99, 100)


def hourly_loads(hourly_points: DataFrame) -> DataFrame:
    """Return ``(series_id, hour_start, load)``, where ``load`` is the mean demand of the deduplicated points."""
    return _mean_loads(hourly_points, estimate_task_count(hourly_points))


def loads_by_series(hourly_points: DataFrame) -> DataFrame:
    """Return ``hourly_loads`` partitioned for per-series windows. More series mean more tasks, not larger ones."""
    num_tasks = estimate_task_count(hourly_points)
    return _mean_loads(hourly_points, num_tasks).repartition(num_tasks, "series_id")


def _mean_loads(hourly_points: DataFrame, num_tasks: int) -> DataFrame:
    """Average demand per series and hour, deduplicating after the shuffle.

    Duplicates are rare, so map-side deduplication would hold a whole input split in memory for no gain.
    """
    points = (
        valid_load_points(hourly_points)
        .repartition(num_tasks, "series_id", "hour_start")
        .distinct()
    )
    return points.groupBy("series_id", "hour_start").agg(F.avg("demand").alias("load"))


def convert_to_megawatt_hours(hourly_points: DataFrame) -> DataFrame:
    """Convert demand reported in kilowatt-hours to megawatt-hours so that series can be summed."""
    divisor = F.when(F.col("value_units") == "kilowatthours", 1000).otherwise(1)
    return hourly_points.withColumn("demand", F.col("demand") / divisor)


def load_profile(hourly_points: DataFrame) -> DataFrame:
    """Compute each series' typical load by hour of day, for weekdays and weekends.

    ``load_index`` is normalised so that 1 is the series' overall mean.
    """
    weekend = is_weekend(timestamp_to_date("hour_start"))
    profile = (
        loads_by_series(hourly_points)
        .groupBy(
            "series_id",
            weekend.alias("is_weekend"),
            F.hour("hour_start").alias("hour_no"),
        )
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("load").alias("mean_load"),
            F.median("load").alias("median_load"),
            F.sum("load").alias("total"),
        )
    )
    series_window = Window.partitionBy("series_id")
    overall_mean = F.sum("total").over(series_window) / F.sum("hour_count").over(
        series_window
    )
    return profile.withColumn(
        "load_index", F.try_divide("mean_load", overall_mean)
    ).drop("total")


def daily_peak_and_ramp(hourly_points: DataFrame) -> DataFrame:
    """Compute peak load, earliest peak hour, load factor and maximum one-hour ramp per series and day."""
    hour_window = Window.partitionBy("series_id").orderBy("hour")
    is_consecutive = F.col("hour") - F.lag("hour").over(hour_window) == 1
    ramps = (
        loads_by_series(hourly_points)
        .withColumn("hour", hour_index("hour_start"))
        .withColumn(
            "ramp",
            F.when(is_consecutive, F.col("load") - F.lag("load").over(hour_window)),
        )
    )
    peak = F.max("load")
    return ramps.groupBy(
        "series_id", timestamp_to_date("hour_start").alias("obs_date")
    ).agg(
        F.count("*").cast("int").alias("hour_count"),
        peak.alias("peak_load"),
        F.min_by(F.hour("hour_start"), F.struct(-F.col("load"), "hour")).alias(
            "peak_hour"
        ),
        F.when(peak > 0, F.avg("load") / peak).alias("load_factor"),
        F.max("ramp").alias("max_ramp"),
    )


def load_duration_curve(
    hourly_points: DataFrame, percents: Sequence[int] = DURATION_PERCENTS
) -> DataFrame:
    """Return the load that each series reaches or exceeds for the given percentages of its hours."""
    rank_window = Window.partitionBy("series_id").orderBy(F.desc("load"))
    series_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = loads_by_series(hourly_points).withColumns(
        {
            "place": F.row_number().over(rank_window),
            "hours_reached": F.count("*").over(rank_window),
            "hours": F.count("*").over(series_window),
        }
    )
    return (
        ranked.withColumn("pct_hours", F.explode(F.lit(list(percents))))
        .filter(F.col("place") == F.ceil(F.col("pct_hours") * F.col("hours") / 100))
        .select(
            "series_id", "pct_hours", F.col("load").alias("load_level"), "hours_reached"
        )
    )


def coincident_peaks(hourly_points: DataFrame) -> DataFrame:
    """Find each month's system peak hour and every series' contribution to it."""
    loads = hourly_loads(convert_to_megawatt_hours(hourly_points))
    loads = loads.withColumn(
        "month_start", month_start(timestamp_to_date("hour_start"))
    )
    peaks = (
        loads.groupBy("month_start", "hour_start")
        .agg(F.sum("load").alias("total"))
        .groupBy("month_start")
        .agg(
            F.min_by("hour_start", F.struct(-F.col("total"), "hour_start")).alias(
                "peak_time"
            ),
            F.max("total").alias("system_load"),
        )
    )
    load_at_peak = F.max(
        F.when(F.col("hour_start") == F.col("peak_time"), F.col("load"))
    )
    # Safe to broadcast: there is only one row per month.
    return (
        loads.join(F.broadcast(peaks), "month_start")
        .groupBy("month_start", "series_id", "peak_time", "system_load")
        .agg(load_at_peak.alias("load_at_peak"), F.max("load").alias("own_peak"))
        .withColumn("peak_share", F.try_divide("load_at_peak", "system_load"))
    )


def stuck_stretches(hourly_points: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of consecutive hours with identical load, which indicate a stuck meter."""
    loads = loads_by_series(hourly_points).withColumnRenamed("load", "stuck_load")
    runs = group_by_run(
        loads, ["series_id", "stuck_load"], hour_index("hour_start")
    ).agg(
        F.min("hour_start").alias("start_hour"),
        F.max("hour_start").alias("end_hour"),
        F.count("*").cast("int").alias("hour_count"),
    )
    long_runs = runs.filter(F.col("hour_count") >= min_hours)
    return long_runs.select(
        "series_id", "start_hour", "end_hour", "hour_count", "stuck_load"
    )


def reconcile_with_daily(
    grid_records: DataFrame, hourly_points: DataFrame, series_map: DataFrame
) -> DataFrame:
    """Compare each mapped region's reported daily demand with 24 times its mean hourly demand.

    ``best_total`` falls back to the hourly estimate on days without a reported value.
    """
    reported = (
        latest_figures(
            figure_records(grid_records.filter(F.col("type_code") == DEMAND_TYPE))
        )
        .filter(F.col("amount").isNotNull())
        .groupBy(F.col("respondent").alias("region_code"), "obs_date")
        .agg(F.avg("amount").alias("daily_total"))
        .join(series_map.select("region_code"), "region_code")
    )
    metered = (
        valid_load_points(hourly_points)
        .distinct()
        .groupBy("series_id", timestamp_to_date("hour_start").alias("obs_date"))
        .agg((24 * F.avg("demand")).alias("hourly_total"))
        .join(series_map, "series_id")
        .select("region_code", "obs_date", "hourly_total")
    )
    return reported.join(metered, ["region_code", "obs_date"], "full").withColumns(
        {
            "ratio": F.try_divide("hourly_total", "daily_total"),
            "best_total": F.coalesce("daily_total", "hourly_total"),
        }
    )
