"""Daily means, sliding-window aggregates and sessionization for the hourly load stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.dates import (
    timestamp_to_date,
    hour_index_to_timestamp,
    hour_index,
)
from wattvane.operators.landed import valid_load_points
from wattvane.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    build_foreach_batch_writer,
    open_keyed_table,
    run_streams,
    build_upsert_writer,
)

# Reported hours at most this far apart belong to the same session.
SESSION_GAP_HOURS = 3


def _deduplicate_points(hourly_points: DataFrame) -> DataFrame:
    return valid_load_points(hourly_points).dropDuplicates(["point_id"])


def keep_daily_means(
    hourly_points: DataFrame,
    series_map: DataFrame,
    out_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert each region's updated daily aggregates into ``region_days`` and return that table.

    Streaming aggregations do not support exact distinct counts, so each day's hours are tracked in a 24-bit mask.
    """
    spark = hourly_points.sparkSession
    daily_stats = (
        _deduplicate_points(hourly_points)
        .groupBy("series_id", timestamp_to_date("hour_start").alias("obs_date"))
        .agg(
            F.avg("demand").alias("demand"),
            F.max("demand").alias("peak_demand"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(hour_start))"))).alias(
                "hour_count"
            ),
        )
    )
    keys = ["region_code", "obs_date"]

    def map_to_regions(batch_df: DataFrame) -> DataFrame:
        region_days = batch_df.join(series_map, "series_id").select(
            *keys, "demand", "peak_demand", "hour_count"
        )
        return region_days.withColumn("is_complete", F.col("hour_count") == 24)

    table = open_keyed_table(
        spark, f"{out_dir}/region_days", keys, settings, "obs_date"
    )
    run_streams(
        spark,
        {"region_days": build_upsert_writer(daily_stats, table, map_to_regions)},
        out_dir,
        settings,
    )
    return table.read()


def keep_sliding_load(
    hourly_points: DataFrame, out_dir: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert per-series load statistics (24-hour window, 6-hour slide) into ``spans`` and return that table."""
    spark = hourly_points.sparkSession
    # Windowing needs a zoned timestamp. Building it from epoch seconds makes it independent of the session time zone.
    event_time = F.timestamp_seconds(hour_index("hour_start").cast("long") * 3600)
    window_stats = (
        _deduplicate_points(hourly_points)
        .groupBy("series_id", F.window(event_time, "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("point_count"),
            F.avg("demand").alias("mean_demand"),
            F.min("demand").alias("min_demand"),
            F.max("demand").alias("max_demand"),
        )
        .withColumn(
            "window", hour_index_to_timestamp(F.unix_seconds("window.start") / 3600)
        )
        .withColumnRenamed("window", "span_start")
    )
    table = open_keyed_table(
        spark, f"{out_dir}/spans", ["series_id", "span_start"], settings, "span_start"
    )
    run_streams(
        spark, {"spans": build_upsert_writer(window_stats, table)}, out_dir, settings
    )
    return table.read()


def keep_sessions(
    hourly_points: DataFrame, out_dir: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain and return the ``sessions`` table of per-series reporting sessions and their preceding outages.

    Spark's session windows cannot update an emitted session, but late data may merge two sessions.
    The stream therefore only emits newly reported hours, and each micro-batch merges them into the existing
    sessions of the affected series, reading only their buckets.
    """
    spark = hourly_points.sparkSession
    distinct_hours = valid_load_points(hourly_points).dropDuplicates(
        ["series_id", "hour_start"]
    )
    new_hours = distinct_hours.select(
        "series_id",
        F.col("hour_start").alias("first_hour"),
        F.col("hour_start").alias("last_hour"),
        F.lit(1).cast("long").alias("hour_count"),
        F.lit(None).cast("long").alias("outage_hours"),
    )
    table = open_keyed_table(
        spark, f"{out_dir}/sessions", ["series_id", "first_hour"], settings
    )
    table.create(new_hours.schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = table.read(table.parts_of(batch_df)).join(
            batch_df.select("series_id").distinct(), "series_id", "left_semi"
        )
        table.upsert(
            compute_session_changes(batch_df, stored), batch_id, delete_flag="absorbed"
        )

    run_streams(
        spark,
        {"sessions": build_foreach_batch_writer(new_hours, merge_batch)},
        out_dir,
        settings,
    )
    return table.read()


def compute_session_changes(new_hours: DataFrame, stored: DataFrame) -> DataFrame:
    """Return sessions added or changed by ``new_hours``, flagging stored ones merged into another as ``absorbed``."""
    series_window = Window.partitionBy("series_id").orderBy("first_hour")
    previous_end = F.max(hour_index("last_hour")).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("series_id", "session_no")
    sessionized = (
        new_hours.withColumn("is_stored", F.lit(False))
        .unionByName(stored.withColumn("is_stored", F.lit(True)))
        .withColumn(
            "silence", (hour_index("first_hour") - previous_end - 1).cast("long")
        )
        .withColumn(
            "absorbed", F.coalesce(F.col("silence") < SESSION_GAP_HOURS, F.lit(False))
        )
        .withColumn("session_no", F.count_if(~F.col("absorbed")).over(series_window))
        .withColumn(
            "merged",
            F.struct(
                F.max("last_hour").over(session_window).alias("last_hour"),
                F.sum("hour_count").over(session_window).alias("hour_count"),
                F.col("silence").alias("outage_hours"),
            ),
        )
    )
    is_updated = F.col("merged") != F.struct("last_hour", "hour_count", "outage_hours")
    is_change = F.when(F.col("is_stored"), F.col("absorbed") | is_updated).otherwise(
        ~F.col("absorbed")
    )
    return sessionized.filter(is_change).select(
        "series_id", "first_hour", "merged.*", "absorbed"
    )
