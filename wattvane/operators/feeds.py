"""Feed monitoring: failures, latency, schema drift, late-arriving records and coverage gaps."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.dates import (
    DateWindow,
    timestamp_to_date,
    hour_index_to_timestamp,
    hour_index,
)
from wattvane.functions.parsing import iso_to_date, parse_hour
from wattvane.operators.ordering import exact_quantiles
from wattvane.schemas import CITY_DAY_KEY
from wattvane.sources.payloads import (
    FIRST_ERROR_STATUS,
    is_successful_response,
    read_record_fields,
)
from wattvane.workspace import pin


def feed_health(responses: DataFrame) -> DataFrame:
    """Count calls per feed and clock hour by outcome, with exact median and 95th percentile latency."""
    keys = ["feed", "hour_start"]
    status = F.col("http_status")
    calls = responses.withColumns(
        {
            "hour_start": hour_index_to_timestamp(hour_index("fetched_at")),
            "answered": is_successful_response(),
        }
    )
    outcomes = calls.groupBy(*keys).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("attempt_no") > 1).alias("retries"),
        F.count_if(status.isNull()).alias("no_reply"),
        F.count_if(status >= FIRST_ERROR_STATUS).alias("http_errors"),
        F.count_if((status < FIRST_ERROR_STATUS) & ~F.col("answered")).alias(
            "bad_bodies"
        ),
        F.count_if("answered").alias("successes"),
    )
    latency = exact_quantiles(
        calls, keys, "elapsed_ms", {"median_ms": 0.5, "p95_ms": 0.95}
    )
    return outcomes.join(latency, keys, "left")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the frequency of every field name and JSON type seen in the weather and daily records."""
    records = read_record_fields(responses.filter(is_successful_response()))
    # Count each record once, by its first field or by the null placeholder of an empty record.
    is_record_start = F.coalesce("position", F.lit(0)) == 0
    field_counts = pin(
        records.select(
            "feed", "feed_key", F.posexplode_outer("fields").alias("position", "field")
        )
        .groupBy("feed", "field.field_name", "field.json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("feed_key").alias("key_count"),
            F.count_if(is_record_start).alias("opened"),
        )
    )
    totals = field_counts.groupBy("feed").agg(F.sum("opened").alias("records"))
    return (
        field_counts.filter(F.col("field_name").isNotNull())
        .join(totals, "feed")
        .withColumn("record_share", F.col("record_count") / F.col("records"))
        .drop("opened", "records")
    )


def arrival_lag(
    station_readings: DataFrame, grid_records: DataFrame, hourly_points: DataFrame
) -> DataFrame:
    """Count records per feed and arrival lag in days, with the cumulative share received by each lag."""

    def count_by_lag(
        dataset: str, df: DataFrame, id_col: str, event_date: Column
    ) -> DataFrame:
        lags = df.select(
            id_col,
            F.datediff(timestamp_to_date("received_at"), event_date).alias("lag_days"),
        ).distinct()
        counts = lags.groupBy("lag_days").agg(F.count("lag_days").alias("record_count"))
        return counts.filter(F.col("record_count") > 0).select(
            F.lit(dataset).alias("dataset"), "*"
        )

    counts = reduce(
        DataFrame.unionByName,
        [
            count_by_lag(
                "station_readings",
                station_readings,
                "reading_id",
                iso_to_date("date_text"),
            ),
            count_by_lag(
                "grid_records", grid_records, "record_id", iso_to_date("period_text")
            ),
            count_by_lag(
                "hourly_points",
                hourly_points,
                "point_id",
                timestamp_to_date(parse_hour("hour_text")),
            ),
        ],
    )
    dataset_window = Window.partitionBy("dataset")
    record_total = F.sum("record_count")
    return counts.withColumn(
        "share_arrived",
        record_total.over(dataset_window.orderBy("lag_days"))
        / record_total.over(dataset_window),
    )


def backfill_plan(
    sites: DataFrame, weather: DataFrame, energy: DataFrame, window: DateWindow
) -> DataFrame:
    """Find each site's date ranges in ``window`` that are missing either temperature or have no demand.

    Gaps are derived from consecutive covered dates, so no date spine is generated. Each site gets a sentinel
    row for the day after the window, which closes its last gap and supplies its feed key.
    """

    def get_covered_dates(
        dataset: str, df: DataFrame, *required_cols: str
    ) -> DataFrame:
        days = df.filter(window.contains("obs_date")).dropna(subset=required_cols)
        return days.select(*CITY_DAY_KEY, F.lit(dataset).alias("dataset"))

    feed_keys = F.create_map(
        F.lit("weather"), "station_id", F.lit("energy"), "region_code"
    )
    sentinels = sites.select(
        "city",
        F.date_add(F.lit(window.end), 1).alias("obs_date"),
        F.explode(feed_keys).alias("dataset", "feed_key"),
    )
    dates = (
        get_covered_dates("weather", weather, "tmax", "tmin")
        .unionByName(get_covered_dates("energy", energy, "demand").distinct())
        .unionByName(sentinels, allowMissingColumns=True)
    )
    latest_first = Window.partitionBy("city", "dataset").orderBy(F.desc("obs_date"))
    gaps = dates.select(
        "city",
        "dataset",
        F.coalesce(
            F.date_add(F.lead("obs_date").over(latest_first), 1), F.lit(window.start)
        ).alias("gap_start"),
        F.date_sub("obs_date", 1).alias("gap_end"),
        F.first("feed_key").over(latest_first).alias("feed_key"),
        (F.first("obs_date").over(latest_first) > window.end).alias("is_site"),
    )
    gap_days = (F.datediff("gap_end", "gap_start") + 1).alias("gap_days")
    valid_gaps = gaps.filter(
        F.col("is_site") & (F.col("gap_start") <= F.col("gap_end"))
    )
    return valid_gaps.select(
        "city", "dataset", "gap_start", "gap_end", gap_days, "feed_key"
    )
