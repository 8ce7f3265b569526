"""Streaming jobs that maintain the latest grid metrics and join demand with temperatures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattvane.functions.temperature import tenths_c_to_f
from wattvane.operators.landed import (
    DEMAND_TYPE,
    REVISION_ORDER,
    figure_records,
    temperature_readings,
    parse_grid_records,
)
from wattvane.operators.sites import site_feeds
from wattvane.schemas import CITY_DAY_KEY, GRID_RECORD_KEY
from wattvane.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    build_append_writer,
    build_foreach_batch_writer,
    open_keyed_table,
    run_streams,
    build_upsert_writer,
)
from wattvane.workspace import pin

_FEED_DAY_KEY = ["feed_key", "feed", "obs_date"]
_MEASURE_KEY = [*_FEED_DAY_KEY, "subregion", "report_zone"]


def keep_latest_figures(
    grid_records: DataFrame, out_dir: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the latest grid record for each key into ``figures`` and return that table.

    Each micro-batch writes one row per key. The table deduplicates by received time rather than write order, so
    the stream is stateless. Records missing a respondent or a valid date are appended to ``quarantine``.
    """
    spark = grid_records.sparkSession
    valid = figure_records(grid_records).select(
        "record_id", *GRID_RECORD_KEY, "amount", "received_at"
    )
    invalid = parse_grid_records(grid_records).filter(
        F.col("respondent").isNull() | F.col("obs_date").isNull()
    )
    table = open_keyed_table(
        spark,
        f"{out_dir}/figures",
        GRID_RECORD_KEY,
        settings,
        "obs_date",
        REVISION_ORDER,
    )
    writers = {
        "figures": build_upsert_writer(valid, table),
        "quarantine": build_append_writer(
            invalid.select(*grid_records.columns), f"{out_dir}/quarantine"
        ),
    }
    run_streams(spark, writers, out_dir, settings)
    return table.read()


def keep_weather_demand_pairs(
    station_readings: DataFrame,
    grid_records: DataFrame,
    sites: DataFrame,
    out_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain and return the ``pairs`` table of city-days that have both ``tmax`` and ``demand``.

    A stream-stream join cannot retract rows, but a revision may null out a demand value. Both streams therefore
    upsert into a shared ``measures`` table, from which each micro-batch recomputes only the affected city-days.
    """
    spark = station_readings.sparkSession
    changes = _get_latest_measures(station_readings, grid_records)
    feeds = site_feeds(sites)
    measures = open_keyed_table(
        spark, f"{out_dir}/measures", _MEASURE_KEY, settings, "obs_date"
    )
    pairs = open_keyed_table(
        spark, f"{out_dir}/pairs", CITY_DAY_KEY, settings, "obs_date"
    )
    measures.create(changes.schema)
    pairs.create(
        StructType.fromDDL("city string, obs_date date, tmax double, demand double")
    )

    def update_pairs(batch_df: DataFrame, _batch_id: int) -> None:
        measures.upsert(batch_df)
        affected_city_days = (
            batch_df.join(feeds, ["feed", "feed_key"]).select(*CITY_DAY_KEY).distinct()
        )
        join_keys = pin(affected_city_days.join(feeds, "city"))
        pairs.upsert(
            _compute_pair_changes(
                join_keys, measures.read(measures.parts_of(join_keys))
            ),
            delete_flag="incomplete",
        )

    run_streams(
        spark,
        {"pairs": build_foreach_batch_writer(changes, update_pairs)},
        out_dir,
        settings,
    )
    return pairs.read()


def _get_latest_measures(
    station_readings: DataFrame, grid_records: DataFrame
) -> DataFrame:
    """Return the mean TMAX in Fahrenheit per station and day, and the latest demand amount per key."""
    tmax_readings = temperature_readings(
        station_readings.filter(F.col("datatype") == "TMAX")
    ).select(
        F.lit("weather").alias("feed"),
        F.col("station_id").alias("feed_key"),
        F.col("reading_id").alias("record_id"),
        "obs_date",
        "reading",
    )
    demand_records = figure_records(
        grid_records.filter(F.col("type_code") == DEMAND_TYPE)
    ).select(
        F.lit("daily").alias("feed"),
        F.col("respondent").alias("feed_key"),
        *_MEASURE_KEY[2:],
        *REVISION_ORDER,
        "amount",
    )
    combined = tmax_readings.unionByName(demand_records, allowMissingColumns=True)
    latest_amount = F.max(F.struct(*REVISION_ORDER, "amount"))["amount"]
    return (
        combined.dropDuplicates(["feed", "record_id"])
        .groupBy(*_MEASURE_KEY)
        .agg(F.coalesce(tenths_c_to_f(F.avg("reading")), latest_amount).alias("value"))
    )


def _compute_pair_changes(join_keys: DataFrame, measures: DataFrame) -> DataFrame:
    """Compute ``tmax`` and ``demand`` per city-day in ``join_keys``, flagged ``incomplete`` if either is null."""
    means = (
        measures.join(join_keys, _FEED_DAY_KEY, "left_semi")
        .groupBy(*_FEED_DAY_KEY)
        .agg(F.avg("value").alias("value"))
    )
    feed_by_column = {"tmax": "weather", "demand": "daily"}
    aggs = [
        F.max(F.when(F.col("feed") == feed, F.col("value"))).alias(name)
        for name, feed in feed_by_column.items()
    ]
    city_days = (
        join_keys.join(means, _FEED_DAY_KEY, "left").groupBy(*CITY_DAY_KEY).agg(*aggs)
    )
    return city_days.withColumn(
        "incomplete", F.col("tmax").isNull() | F.col("demand").isNull()
    )
