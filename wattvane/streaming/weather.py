"""Incrementally update the daily weather table from a stream of station readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.operators.landed import parse_station_readings, temperature_readings
from wattvane.operators.sites import fan_out_to_sites
from wattvane.operators.weather import (
    TEMPERATURES,
    convert_to_fahrenheit,
    mean_readings,
)
from wattvane.schemas import CITY_DAY_KEY
from wattvane.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    build_append_writer,
    open_keyed_table,
    run_streams,
    build_upsert_writer,
)


def keep_daily_weather(
    station_readings: DataFrame,
    sites: DataFrame,
    out_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert updated city-day aggregates into ``daily_weather`` and return that table.

    Aggregation state is kept per station, and results are joined to cities only at write time. Every input
    record without a valid date is appended to ``quarantine``.
    """
    spark = station_readings.sparkSession
    deduped_df = temperature_readings(station_readings).dropDuplicates(["reading_id"])
    daily_df = deduped_df.groupBy("station_id", "obs_date").agg(
        *mean_readings(), F.count("*").alias("reading_count")
    )

    def build_city_weather(batch_df: DataFrame) -> DataFrame:
        city_df = fan_out_to_sites(convert_to_fahrenheit(batch_df), sites, "station_id")
        return city_df.select(*CITY_DAY_KEY, *TEMPERATURES, "reading_count")

    table = open_keyed_table(
        spark, f"{out_dir}/daily_weather", CITY_DAY_KEY, settings, "obs_date"
    )
    invalid_date_df = (
        parse_station_readings(station_readings)
        .filter(F.col("obs_date").isNull())
        .drop("obs_date")
    )
    writers = {
        "daily_weather": build_upsert_writer(daily_df, table, build_city_weather),
        "quarantine": build_append_writer(invalid_date_df, f"{out_dir}/quarantine"),
    }
    run_streams(spark, writers, out_dir, settings)
    return table.read()
