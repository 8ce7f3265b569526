"""Transform station readings into a gap-filled daily weather table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.temperature import is_plausible, tenths_c_to_f
from wattvane.operators.landed import TEMPERATURE_TYPES
from wattvane.operators.sites import fan_out_to_sites
from wattvane.schemas import CITY_DAY_KEY

TEMPERATURES = ("tmax", "tmin")


def mean_readings() -> list[Column]:
    """Return aggregate expressions for the mean ``tmax`` and ``tmin`` readings, in tenths of °C."""
    return [
        F.avg(F.when(F.col("datatype") == datatype, F.col("reading"))).alias(name)
        for name, datatype in zip(TEMPERATURES, TEMPERATURE_TYPES, strict=True)
    ]


def pivot_observations(
    readings: DataFrame, keys: Sequence[str] = ("station_id", "obs_date")
) -> DataFrame:
    """Pivot non-null temperature readings to one row per station and day, averaging each datatype."""
    is_valid = F.col("datatype").isin(*TEMPERATURE_TYPES) & F.col("reading").isNotNull()
    return readings.filter(is_valid).groupBy(*keys).agg(*mean_readings())


def convert_to_fahrenheit(weather: DataFrame) -> DataFrame:
    return weather.withColumns({name: tenths_c_to_f(name) for name in TEMPERATURES})


def daily_weather(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return daily highs and lows in °F per city. Stations shared by several cities are aggregated once."""
    station_days = convert_to_fahrenheit(pivot_observations(readings))
    return fan_out_to_sites(station_days, sites, "station_id").select(
        *CITY_DAY_KEY, *TEMPERATURES
    )


def union_weather(*tables: DataFrame) -> DataFrame:
    """Union weather tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def interpolate_gaps(weather: DataFrame) -> DataFrame:
    """Fill the gaps in each city's date range and interpolate missing or implausible temperatures.

    Interpolation is linear between the previous and next valid values, and yields null if either is missing.
    These bounds are computed for existing rows only. Each row is then exploded over the missing dates after it.
    """
    asc_window = Window.partitionBy("city").orderBy("obs_date")
    # A running frame in descending order takes linear time; an unbounded following frame is recomputed per row.
    desc_window = Window.partitionBy("city").orderBy(F.desc("obs_date"))
    bounds = {
        "last_day": F.coalesce(
            F.date_sub(F.lead("obs_date").over(asc_window), 1), "obs_date"
        )
    }
    for name in TEMPERATURES:
        valid_point = F.when(
            is_plausible(name),
            F.struct(F.col("obs_date").alias("day"), F.col(name).alias("value")),
        )
        last_valid = F.last(valid_point, ignorenulls=True)
        bounds[f"{name}_before"] = last_valid.over(
            asc_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        bounds[f"{name}_after"] = last_valid.over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    exploded = weather.withColumns(bounds).withColumn(
        "obs_date", F.explode(F.sequence("obs_date", "last_day"))
    )

    value_cols, flag_cols = [], []
    for name in TEMPERATURES:
        before = F.col(f"{name}_before")
        after = F.col(f"{name}_after")
        is_valid = before["day"] == F.col("obs_date")
        weight = F.datediff("obs_date", before["day"]) / F.datediff(
            after["day"], before["day"]
        )
        interpolated = before["value"] + (after["value"] - before["value"]) * weight
        value_cols.append(
            F.when(is_valid, before["value"]).otherwise(interpolated).alias(name)
        )
        flag_cols.append(
            (before.isNotNull() & after.isNotNull() & ~is_valid).alias(f"{name}_filled")
        )
    return exploded.select(*CITY_DAY_KEY, *value_cols, *flag_cols)
