"""Accuracy metrics and point-in-time regional outlooks from the weather service's forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.dates import timestamp_to_date
from wattvane.functions.parsing import iso_to_date
from wattvane.functions.temperature import null_if_implausible
from wattvane.operators.landed import temperature_readings, parse_and_filter
from wattvane.operators.ordering import last_per_key
from wattvane.operators.weather import convert_to_fahrenheit, pivot_observations
from wattvane.workspace import estimate_task_count

_STATION_DAY = ["station_id", "obs_date"]
_ISSUE_ORDER = ["received_at", "forecast_id"]
# Shrinkage prior: a station's bias is estimated as if it had this many additional days with zero error.
_BIAS_PRIOR_DAYS = 5


def observed_temperatures(station_readings: DataFrame) -> DataFrame:
    """Return ``(station_id, obs_date, mean_temp)`` for days with plausible maximum and minimum temperatures."""
    readings = temperature_readings(station_readings).repartition(
        estimate_task_count(station_readings), *_STATION_DAY
    )
    station_days = convert_to_fahrenheit(pivot_observations(readings.distinct()))
    return station_days.select(
        *_STATION_DAY, _mean_temperature().alias("mean_temp")
    ).dropna()


def forecast_skill(weather_forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute error metrics for the forecast mean temperature per station and lead time, in degrees Fahrenheit.

    Only the latest issue of each forecast is scored. ``bias`` is positive where forecasts are too warm. Forecasts
    without a lead time or a matching observation are excluded.
    """
    latest = last_per_key(
        _valid_forecasts(weather_forecasts), [*_STATION_DAY, "lead_days"], _ISSUE_ORDER
    )
    error = F.col("forecast_temp") - F.col("mean_temp")
    return (
        latest.filter(F.col("lead_days").isNotNull())
        .join(observed, _STATION_DAY)
        .groupBy("station_id", "lead_days")
        .agg(
            F.count("*").alias("day_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mean_error"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def region_outlook(
    weather_forecasts: DataFrame,
    observed: DataFrame,
    sites: DataFrame,
    origins: Sequence[date],
) -> DataFrame:
    """Return ``(region_code, origin, obs_date, outlook_temp)`` from forecasts and observations as of each origin.

    Each station-day uses the forecast with the shortest lead time, so a late-arriving forecast never replaces a
    more recent one. It is then bias-corrected using the station's median error up to the origin.
    """
    as_of = _valid_forecasts(weather_forecasts).withColumn(
        "origin", F.explode(F.lit(list(origins)))
    )
    as_of = as_of.filter(
        timestamp_to_date("received_at") <= F.col("origin")
    ).withColumn("freshness", -F.col("lead_days"))
    latest = last_per_key(
        as_of, [*_STATION_DAY, "origin"], ["freshness", *_ISSUE_ORDER]
    )

    station_window = Window.partitionBy("station_id", "origin")
    error = F.when(
        F.col("obs_date") <= F.col("origin"),
        F.col("forecast_temp") - F.col("mean_temp"),
    )
    day_count = F.count(error).over(station_window)
    bias = (
        F.coalesce(F.median(error).over(station_window), F.lit(0.0))
        * day_count
        / (day_count + _BIAS_PRIOR_DAYS)
    )
    corrected = latest.join(observed, _STATION_DAY, "left").withColumn(
        "outlook_temp", F.col("forecast_temp") - bias
    )
    return region_means(corrected, sites, "outlook_temp", "origin", "obs_date")


def region_means(
    station_df: DataFrame, sites: DataFrame, value: str, *keys: str
) -> DataFrame:
    """Average ``value`` over the stations mapped to each region's cities."""
    joined = station_df.join(
        sites.select("station_id", "region_code").distinct(), "station_id"
    )
    return joined.groupBy("region_code", *keys).agg(F.avg(value).alias(value))


def _valid_forecasts(weather_forecasts: DataFrame) -> DataFrame:
    """Return the forecasts that have a station, a valid date and plausible temperatures.

    They are partitioned by station-day so that deduplication never sorts a whole input split, for any number
    of origins.
    """
    dated = parse_and_filter(weather_forecasts, "obs_date", iso_to_date("date_text"))
    valid = dated.withColumn("forecast_temp", _mean_temperature()).dropna(
        subset=["station_id", "forecast_temp"]
    )
    return valid.repartition(estimate_task_count(weather_forecasts), *_STATION_DAY)


def _mean_temperature() -> Column:
    return (null_if_implausible("tmax") + null_if_implausible("tmin")) / 2
