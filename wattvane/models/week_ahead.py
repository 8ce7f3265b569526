"""Forecast each region's hourly load for seven days, with prediction intervals.

Hourly load is a daily level times a profile by hour and day type. The level comes from the region's weather baseline.
Where no weather forecast is given, temperatures are assumed to revert from their last value to the seasonal trend.
All history is used, weighted by recency. Each regional estimate is shrunk toward a pooled prior worth a few days of
data, so the same method works for a region with years of load and one with a single hour. The forecast is also
backtested from earlier origins in the same query plan, and the backtest errors calibrate the interval widths.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattvane.functions.columns import clamp
from wattvane.functions.dates import (
    timestamp_to_date,
    hour_index_to_timestamp,
    is_weekend,
)
from wattvane.functions.temperature import DEGREE_DAY_BASE
from wattvane.models.baseline import (
    FAULT_LOG_RATIO,
    fit_baseline,
    robust_weight,
    with_baseline,
)
from wattvane.operators.daily import with_degree_days
from wattvane.operators.hourly import hourly_loads, convert_to_megawatt_hours
from wattvane.operators.joins import prepare_for_skew_join
from wattvane.operators.outlook import observed_temperatures, region_means
from wattvane.workspace import pin

HORIZON_DAYS = 7
# Half-lives of the recency weights, in days: one for the current level, one for profiles, effects and trends.
LEVEL_HALF_LIFE = 7
PATTERN_HALF_LIFE = 28
# Fraction of a deviation from the recent mean that persists after one day.
DAILY_PERSISTENCE = 0.6

# Priors and regularization strengths.
_PROFILE_PRIOR_DAYS = 0.5
_TREND_RIDGE_PENALTY = 3_000.0
_PRIOR_LOG_ERROR, _PRIOR_ERROR_HOURS = 0.15, 24
# With this many days of history, a region's errors are sqrt(2) times those of a region with a long history.
_SHORT_HISTORY_DAYS = 3.0
# Cap on log errors before averaging, since larger ones are meter faults.
_MAX_TYPICAL_ERROR = 0.5

_KEYS = ["region_code", "origin"]
_PROFILE_KEYS = ["is_weekend", "hour_no"]

# Returns the ``region_outlook`` for a list of origins.
OutlookProvider = Callable[[list[date]], DataFrame]


def region_loads(hourly_points: DataFrame, series_map: DataFrame) -> DataFrame:
    """Return ``(region_code, hour_start, load)`` in megawatt-hours, dropping non-positive values as meter faults."""
    loads = hourly_loads(
        convert_to_megawatt_hours(hourly_points.filter(F.col("demand") > 0))
    )
    return loads.join(series_map, "series_id").select(
        "region_code", "hour_start", "load"
    )


def region_temperatures(station_readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return ``(region_code, obs_date, mean_temp)``, averaged over the stations of each region's cities."""
    return region_means(
        observed_temperatures(station_readings), sites, "mean_temp", "obs_date"
    )


@dataclass(frozen=True)
class WeekAheadResult:
    """The ``forecast``, and the ``backtest`` scores of the same method from earlier origins, by lead day."""

    forecast: DataFrame
    backtest: DataFrame


def forecast_week(
    loads: DataFrame,
    temperatures: DataFrame,
    origin: date,
    outlook: OutlookProvider | None = None,
    coverage: float = 0.9,
) -> WeekAheadResult:
    """Forecast the 168 hours of the seven days after ``origin``, for every region with any load up to that day.

    ``coverage`` is the fraction of actual loads expected between ``lower`` and ``upper``. The interval widens when
    ``history_days``, the region's recency-weighted count of complete days, is low. ``temp_source`` is ``forecast``
    for days covered by ``outlook``; otherwise it is ``own`` if the region has its own temperatures, ``pooled`` if it
    falls back to the mean of the other regions, or ``none`` if no temperature is available.
    """
    hours = _with_calendar(loads).filter(F.col("obs_date") <= origin)
    hours = pin(_with_day_levels(_with_robust_weights(hours), F.col("log_load")))
    common_profile = pin(
        hours.groupBy(*_PROFILE_KEYS).agg(
            _weighted_mean(F.col("offset"), F.col("weight")).alias("common_offset")
        )
    )
    hours = pin(
        _with_day_levels(
            _with_common_offset(hours, common_profile),
            F.col("log_load") - F.col("common_offset"),
        )
    )

    origins = _select_origins(hours.agg(F.min("obs_date")).first()[0] or origin, origin)
    origin_temps = _expand_by_origin(temperatures, origins)
    if outlook:
        origin_temps = origin_temps.join(outlook(origins), [*_KEYS, "obs_date"], "full")
    else:
        origin_temps = origin_temps.withColumn(
            "outlook_temp", F.lit(None).cast("double")
        )
    forecasts = pin(_point_forecasts(hours, pin(origin_temps), common_profile, origins))
    errors = pin(_backtest_errors(forecasts.filter(F.col("origin") < origin), hours))
    forecast = _with_prediction_intervals(
        forecasts.filter(F.col("origin") == origin), errors, coverage
    ).select(
        "region_code",
        "hour_start",
        "lead_days",
        "expected_temp",
        "predicted",
        "lower",
        "upper",
        "history_days",
        "temp_source",
    )
    medians = [
        _rounded_percentile(F.col(name), 0.5).alias(f"median_{name}")
        for name in ("error", "naive_error")
    ]
    return WeekAheadResult(
        forecast,
        errors.groupBy("lead_days").agg(F.count("*").alias("hour_count"), *medians),
    )


def _select_origins(first_day: date, origin: date) -> list[date]:
    """Return ``origin`` and exponentially spaced earlier origins, so that a few backtests span any history."""
    num_backtests = ((origin - first_day).days // HORIZON_DAYS).bit_length()
    return [
        origin,
        *(origin - timedelta(HORIZON_DAYS << power) for power in range(num_backtests)),
    ]


def _with_calendar(hours: DataFrame) -> DataFrame:
    day = timestamp_to_date("hour_start")
    return hours.withColumns(
        {
            "obs_date": day,
            "is_weekend": is_weekend(day),
            "hour_no": F.hour("hour_start"),
        }
    )


def _with_robust_weights(hours: DataFrame) -> DataFrame:
    """Add ``log_load``, clamped around the daily median, and ``trust``, which downweights likely meter faults."""
    median = F.median(F.log("load")).over(Window.partitionBy("region_code", "obs_date"))
    deviation = F.log("load") - median
    return hours.withColumns(
        {
            "log_load": median + clamp(deviation, FAULT_LOG_RATIO),
            "trust": robust_weight(deviation),
        }
    )


def _with_day_levels(hours: DataFrame, value: Column) -> DataFrame:
    """Add daily ``day_level`` (weighted mean of ``value``) and ``completeness``, and hourly ``offset`` and ``weight``."""
    day_window = Window.partitionBy("region_code", "obs_date")
    level = _weighted_mean(value, F.col("trust"), day_window)
    completeness = F.sum("trust").over(day_window) / 24
    return hours.withColumns(
        {"day_level": level, "completeness": completeness}
    ).withColumns(
        {
            "offset": value - F.col("day_level"),
            "weight": F.col("trust") * F.col("completeness") ** 2,
        }
    )


def _with_common_offset(hours: DataFrame, common_profile: DataFrame) -> DataFrame:
    """Add ``common_offset`` with a broadcast join, since ``common_profile`` has at most 48 rows."""
    return hours.join(F.broadcast(common_profile), _PROFILE_KEYS, "left").fillna(
        0.0, "common_offset"
    )


def _point_forecasts(
    hours: DataFrame,
    temperatures: DataFrame,
    common_profile: DataFrame,
    origins: list[date],
) -> DataFrame:
    days = hours.groupBy("region_code", "obs_date").agg(
        F.exp(F.max("day_level")).alias("demand"),
        F.max("completeness").alias("completeness"),
    )
    future_hours = (
        _forecast_daily_levels(_expand_by_origin(days, origins), temperatures)
        .withColumn("is_weekend", is_weekend("obs_date"))
        .withColumn("hour_no", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(
            _region_profiles(_expand_by_origin(hours, origins)),
            [*_KEYS, "hour_no"],
            "left",
        )
    )
    region_offset = F.coalesce(
        F.get("offsets", F.col("is_weekend").cast("int")), F.lit(0.0)
    )
    return _with_common_offset(future_hours, common_profile).select(
        *_KEYS,
        hour_index_to_timestamp(F.unix_date("obs_date") * 24 + F.col("hour_no")).alias(
            "hour_start"
        ),
        F.datediff("obs_date", "origin").alias("lead_days"),
        "expected_temp",
        F.exp(F.col("log_level") + F.col("common_offset") + region_offset).alias(
            "predicted"
        ),
        "history_days",
        "temp_source",
    )


def _expand_by_origin(df: DataFrame, origins: list[date]) -> DataFrame:
    """Replicate each row for every origin on or after its ``obs_date``."""
    return df.withColumn("origin", F.explode(F.lit(origins))).filter(
        F.col("obs_date") <= F.col("origin")
    )


def _region_profiles(hours: DataFrame) -> DataFrame:
    """Estimate each region's weekday and weekend log ``offsets`` from the common profile, per hour of the day."""
    offset = F.col("offset")
    weight = F.col("weight") * _recency_weight("origin", PATTERN_HALF_LIFE)

    def shrink_to_prior(day_filter: Column, prior: Column) -> Column:
        masked_weight = F.when(day_filter, weight).otherwise(0.0)
        return (F.sum(masked_weight * offset) + _PROFILE_PRIOR_DAYS * prior) / (
            F.sum(masked_weight) + _PROFILE_PRIOR_DAYS
        )

    overall_offset = shrink_to_prior(F.lit(True), F.lit(0.0))
    weekend = F.col("is_weekend")
    offsets = F.array(
        shrink_to_prior(~weekend, overall_offset),
        shrink_to_prior(weekend, overall_offset),
    )
    return hours.groupBy(*_KEYS, "hour_no").agg(offsets.alias("offsets"))


def _forecast_daily_levels(days: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Compute ``log_level``, ``expected_temp`` and ``history_days`` for the seven days after each origin."""
    region_window = Window.partitionBy(*_KEYS)
    completeness = F.col("completeness")
    forecast_date = F.explode(
        F.sequence(F.date_add("origin", 1), F.date_add("origin", HORIZON_DAYS))
    )
    future_days = days.select(*_KEYS).distinct().withColumn("obs_date", forecast_date)
    calendar = days.join(temperatures, [*_KEYS, "obs_date"], "full").unionByName(
        future_days, allowMissingColumns=True
    )
    last_load_date = F.max(F.when(completeness.isNotNull(), F.col("obs_date"))).over(
        region_window
    )
    calendar = _with_temperatures(calendar, temperatures).withColumns(
        {
            "weight": completeness * _recency_weight(last_load_date, PATTERN_HALF_LIFE),
            "history_days": F.sum(
                completeness * _recency_weight("origin", PATTERN_HALF_LIFE)
            ).over(region_window),
        }
    )
    calendar = pin(with_degree_days(calendar))
    fitted = with_baseline(
        calendar, fit_baseline(calendar, _KEYS, F.col("weight")), _KEYS
    )
    extrapolated = _with_expected_value(
        fitted, "residual", completeness, "expected_residual"
    )
    log_level = F.col("baseline") + clamp(F.col("expected_residual"), FAULT_LOG_RATIO)
    return extrapolated.filter(F.col("obs_date") > F.col("origin")).withColumn(
        "log_level", log_level
    )


def _with_temperatures(calendar: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Add ``expected_temp`` and use it to impute ``mean_temp``. The date range bounds the size of the broadcast table."""
    region_window = Window.partitionBy(*_KEYS)
    pooled = temperatures.groupBy("origin", "obs_date").agg(
        F.avg("mean_temp").alias("pooled_temp")
    )
    has_own, has_pooled = (
        F.count(name).over(region_window) > 0 for name in ("mean_temp", "pooled_temp")
    )
    when_forecast = F.when(F.col("outlook_temp").isNotNull(), "forecast")
    with_source = calendar.join(
        F.broadcast(pooled), ["origin", "obs_date"], "left"
    ).withColumns(
        {
            "temp_source": when_forecast.when(has_own, "own")
            .when(has_pooled, "pooled")
            .otherwise("none"),
            "mean_temp": F.when(has_own, F.col("mean_temp")).otherwise(
                F.col("pooled_temp")
            ),
        }
    )
    extrapolated = _with_expected_value(
        with_source, "mean_temp", F.lit(1.0), "drifted_temp", follow_trend=True
    )
    with_expected = extrapolated.withColumn(
        "expected_temp", F.coalesce("outlook_temp", "drifted_temp")
    )
    return with_expected.withColumn(
        "mean_temp", F.coalesce("mean_temp", "expected_temp", F.lit(DEGREE_DAY_BASE))
    )


def _with_expected_value(
    days: DataFrame,
    value_col: str,
    weight: Column,
    output_col: str,
    follow_trend: bool = False,
) -> DataFrame:
    """Add the recency-weighted mean of ``value_col`` plus its last deviation from that mean, decayed exponentially.

    With ``follow_trend``, the mean follows a ridge-regularized linear trend whose slope shrinks for short histories.
    """
    region_window = Window.partitionBy(*_KEYS)
    value = F.col(value_col)
    days = days.withColumn(
        "last_known",
        F.max(F.when(value.isNotNull(), F.col("obs_date"))).over(region_window),
    )
    offset, weight = F.datediff("obs_date", "last_known"), F.when(
        value.isNotNull(), weight
    )
    slope = F.lit(0.0)
    if follow_trend:
        trend_weight = weight * _recency_weight("last_known", PATTERN_HALF_LIFE)
        x, y, xx, xy = (
            _weighted_mean(term, trend_weight, region_window)
            for term in (offset, value, offset**2, offset * value)
        )
        slope = (xy - x * y) / (
            xx - x * x + _TREND_RIDGE_PENALTY / F.sum(trend_weight).over(region_window)
        )
    days = days.withColumn("trend", slope * offset)
    level = _weighted_mean(
        value - F.col("trend"),
        weight * _recency_weight("last_known", LEVEL_HALF_LIFE),
        region_window,
    )
    last_value, last_weight = (
        F.max(F.when(offset == 0, term)).over(region_window) for term in (value, weight)
    )
    deviation = (
        (last_value - level) * last_weight * F.pow(DAILY_PERSISTENCE, F.abs(offset))
    )
    return days.withColumn(output_col, level + F.col("trend") + deviation).drop(
        "last_known", "trend"
    )


def _backtest_errors(forecasts: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute the absolute log error of each past forecast and of a seasonal naive forecast (same hour last week)."""
    join_keys = ["region_code", "hour_start"]
    week_later = F.col("hour_start") + F.lit(timedelta(weeks=1))
    naive_forecasts = hours.select(
        "region_code", week_later.alias("hour_start"), F.col("load").alias("naive")
    )
    error, naive_error = (
        F.abs(F.log(F.col("load") / F.col(name))) for name in ("predicted", "naive")
    )
    joined = forecasts.join(hours.select(*join_keys, "load"), join_keys).join(
        naive_forecasts, join_keys, "left"
    )
    return joined.select(
        "region_code",
        "lead_days",
        "history_days",
        error.alias("error"),
        naive_error.alias("naive_error"),
    )


def _with_prediction_intervals(
    forecast: DataFrame, errors: DataFrame, coverage: float
) -> DataFrame:
    """Add ``lower`` and ``upper``, scaling each lead day's width for the region's history length and relative error.

    A few weeks of backtests give a noisy regional estimate, so the regional and pooled errors are weighted equally.
    """
    history_factor = F.sqrt(1 + (_SHORT_HISTORY_DAYS + 1) / (F.col("history_days") + 1))
    typical_error = F.avg(
        F.least(F.col("error") / history_factor, F.lit(_MAX_TYPICAL_ERROR))
    ).alias("typical")
    relative_error = F.try_divide("typical", errors.agg(typical_error).scalar()).alias(
        "relative"
    )
    region_errors = prepare_for_skew_join(
        errors.groupBy("region_code")
        .agg(typical_error)
        .select("region_code", relative_error)
    )
    scale = history_factor * (F.coalesce("relative", F.lit(1.0)) + 1) / 2

    prior_width = _PRIOR_LOG_ERROR * NormalDist().inv_cdf((1 + coverage) / 2)
    count = F.count("*")
    empirical_width = _rounded_percentile(F.col("error") / scale, coverage)
    width = (count * empirical_width + _PRIOR_ERROR_HOURS * prior_width) / (
        count + _PRIOR_ERROR_HOURS
    )
    widths = (
        errors.join(region_errors, "region_code")
        .groupBy("lead_days")
        .agg(width.alias("width"))
    )
    factor = F.exp(F.coalesce("width", F.lit(prior_width)) * scale)
    joined = forecast.join(region_errors, "region_code", "left").join(
        F.broadcast(widths), "lead_days", "left"
    )
    return joined.withColumns(
        {"lower": F.col("predicted") / factor, "upper": F.col("predicted") * factor}
    )


def _recency_weight(reference_date: Column | str, half_life: float) -> Column:
    return F.pow(0.5, F.datediff(reference_date, "obs_date") / half_life)


def _weighted_mean(
    value: Column, weight: Column, window: WindowSpec | None = None
) -> Column:
    sums = F.sum(weight * value), F.sum(weight)
    return F.try_divide(
        *(sums if window is None else (total.over(window) for total in sums))
    )


def _rounded_percentile(error: Column, quantile: float) -> Column:
    """Compute an exact percentile of rounded errors. Rounding limits the distinct values, which bounds memory use."""
    return F.percentile(F.rint(error * 1000) / 1000, quantile)
