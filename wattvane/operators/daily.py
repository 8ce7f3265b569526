"""Daily demand per city, and the trends derived from it.

The energy table mixes measures, zones and subregions. A city's *daily demand* is the mean of its positive
values of type ``D`` on that date, which excludes forecasts, sign errors and zeros.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.dates import is_weekend, month_start
from wattvane.functions.temperature import (
    cooling_degrees,
    heating_degrees,
    is_plausible,
    null_if_implausible,
    temp_range,
)
from wattvane.operators.correlation import safe_corr
from wattvane.operators.energy import FALLBACK, mean_of_type
from wattvane.operators.landed import DEMAND_TYPE, MEASURE_TYPES
from wattvane.operators.pairing import city_days
from wattvane.operators.runs import group_by_run
from wattvane.operators.sites import attach_state
from wattvane.schemas import CITY_DAY_KEY


def _filter_positive_demand(energy: DataFrame, *type_codes: str) -> DataFrame:
    return energy.filter(
        F.col("type_code").isin(*type_codes)
        & (F.col("demand") > 0)
        & ~F.isnan("demand")
    )


def daily_demand(energy: DataFrame) -> DataFrame:
    """Return ``(city, obs_date, demand)`` for every city-day that has a daily demand."""
    valid_demand = _filter_positive_demand(energy, DEMAND_TYPE).filter(
        F.col("obs_date").isNotNull()
    )
    return valid_demand.groupBy(*CITY_DAY_KEY).agg(F.avg("demand").alias("demand"))


def demand_days(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Return ``(city, obs_date, tmax, tmin, demand)`` for every city-day with weather or a daily demand."""
    days = city_days(
        weather, _filter_positive_demand(energy, DEMAND_TYPE), demand=F.avg("demand")
    )
    return days.select(*CITY_DAY_KEY, "tmax", "tmin", "demand")


def with_degree_days(days: DataFrame) -> DataFrame:
    """Add ``weekend`` as 0 or 1, and ``mean_temp``, ``hdd`` and ``cdd`` where both temperatures are plausible.

    An existing ``mean_temp`` column is preserved.
    """
    if "mean_temp" not in days.columns:
        days = days.withColumn(
            "mean_temp", (null_if_implausible("tmax") + null_if_implausible("tmin")) / 2
        )
    return days.withColumns(
        {
            "hdd": heating_degrees("mean_temp"),
            "cdd": cooling_degrees("mean_temp"),
            "weekend": is_weekend("obs_date").cast("double"),
        }
    )


def usable_days(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Return the training data: city-days with a daily demand and two plausible temperatures, plus degree days."""
    is_usable = (
        F.col("demand").isNotNull() & is_plausible("tmax") & is_plausible("tmin")
    )
    return with_degree_days(demand_days(weather, energy).filter(is_usable))


def city_day_panel(
    weather: DataFrame, energy: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return one row per city-day with its weather and one column for the mean of each grid measure."""
    measures = {
        name: mean_of_type(type_code) for name, type_code in MEASURE_TYPES.items()
    }
    measures["fallback_demand"] = F.avg(
        F.when(F.col("feed_source") == FALLBACK, F.col("demand"))
    )
    days = attach_state(city_days(weather, energy, **measures), sites)
    return days.select(
        *CITY_DAY_KEY, "state_name", "tmax", "tmin", *measures, "energy_rows"
    )


def monthly_degree_days(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Sum heating and cooling degree days per city and month, with the mean demand over the same days."""
    days = with_degree_days(
        demand_days(weather, energy).filter(is_plausible("tmax") & is_plausible("tmin"))
    )
    return days.groupBy("city", month_start("obs_date").alias("month_start")).agg(
        F.count("*").alias("day_count"),
        F.sum("hdd").alias("heating_degree_days"),
        F.sum("cdd").alias("cooling_degree_days"),
        F.avg("demand").alias("mean_demand"),
    )


def demand_rollup(weather: DataFrame, energy: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up demand and temperature by month, state and city, with subtotals marked by ``grain``.

    Days are pre-aggregated to city-months, so the join and the rollup process about 1/30 of the rows.
    """
    city_months = (
        demand_days(weather, energy)
        .filter(F.col("demand").isNotNull())
        .groupBy("city", month_start("obs_date").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            F.sum("demand").alias("demand_sum"),
            F.max("demand").alias("peak"),
            F.sum(null_if_implausible("tmax")).alias("tmax_sum"),
            F.count(null_if_implausible("tmax")).alias("tmax_days"),
        )
    )
    grain = F.get(
        F.lit(["city", "state", "month", "all"]), F.bit_count(F.grouping_id())
    )
    levels = ["month_start", "state_name", "city"]
    totals = (
        attach_state(city_months, sites)
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            F.sum("days").alias("city_days"),
            (F.sum("demand_sum") / F.sum("days")).alias("mean_demand"),
            F.max("peak").alias("peak_demand"),
            F.try_divide(F.sum("tmax_sum"), F.sum("tmax_days")).alias("mean_tmax"),
        )
    )
    return totals.select(
        "grain", *levels, "city_days", "mean_demand", "peak_demand", "mean_tmax"
    )


def rolling_trends(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Compute trailing means of demand and ``tmax`` over 7 and 30 calendar days, for each day with demand."""
    days = demand_days(weather, energy).withColumns(
        {"tmax": null_if_implausible("tmax"), "day_no": F.unix_date("obs_date")}
    )
    window_7d, window_30d = (
        Window.partitionBy("city").orderBy("day_no").rangeBetween(1 - span, 0)
        for span in (7, 30)
    )
    return days.select(
        *CITY_DAY_KEY,
        "demand",
        F.avg("demand").over(window_7d).alias("demand_7d"),
        F.avg("demand").over(window_30d).alias("demand_30d"),
        F.count("demand").over(window_30d).alias("days_30d"),
        F.avg("tmax").over(window_7d).alias("tmax_7d"),
        F.avg("tmax").over(window_30d).alias("tmax_30d"),
    ).filter(F.col("demand").isNotNull())


def peak_demand_days(
    weather: DataFrame, energy: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` demand days per city and year, with their ratio to the annual mean. Earlier days win ties."""
    year_window = Window.partitionBy("city", "year_no")
    days = (
        demand_days(weather, energy)
        .filter(F.col("demand").isNotNull())
        .withColumn("year_no", F.year("obs_date"))
    )
    return days.select(
        "city",
        "year_no",
        F.row_number()
        .over(year_window.orderBy(F.desc("demand"), "obs_date"))
        .alias("rank_no"),
        "obs_date",
        "demand",
        (F.col("demand") / F.avg("demand").over(year_window)).alias("peak_ratio"),
        "tmax",
        "tmin",
    ).filter(F.col("rank_no") <= top_n)


def heat_waves(
    weather: DataFrame,
    energy: DataFrame,
    tmax_threshold: float = 90.0,
    min_days: int = 3,
) -> DataFrame:
    """Find runs of consecutive hot days. ``uplift`` is their mean demand divided by that of the city's non-hot days."""
    is_hot = F.col("tmax") > tmax_threshold
    mild_demand = F.avg(F.when(~is_hot, F.col("demand"))).over(
        Window.partitionBy("city")
    )
    days = (
        demand_days(weather, energy)
        .filter(is_plausible("tmax"))
        .withColumn("mild_demand", mild_demand)
    )
    runs = group_by_run(days.filter(is_hot), ["city"], F.unix_date("obs_date")).agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count("*").cast("int").alias("day_count"),
        F.max("tmax").alias("peak_tmax"),
        F.avg("demand").alias("mean_demand"),
        (F.avg("demand") / F.max("mild_demand")).alias("uplift"),
    )
    return runs.filter(F.col("day_count") >= min_days).drop("run")


def lagged_correlation(
    weather: DataFrame, energy: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Correlate each city's daily demand with its ``tmax`` lagged by 0 to ``max_lag`` days."""
    city_window = Window.partitionBy("city").orderBy("obs_date")
    # Dates are unique per city, so looking back max_lag rows covers every date within max_lag days.
    lagged_values = [
        F.struct(
            F.datediff("obs_date", F.lag("obs_date", offset).over(city_window)).alias(
                "lag_days"
            ),
            F.lag("tmax", offset).over(city_window).alias("tmax"),
        )
        for offset in range(max_lag + 1)
    ]
    pairs = (
        demand_days(weather, energy)
        .select("city", "demand", F.array(*lagged_values).alias("earlier"))
        .filter(F.col("demand").isNotNull())
        .select("city", "demand", F.inline("earlier"))
        .filter((F.col("lag_days") <= max_lag) & is_plausible("tmax"))
    )
    return pairs.groupBy("city", "lag_days").agg(
        F.count("*").alias("pair_count"), safe_corr("tmax", "demand").alias("r")
    )


def year_over_year(
    weather: DataFrame, energy: DataFrame, days_back: int = 364
) -> DataFrame:
    """Compare monthly demand and ``tmax`` with the same weekdays 52 weeks earlier, over days usable in both years."""
    prior_year_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-days_back, -days_back)
    )
    matched = (
        demand_days(weather, energy)
        .filter(F.col("demand").isNotNull() & is_plausible("tmax"))
        .withColumn(
            "prior", F.first(F.struct("demand", "tmax")).over(prior_year_window)
        )
        .filter(F.col("prior").isNotNull())
    )
    return matched.groupBy("city", month_start("obs_date").alias("month_start")).agg(
        F.count("*").alias("matched_days"),
        F.avg("demand").alias("mean_demand"),
        F.avg("prior.demand").alias("prior_demand"),
        (F.avg("demand") / F.avg("prior.demand")).alias("demand_ratio"),
        F.avg("tmax").alias("mean_tmax"),
        F.avg("prior.tmax").alias("prior_tmax"),
    )


def forecast_accuracy(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Compute error metrics for the grid's own day-ahead forecast per city and temperature range."""
    type_codes = {"actual": DEMAND_TYPE, "forecast": MEASURE_TYPES["forecast"]}
    means = {name: mean_of_type(type_code) for name, type_code in type_codes.items()}
    error = F.col("forecast") - F.col("actual")
    days = city_days(
        weather, _filter_positive_demand(energy, *type_codes.values()), **means
    )
    return (
        days.filter(error.isNotNull() & is_plausible("tmax"))
        .groupBy("city", temp_range("tmax").alias("temp_range"))
        .agg(
            F.count("*").alias("day_count"),
            F.avg(F.abs(error) / F.col("actual")).alias("mape"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            (F.sum("forecast") / F.sum("actual")).alias("bias_ratio"),
        )
    )
