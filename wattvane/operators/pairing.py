"""Join weather and energy data by city and date.

Weather has one row per city-day. Energy has many, and may be heavily skewed towards one city. Day-level and
city-level results therefore start from ``city_days``, which partially aggregates energy before the shuffle.
Only row-level results join individual energy rows, and they use inner or left joins, whose skewed partitions
Spark can split.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.columns import alias_columns, nan_to_null
from wattvane.functions.dates import OUTDATED_AFTER_DAYS
from wattvane.operators.joins import shuffled
from wattvane.schemas import CITY_DAY_KEY

_MEASURES = ("tmax", "tmin", "demand")


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in the temperature and demand columns."""
    return df.withColumns(
        {name: nan_to_null(name) for name in df.columns if name in _MEASURES}
    )


def merge_inner(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Inner-join energy to weather on city and date, dropping unmatched rows."""
    weather, energy = _prepare_join_inputs(weather, energy)
    return energy.join(shuffled(weather), CITY_DAY_KEY)


def merge_outer(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Return the full outer join of energy and weather on city and date.

    This unions a left join with an anti join, because Spark cannot split skewed partitions in a full outer join.
    """
    weather, energy = _prepare_join_inputs(weather, energy)
    unmatched = weather.join(
        shuffled(energy.select(*CITY_DAY_KEY).distinct()), CITY_DAY_KEY, "left_anti"
    )
    return energy.join(shuffled(weather), CITY_DAY_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _prepare_join_inputs(
    weather: DataFrame, energy: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace NaN measures with null, and suffix shared non-key columns with ``_x`` (weather) and ``_y`` (energy)."""
    shared_cols = set(weather.columns) & set(energy.columns) - set(CITY_DAY_KEY)
    return (
        without_nan(weather).withColumnsRenamed(
            {name: f"{name}_x" for name in shared_cols}
        ),
        without_nan(energy).withColumnsRenamed(
            {name: f"{name}_y" for name in shared_cols}
        ),
    )


def complete_pairs(merged: DataFrame) -> DataFrame:
    """Return the merged rows where both ``tmax`` and ``demand`` are non-null."""
    return merged.filter(F.col("tmax").isNotNull() & F.col("demand").isNotNull())


def city_days(
    weather: DataFrame, energy: DataFrame, **aggregations: Column
) -> DataFrame:
    """Aggregate to one row per city and date found in either table.

    The result has ``tmax``, ``tmin``, ``has_weather``, ``energy_rows`` and the given aggregations of energy columns,
    which must ignore nulls. A union followed by a single aggregation needs one shuffle and no sort.
    """
    unioned = (
        without_nan(energy)
        .withColumn("is_weather", F.lit(False))
        .unionByName(
            without_nan(weather).withColumn("is_weather", F.lit(True)),
            allowMissingColumns=True,
        )
        .filter(F.col("city").isNotNull() & F.col("obs_date").isNotNull())
    )
    return unioned.groupBy(*CITY_DAY_KEY).agg(
        F.max("tmax").alias("tmax"),
        F.max("tmin").alias("tmin"),
        F.max("is_weather").alias("has_weather"),
        F.count_if(~F.col("is_weather")).alias("energy_rows"),
        *alias_columns(aggregations),
    )


def last_non_null(value: str, order: str) -> Column:
    """Return an aggregate expression for the last non-null ``value`` by ``order``."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order)))


def summarised_days(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Return ``city_days`` with daily demand statistics. Spark prunes any that are unused."""
    return city_days(
        weather,
        energy,
        demand_count=F.count("demand"),
        demand_sum=F.sum("demand"),
        demand_variance=F.var_pop("demand"),
        demand_min=F.min("demand"),
        demand_max=F.max("demand"),
        demand_last=last_non_null("demand", "seq"),
    )


def filter_paired_days(daily_stats: DataFrame) -> DataFrame:
    """Filter the output of ``summarised_days`` to the city-days present in both tables."""
    return daily_stats.filter(F.col("has_weather") & (F.col("energy_rows") > 0)).drop(
        "has_weather", "energy_rows"
    )


def split_by_dataset(daily_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``summarised_days`` rows that have weather data, and those that have energy data."""
    return daily_stats.filter("has_weather"), daily_stats.filter(
        F.col("energy_rows") > 0
    )


def paired_days(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Summarise each city-day present in both tables, as an aggregated form of ``merge_inner``.

    This is the input to the map, heatmaps and trend lines.
    """
    return filter_paired_days(summarised_days(weather, energy))


def with_latest_weather(
    weather: DataFrame, energy: DataFrame, outdated_after: int = OUTDATED_AFTER_DAYS
) -> DataFrame:
    """As-of join each energy row to its city's latest non-null ``tmax`` on or before its date, regardless of age.

    The forward fill runs over one row per city-day, and its result is equi-joined back to the energy rows.
    """
    observation = F.when(
        F.col("tmax").isNotNull(),
        F.struct(F.col("obs_date").alias("weather_date"), "tmax"),
    )
    fill_window = (
        Window.partitionBy("city")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = (
        city_days(weather, energy)
        .withColumn("latest", F.last(observation, ignorenulls=True).over(fill_window))
        .select(*CITY_DAY_KEY, "latest.*")
    )
    age_days = F.datediff("obs_date", "weather_date")
    return (
        without_nan(energy)
        .join(shuffled(latest), CITY_DAY_KEY, "left")
        .withColumns({"age_days": age_days, "outdated": age_days > outdated_after})
        .select(
            "seq",
            *CITY_DAY_KEY,
            "demand",
            "weather_date",
            "tmax",
            "age_days",
            "outdated",
        )
    )
