"""Data quality checks for missing, invalid and stale data in the daily weather and energy tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattvane import schemas
from wattvane.functions.columns import alias_columns
from wattvane.functions.dates import (
    OUTDATED_AFTER_DAYS,
    STALE_AFTER_DAYS,
    age_days,
    is_stale,
    month_start,
)
from wattvane.functions.flags import is_energy_outlier, count_row_nulls, is_temp_outlier
from wattvane.operators.energy import mean_of_type
from wattvane.operators.landed import MEASURE_TYPES
from wattvane.operators.ordering import GroupOps, apply_to_ordered_groups
from wattvane.operators.pairing import merge_outer, without_nan
from wattvane.operators.selection import date_bounds
from wattvane.schemas import CITY_DAY_KEY, FALLBACK, PRIMARY, ENERGY_RECORD_KEY

# Columns that a feed is expected to populate. Excludes subregion (rarely set), and seq and feed_source (metadata).
WEATHER_COLUMNS = tuple(schemas.WEATHER_DAYS.names)
_ENERGY_VALUE_COLUMNS = (
    "region_code",
    "type_code",
    "report_zone",
    "demand",
    "value_units",
)
ENERGY_COLUMNS = (*CITY_DAY_KEY, *_ENERGY_VALUE_COLUMNS)


def merge_and_flag(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Full outer join the two tables and add a null count and outlier flags to each row."""
    return merge_outer(weather, energy).select(
        *CITY_DAY_KEY,
        "seq",
        "tmax",
        "tmin",
        *_ENERGY_VALUE_COLUMNS,
        count_row_nulls([*ENERGY_COLUMNS, "tmax", "tmin"]).alias("missing"),
        is_temp_outlier().alias("temp_outlier"),
        is_energy_outlier().alias("energy_outlier"),
    )


def staleness(
    df: DataFrame, as_of: date | None = None, threshold_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return one row with the date bounds, the age of the latest date, and whether that exceeds the threshold."""
    return date_bounds(df).withColumns(
        {
            "age_days": age_days("latest_date", as_of),
            "stale": is_stale("latest_date", as_of, threshold_days),
        }
    )


def freshness_summary(
    weather: DataFrame, energy: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the ``staleness`` of both tables, plus the dashboard's more lenient ``outdated`` flag."""
    summary = _union_datasets(staleness(weather, as_of), staleness(energy, as_of))
    return summary.withColumn("outdated", F.col("age_days") > OUTDATED_AFTER_DAYS)


def latest_date_by(df: DataFrame, key: str) -> DataFrame:
    """Return the ``latest_date`` for each non-null value of ``key``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("obs_date").alias("latest_date"))
    )


def freshness_by(df: DataFrame, key: str, as_of: date | None = None) -> DataFrame:
    """Return ``latest_date_by`` with a ``stale`` flag, which is null for an entity with no dates."""
    return latest_date_by(df, key).withColumn("stale", is_stale("latest_date", as_of))


def freshness_by_entity(
    weather: DataFrame, energy: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return weather freshness per city and energy freshness per region in one table."""
    return _union_datasets(
        freshness_by(weather.withColumnRenamed("city", "entity"), "entity", as_of),
        freshness_by(
            energy.withColumnRenamed("region_code", "entity"), "entity", as_of
        ),
    )


def dataset_values(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Union both tables as ``dataset, city, obs_date, region_code, value``, where ``value`` is tmax or demand."""
    null_region = F.lit(None).cast("string").alias("region_code")
    return _union_datasets(
        without_nan(weather).select(
            *CITY_DAY_KEY, null_region, F.col("tmax").alias("value")
        ),
        without_nan(energy).select(
            *CITY_DAY_KEY, "region_code", F.col("demand").alias("value")
        ),
    )


def summarise_tables(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Return the region, row count, date range and mean value per dataset and city."""
    return (
        dataset_values(weather, energy)
        .groupBy("dataset", "city")
        .agg(
            F.max("region_code").alias("region_code"),
            F.count("*").alias("row_count"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.avg("value").alias("mean_value"),
        )
    )


def _union_datasets(weather: DataFrame, energy: DataFrame) -> DataFrame:
    labelled_weather = weather.select(F.lit("weather").alias("dataset"), "*")
    return labelled_weather.unionByName(
        energy.select(F.lit("energy").alias("dataset"), "*")
    )


def merge_counts(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Union count tables with different columns and sum them per key, filling missing counts with 0.

    This replaces a chain of full outer joins with one small shuffle.
    """
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    totals = {
        name: F.coalesce(F.sum(name), F.lit(0))
        for name in unioned.columns
        if name not in keys
    }
    return unioned.groupBy(*keys).agg(*alias_columns(totals))


def _count_blank_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    is_string = {field.name: field.dataType == StringType() for field in df.schema}
    return count_row_nulls(
        F.nullif(name, F.lit("")) if is_string[name] else name for name in columns
    )


def quality_counts(
    weather: DataFrame, energy: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each table's rows and outliers, and their total null or empty values, by ``keys`` without joining."""

    def row_metrics(
        df: DataFrame, count_name: str, columns: Sequence[str], outlier_flag: Column
    ) -> DataFrame:
        missing_count = _count_blank_cells(df, columns).alias("total_missing")
        return without_nan(df).select(
            *keys, F.lit(1).alias(count_name), missing_count, outlier_flag
        )

    return merge_counts(
        keys,
        row_metrics(
            weather,
            "weather_rows",
            WEATHER_COLUMNS,
            is_temp_outlier().cast("int").alias("temp_outliers"),
        ),
        row_metrics(
            energy,
            "energy_rows",
            ENERGY_COLUMNS,
            is_energy_outlier().cast("int").alias("energy_outliers"),
        ),
    ).select(
        *keys,
        "weather_rows",
        "energy_rows",
        "total_missing",
        "temp_outliers",
        "energy_outliers",
    )


def quality_summary(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Return one row with the overall missing value and outlier counts."""
    return quality_counts(weather, energy, []).drop("weather_rows", "energy_rows")


def total_missing(weather: DataFrame, energy: DataFrame) -> DataFrame:
    return quality_summary(weather, energy).select("total_missing")


def outlier_counts(weather: DataFrame, energy: DataFrame) -> DataFrame:
    return quality_summary(weather, energy).select("temp_outliers", "energy_outliers")


def city_counts(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Count rows and outliers for each city in either table."""
    return quality_counts(weather, energy, ["city"]).drop("total_missing")


def ingest_audit(sites: DataFrame, weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Return each site's ingested row counts and its energy source: ``primary``, ``fallback`` or ``none``."""
    is_primary = (F.col("feed_source") == PRIMARY).cast("int")
    counts = merge_counts(
        ["city"],
        sites.select("city"),
        weather.select("city", F.lit(1).alias("weather_rows")),
        energy.select(
            "city", F.lit(1).alias("energy_rows"), is_primary.alias("primary_rows")
        ),
    )
    source = (
        F.when(F.col("primary_rows") > 0, PRIMARY)
        .when(F.col("energy_rows") > 0, FALLBACK)
        .otherwise("none")
    )
    return counts.select(
        "city", "weather_rows", "energy_rows", source.alias("energy_source")
    )


def city_quality_profile(
    sites: DataFrame, weather: DataFrame, energy: DataFrame
) -> DataFrame:
    """Count date gaps, nulls, outliers, inverted temperatures and duplicates for each city in any input table."""
    row_count = F.count("*")
    weather_counts = (
        without_nan(weather)
        .groupBy("city")
        .agg(
            row_count.alias("weather_rows"),
            (F.datediff(F.max("obs_date"), F.min("obs_date")) + 1 - row_count).alias(
                "absent_days"
            ),
            F.sum(count_row_nulls(["tmax", "tmin"])).alias("null_temps"),
            F.count_if(is_temp_outlier()).alias("temp_outliers"),
            F.count_if(F.col("tmin") > F.col("tmax")).alias("inverted_days"),
        )
    )
    # A bitmask per measure and 64-day block gives an exact distinct day count without grouping by day.
    epoch_day = F.unix_date("obs_date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.coalesce(F.pmod(epoch_day, 64), F.lit(0))
    )
    measure_keys = [name for name in ENERGY_RECORD_KEY if name not in CITY_DAY_KEY]
    energy_counts = (
        without_nan(energy)
        .groupBy("city", *measure_keys, F.floor(epoch_day / 64).alias("day_block"))
        .agg(
            row_count.alias("energy_rows"),
            (row_count - F.count("obs_date")).alias("undated_rows"),
            (row_count - F.count("demand")).alias("null_demands"),
            F.count_if(is_energy_outlier()).alias("energy_outliers"),
            (row_count - F.bit_count(F.bit_or(day_bit))).alias("repeated_rows"),
        )
        .drop(*measure_keys, "day_block")
    )
    profile = merge_counts(
        ["city"],
        sites.select("city", F.lit(1).alias("listed")),
        weather_counts,
        energy_counts,
    )
    return profile.withColumn("listed", F.col("listed") > 0)


def balance_violations(energy: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return reports where demand differs from generation minus net export by more than ``tolerance``.

    The tolerance is relative to the largest absolute value of the three. Negative net export is often valid,
    so only this balance check can detect a flipped sign.
    """
    measures = ["demand", "generation", "net_export"]
    reports = (
        without_nan(energy)
        .filter(
            F.col("obs_date").isNotNull()
            & F.col("type_code").isin([MEASURE_TYPES[name] for name in measures])
        )
        .groupBy(*CITY_DAY_KEY, "subregion", "report_zone")
        .agg(*[mean_of_type(MEASURE_TYPES[name]).alias(name) for name in measures])
        .withColumn(
            "imbalance", F.col("demand") - F.col("generation") + F.col("net_export")
        )
    )
    return reports.filter(
        F.abs("imbalance") > tolerance * F.greatest(*map(F.abs, measures))
    )


def demand_anomalies(
    energy: DataFrame, mad_threshold: float = 5.0, min_rows: int = 10
) -> DataFrame:
    """Return rows over ``mad_threshold`` median absolute deviations from the median of their city, type and month."""
    columns = ["seq", *CITY_DAY_KEY, "type_code", "demand"]
    valid_rows = energy.select(*columns).dropna(
        subset=["obs_date", "type_code", "demand"]
    )

    def find_outliers(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        df = group_ops.with_median(df, "demand", "group_median")
        df = df.withColumn("deviation", F.abs(F.col("demand") - F.col("group_median")))
        df = group_ops.with_count(
            group_ops.with_median(df, "deviation", "group_mad"), "group_rows"
        )
        return df.filter(
            (F.col("group_rows") >= min_rows)
            & (F.col("deviation") > mad_threshold * F.col("group_mad"))
        )

    with_month = valid_rows.withColumn("month", month_start("obs_date"))
    anomalies = apply_to_ordered_groups(
        with_month, ["city", "type_code", "month"], find_outliers
    )
    return anomalies.select(*columns, "group_median", "group_mad")
