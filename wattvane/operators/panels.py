"""Build the tables for the dashboard's map, time series and heatmaps. ``days`` is the output of ``paired_days``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.columns import clip_lower
from wattvane.functions.dates import DAY_NAMES, day_name, weekday_index
from wattvane.functions.temperature import (
    BIN_LABELS,
    RANGE_LABELS,
    temp_bin,
    temp_range,
)
from wattvane.operators.joins import shuffled
from wattvane.operators.ordering import exact_quantiles, sort_categories
from wattvane.operators.pairing import (
    split_by_dataset,
    last_non_null,
    merge_outer,
    paired_days,
    without_nan,
)
from wattvane.operators.selection import (
    Selection,
    city_series,
    date_bounds,
    distinct_cities,
    filter_cities,
    filter_dates,
    with_default_dates,
)
from wattvane.operators.sites import attach_coordinates
from wattvane.workspace import pin

# Map marker sizes range from 10 to 60; the epsilon avoids division by zero when all values are equal.
MIN_MARKER_SIZE = 10
MARKER_SIZE_RANGE = 50
MARKER_EPSILON = 1e-6
# Up to this many saved selections are collected for city and date predicate pushdown, and joined by broadcast.
MAX_LISTED_VIEWS = 1_000


def latest_per_city(days: DataFrame) -> DataFrame:
    """Return each city's latest paired date and last non-null measures, which may come from earlier dates."""
    measures = [
        last_non_null(name, "obs_date").alias(name)
        for name in ("tmax", "tmin", "demand")
    ]
    by_city = days.withColumnRenamed("demand_last", "demand").groupBy("city")
    return by_city.agg(F.max("obs_date").alias("obs_date"), *measures)


def low_or_high(value: Column, median: Column) -> Column:
    """Label a value ``Low`` if it is at or below the median and ``High`` if above. Nulls stay null."""
    return F.when(value <= median, "Low").when(value > median, "High")


def median_split(df: DataFrame, column: str) -> Column:
    """Apply ``low_or_high`` using the exact median of the whole column."""
    return low_or_high(
        F.col(column), exact_quantiles(df, [], column, {"median": 0.5}).scalar()
    )


def minmax_scale(df: DataFrame, value: Column) -> Column:
    """Min-max scale ``value`` over ``df`` to the marker size range."""
    span = df.agg(
        F.struct(F.min(value).alias("low"), F.max(value).alias("high"))
    ).scalar()
    return (value - span["low"]) / (
        span["high"] - span["low"] + MARKER_EPSILON
    ) * MARKER_SIZE_RANGE + MIN_MARKER_SIZE


def geo_overview(days: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the map table: each city's latest paired reading with its coordinates, demand level and marker size."""
    latest = pin(latest_per_city(days))
    return attach_coordinates(latest, sites).withColumns(
        {
            "demand_level": median_split(latest, "demand"),
            "marker_size": minmax_scale(latest, clip_lower("demand")),
        }
    )


def daily_mean_temperature(weather: DataFrame) -> DataFrame:
    """Average ``tmax`` and ``tmin`` across cities for each date."""
    return (
        without_nan(weather)
        .groupBy("obs_date")
        .agg(F.avg("tmax").alias("tmax"), F.avg("tmin").alias("tmin"))
    )


def daily_mean_demand(energy: DataFrame) -> DataFrame:
    """Average demand over all energy rows for each date. This is not the mean of per-city means."""
    return without_nan(energy).groupBy("obs_date").agg(F.avg("demand").alias("demand"))


def time_series(
    weather: DataFrame,
    energy: DataFrame,
    selection: Selection | None = None,
    city: str | None = None,
) -> DataFrame:
    """Return daily means of the selected cities, or one city's ``raw_series``, for every date in either table."""
    weather, energy = (selection or Selection()).apply(weather, energy)
    if city is not None:
        return raw_series(
            city_series(weather, city, ["tmax", "tmin"]),
            city_series(energy, city, ["seq", "demand"]),
        )
    return daily_mean_temperature(weather).join(
        daily_mean_demand(energy), "obs_date", "full"
    )


def summarised_time_series(days: DataFrame, selection: Selection) -> DataFrame:
    """Compute the daily means of ``time_series`` from ``summarised_days`` instead of the source tables."""
    weather, energy = selection.apply(*split_by_dataset(days))
    daily_demand = energy.groupBy("obs_date").agg(_mean_demand().alias("demand"))
    return daily_mean_temperature(weather).join(daily_demand, "obs_date", "full")


def raw_series(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Outer join unaggregated temperature and demand rows for the single-city chart."""
    return merge_outer(weather, energy).select(
        "obs_date", "seq", "city", "tmax", "tmin", "demand"
    )


def focus_city_series(
    weather: DataFrame, energy: DataFrame, filters: DataFrame
) -> DataFrame:
    """Return the ``raw_series`` of each saved selection's focus city, if the selection includes that city."""
    includes_focus = F.col("cities").isNull() | F.array_contains(
        "cities", F.col("focus_city")
    )
    focus_filters = (
        with_default_dates(filters, weather)
        .filter(
            includes_focus
            & F.col("focus_city").isNotNull()
            & (F.col("start_date") <= F.col("end_date"))
        )
        .withColumns({"city": F.col("focus_city"), "is_listed": F.isnotnull("cities")})
        .select("filter_id", "city", "start_date", "end_date", "is_listed")
    )
    filter_rows = focus_filters.limit(MAX_LISTED_VIEWS + 1).collect()
    if len(filter_rows) <= MAX_LISTED_VIEWS:
        join_hint = F.broadcast
        cities = {row.city for row in filter_rows}
        start = min((row.start_date for row in filter_rows), default=None)
        end = max((row.end_date for row in filter_rows), default=None)
        coverage = filter_cities(weather, cities)
        weather, energy = (
            filter_dates(filter_cities(df, cities), start, end)
            for df in (weather, energy)
        )
    else:
        join_hint, coverage = shuffled, weather
        weather, energy = (
            df.join(shuffled(focus_filters), "city", "left_semi")
            for df in (weather, energy)
        )
    coverage = distinct_cities(coverage).withColumn("has_weather", F.lit(True))
    views = join_hint(
        focus_filters.join(coverage, "city", "left").filter(
            F.col("is_listed") | F.col("has_weather")
        )
    )
    series = raw_series(weather, energy)
    in_range = F.col("obs_date").between(F.col("start_date"), F.col("end_date"))
    return (
        series.join(views, "city").filter(in_range).select("filter_id", *series.columns)
    )


def _bin_by_temperature(days: DataFrame) -> DataFrame:
    binned = days.withColumns(
        {"temp_bin": temp_bin("tmax"), "day_name": day_name("obs_date")}
    )
    return binned.filter(F.col("temp_bin").isNotNull() & (F.col("demand_count") > 0))


def _mean_demand(condition: Column | bool = True) -> Column:
    total, count = (
        F.sum(F.when(F.lit(condition), F.col(name)))
        for name in ("demand_sum", "demand_count")
    )
    return F.try_divide(total, count)


def pivot_bin_day(binned: DataFrame) -> DataFrame:
    """Pivot mean demand per ``temp_bin`` by day of the week, always returning all seven day columns."""
    return binned.groupBy("temp_bin").agg(
        *[_mean_demand(F.col("day_name") == d).alias(d.lower()) for d in DAY_NAMES]
    )


def usage_matrix(days: DataFrame) -> DataFrame:
    """Build the heatmap of mean demand across all cities by temperature bin (ascending) and day of the week."""
    matrix = pivot_bin_day(_bin_by_temperature(days))
    bin_no = F.array_position(F.lit(list(BIN_LABELS)), F.col("temp_bin")).cast("int")
    numbered = matrix.select("temp_bin", bin_no.alias("bin_no"), *matrix.columns[1:])
    return sort_categories(numbered, "temp_bin", BIN_LABELS)


def saved_filter_heatmaps(
    weather: DataFrame, energy: DataFrame, filters: DataFrame
) -> DataFrame:
    """Compute the heatmap cells for every saved selection in one pass over the tables.

    Selections without a city filter join to per-date totals; the others join to per-city-day totals.
    """
    days = _bin_by_temperature(paired_days(weather, energy))
    sum_exprs = [F.sum(name).alias(name) for name in ("demand_sum", "demand_count")]
    daily_totals = days.groupBy("obs_date", "temp_bin", "day_name").agg(*sum_exprs)
    bounds = date_bounds(weather).first()
    start = F.greatest("start_date", F.lit(bounds.first_date))
    end = F.least("end_date", F.lit(bounds.latest_date))
    all_city_filters = filters.filter(F.col("cities").isNull() & (start <= end))
    by_date = daily_totals.join(
        all_city_filters.withColumn("obs_date", F.explode(F.sequence(start, end))),
        "obs_date",
    )
    by_city = days.join(
        filters.withColumn("city", F.explode(F.array_distinct("cities"))), "city"
    )
    selected = by_date.unionByName(
        by_city.filter(F.col("obs_date").between(start, end)), allowMissingColumns=True
    )
    return selected.groupBy("filter_id", "temp_bin", "day_name").agg(
        F.sum("demand_count").alias("pair_count"), _mean_demand().alias("avg_energy")
    )


def mean_by_bin_weekday(binned: DataFrame) -> DataFrame:
    """Compute mean demand for every combination of city, temperature range and weekday observed in any city.

    A city has at most 42 populated cells, so they are collected into a map and exploded to the full grid.
    """
    cells = pin(
        binned.groupBy("city", "temp_range", "weekday_no").agg(
            _mean_demand().alias("avg_energy")
        )
    )
    cell_key = F.struct("temp_range", "weekday_no")
    demand_by_cell = F.map_from_entries(
        F.collect_list(F.struct(cell_key, "avg_energy"))
    )
    weekdays = cells.agg(F.collect_set("weekday_no")).scalar()
    return (
        cells.groupBy("city")
        .agg(demand_by_cell.alias("filled"))
        .withColumn("weekdays", weekdays)
        .withColumn("temp_range", F.explode(F.lit(list(RANGE_LABELS))))
        .withColumn("weekday_no", F.explode("weekdays"))
        .select(
            "city",
            "temp_range",
            "weekday_no",
            F.try_element_at("filled", cell_key).alias("avg_energy"),
        )
    )


def demand_heatmap(days: DataFrame) -> DataFrame:
    """Compute each city's mean demand by temperature range and weekday, including empty cells."""
    binned = days.withColumns(
        {"temp_range": temp_range("tmax"), "weekday_no": weekday_index("obs_date")}
    )
    return mean_by_bin_weekday(binned)
