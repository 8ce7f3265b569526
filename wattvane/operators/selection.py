"""Filter records by city, date and feed, and paginate them."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.functions.dates import DateWindow
from wattvane.operators.joins import prepare_for_skew_join
from wattvane.operators.ordering import apply_to_ordered_groups, with_running_total
from wattvane.operators.pairing import without_nan
from wattvane.sources.requests import DAILY_PAGE_LENGTH


def filter_cities(df: DataFrame, cities: Collection[str]) -> DataFrame:
    """Filter to the given cities. An empty collection returns no rows."""
    return df.filter(F.col("city").isin(list(cities)))


def filter_dates(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive. Returns no rows if either bound is ``None``."""
    return df.filter(F.col("obs_date").between(F.lit(start), F.lit(end)))


def filter_feed(
    records: DataFrame,
    sites: DataFrame,
    join_key: str,
    window: DateWindow,
    datatypes: Collection[str] | None = None,
) -> DataFrame:
    """Filter landed records by the same criteria as an API request: configured keys, dates and datatypes."""
    filtered = records.filter(window.contains("obs_date"))
    if datatypes is not None:
        filtered = filtered.filter(F.col("datatype").isin(list(datatypes)))
    return filtered.join(
        prepare_for_skew_join(sites.select(join_key).distinct()), join_key, "left_semi"
    )


def city_series(df: DataFrame, city: str, columns: Sequence[str]) -> DataFrame:
    """Return the unaggregated time series for one city."""
    return filter_cities(without_nan(df), [city]).select("city", "obs_date", *columns)


def distinct_cities(weather: DataFrame) -> DataFrame:
    return weather.select("city").distinct()


def date_bounds(df: DataFrame) -> DataFrame:
    """Return one row with ``first_date`` and ``latest_date``, both null if no row has a date."""
    return df.agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("latest_date")
    )


@dataclass(frozen=True)
class Selection:
    """Dashboard filters. Unset fields default to the cities and date range of the weather table."""

    cities: Collection[str] | None = None
    start: date | None = None
    end: date | None = None

    def apply(
        self, weather: DataFrame, energy: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Filter both tables. Unset date bounds are resolved eagerly to allow predicate pushdown."""
        start, end = self.start, self.end
        if start is None or end is None:
            bounds = date_bounds(weather).first()
            start = start or bounds.first_date
            end = end or bounds.latest_date
        if self.cities is None:
            energy = energy.join(
                prepare_for_skew_join(distinct_cities(weather)), "city", "left_semi"
            )
        else:
            weather = filter_cities(weather, self.cities)
            energy = filter_cities(energy, self.cities)
        return filter_dates(weather, start, end), filter_dates(energy, start, end)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Apply only the explicitly set filters. Sufficient before pairing, which implicitly applies the defaults."""
        if self.cities is not None:
            df = filter_cities(df, self.cities)
        if self.start is not None:
            df = df.filter(F.col("obs_date") >= self.start)
        return df if self.end is None else df.filter(F.col("obs_date") <= self.end)


def with_default_dates(filters: DataFrame, weather: DataFrame) -> DataFrame:
    """Fill null date bounds in saved selections with the weather table's first and last date."""
    bounds = date_bounds(weather).first()
    return filters.withColumns(
        {
            "start_date": F.coalesce("start_date", F.lit(bounds.first_date)),
            "end_date": F.coalesce("end_date", F.lit(bounds.latest_date)),
        }
    )


def filter_options(weather: DataFrame) -> DataFrame:
    """Return the selectable cities, numbered in code point order, each with the default date range."""
    bounds = date_bounds(weather).select(F.struct("first_date", "latest_date")).scalar()
    numbered = with_running_total(
        distinct_cities(weather), [], ["city"], F.lit(1), "list_no"
    )
    return numbered.withColumns(
        {"default_start": bounds["first_date"], "default_end": bounds["latest_date"]}
    )


def first_rows_per_site(
    energy: DataFrame, length: int = DAILY_PAGE_LENGTH, offset: int = 0
) -> DataFrame:
    """Return one page of dated rows per city, by date then ``seq``. ``row_no`` counts from the city's first row."""
    dated_rows = without_nan(energy).filter(F.col("obs_date").isNotNull())
    top_rows = apply_to_ordered_groups(
        dated_rows,
        ["city"],
        lambda df, ops: ops.leading(df, ["obs_date", "seq"], offset + length, "row_no"),
    )
    return top_rows.filter(F.col("row_no") > offset).withColumn(
        "row_no", F.col("row_no").cast("int")
    )
