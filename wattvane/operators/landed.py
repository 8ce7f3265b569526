"""Typed views of the landed feed tables, shared by the batch and the streaming jobs.

Delivery is at-least-once, and duplicates of a record are identical in every column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.parsing import iso_to_date, parse_hour, parse_number
from wattvane.operators.ordering import last_per_key
from wattvane.schemas import GRID_RECORD_KEY

TEMPERATURE_TYPES = ("TMAX", "TMIN")
DEMAND_TYPE = "D"
# Maps each grid measure to its type code.
MEASURE_TYPES = {
    "demand": DEMAND_TYPE,
    "forecast": "DF",
    "generation": "NG",
    "net_export": "TI",
}
# Sort columns that order the revisions of a grid measurement from oldest to newest.
REVISION_ORDER = ["received_at", "record_id"]


def parse_and_filter(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a parsed column and drop the rows where it is null.

    Predicate pushdown would copy the parser into the filter and evaluate it twice. The ``explode`` prevents this,
    because Spark does not push the filter below a generator.
    """
    return df.withColumn(name, F.explode(F.array(parse_expr))).filter(
        F.col(name).isNotNull()
    )


def parse_station_readings(station_readings: DataFrame) -> DataFrame:
    """Add ``obs_date`` to station readings. It is null if the date is invalid."""
    return station_readings.withColumn("obs_date", iso_to_date("date_text"))


def temperature_readings(station_readings: DataFrame) -> DataFrame:
    """Return the TMAX and TMIN readings that have a station, a valid date and a value. Duplicates are kept."""
    usable = (
        F.col("datatype").isin(*TEMPERATURE_TYPES)
        & F.col("station_id").isNotNull()
        & F.col("reading").isNotNull()
    )
    readings = parse_and_filter(
        station_readings.filter(usable), "obs_date", iso_to_date("date_text")
    )
    return readings.select(
        "reading_id", "station_id", "obs_date", "datatype", "reading"
    )


def parse_grid_records(grid_records: DataFrame) -> DataFrame:
    """Add ``obs_date`` and ``amount`` to grid records. Each is null if its text cannot be parsed."""
    return grid_records.withColumns(
        {"obs_date": iso_to_date("period_text"), "amount": parse_number("value_text")}
    )


def figure_records(grid_records: DataFrame) -> DataFrame:
    """Return the parsed grid records that have a respondent and a valid date."""
    dated = parse_and_filter(
        grid_records.filter(F.col("respondent").isNotNull()),
        "obs_date",
        iso_to_date("period_text"),
    )
    return dated.withColumn("amount", parse_number("value_text"))


def latest_figures(records: DataFrame) -> DataFrame:
    """Deduplicate the output of ``figure_records`` to the latest revision per grid record key."""
    return last_per_key(records, GRID_RECORD_KEY, REVISION_ORDER)


def parse_hourly_points(hourly_points: DataFrame) -> DataFrame:
    """Parse ``hour_start`` and drop points without a series or a valid hour. Duplicates are kept."""
    points = parse_and_filter(
        hourly_points.filter(F.col("series_id").isNotNull()),
        "hour_start",
        parse_hour("hour_text"),
    )
    return points.select("point_id", "series_id", "hour_start", "demand")


def valid_load_points(hourly_points: DataFrame) -> DataFrame:
    """Return the rows of ``parse_hourly_points`` with non-null demand."""
    return parse_hourly_points(hourly_points.filter(F.col("demand").isNotNull()))
