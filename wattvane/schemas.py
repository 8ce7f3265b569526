"""Schemas and key columns of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SITES = _build_schema(
    city=_TEXT,
    state_name=_TEXT,
    station_id=_TEXT,
    region_code=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
)

SERIES_MAP = _build_schema(region_code=_TEXT, series_id=_TEXT)

FEED_RESPONSES = _build_schema(
    response_id=_LONG,
    feed=_TEXT,
    feed_key=_TEXT,
    page_offset=_LONG,
    attempt_no=_INT,
    fetched_at=_TIME,
    http_status=_INT,
    elapsed_ms=_INT,
    payload=_TEXT,
)

STATION_READINGS = _build_schema(
    reading_id=_LONG,
    station_id=_TEXT,
    date_text=_TEXT,
    datatype=_TEXT,
    reading=_INT,
    flags=_TEXT,
    received_at=_TIME,
)

GRID_RECORDS = _build_schema(
    record_id=_LONG,
    respondent=_TEXT,
    subregion=_TEXT,
    period_text=_TEXT,
    type_code=_TEXT,
    report_zone=_TEXT,
    value_text=_TEXT,
    value_units=_TEXT,
    received_at=_TIME,
)

HOURLY_POINTS = _build_schema(
    point_id=_LONG,
    series_id=_TEXT,
    hour_text=_TEXT,
    demand=_LONG,
    value_units=_TEXT,
    received_at=_TIME,
)

WEATHER_FORECASTS = _build_schema(
    forecast_id=_LONG,
    station_id=_TEXT,
    date_text=_TEXT,
    lead_days=_INT,
    tmax=_DOUBLE,
    tmin=_DOUBLE,
    received_at=_TIME,
)

WEATHER_DAYS = _build_schema(obs_date=_DATE, city=_TEXT, tmax=_DOUBLE, tmin=_DOUBLE)

ENERGY_DAYS = _build_schema(
    seq=_LONG,
    obs_date=_DATE,
    city=_TEXT,
    region_code=_TEXT,
    subregion=_TEXT,
    type_code=_TEXT,
    report_zone=_TEXT,
    demand=_DOUBLE,
    value_units=_TEXT,
    feed_source=_TEXT,
)

CSV_FILES = _build_schema(
    file_id=_LONG, dataset=_TEXT, file_name=_TEXT, file_text=_TEXT
)

VIEW_FILTERS = _build_schema(
    filter_id=_LONG,
    cities=ArrayType(_TEXT),
    start_date=_DATE,
    end_date=_DATE,
    focus_city=_TEXT,
)

TABLES = {
    "sites": SITES,
    "series_map": SERIES_MAP,
    "feed_responses": FEED_RESPONSES,
    "station_readings": STATION_READINGS,
    "grid_records": GRID_RECORDS,
    "hourly_points": HOURLY_POINTS,
    "weather_forecasts": WEATHER_FORECASTS,
    "weather_days": WEATHER_DAYS,
    "energy_days": ENERGY_DAYS,
    "csv_files": CSV_FILES,
    "view_filters": VIEW_FILTERS,
}

# feed_source values: PRIMARY for daily feed records, FALLBACK for daily means of the hourly series.
PRIMARY, FALLBACK = "primary", "fallback"

# Weather has one row per city and date. Energy has a finer grain that adds subregion, type and reporting zone.
CITY_DAY_KEY = ["city", "obs_date"]
ENERGY_RECORD_KEY = ["city", "obs_date", "subregion", "type_code", "report_zone"]
# Identifies a value that a grid operator reports and may later revise.
GRID_RECORD_KEY = ["respondent", "subregion", "obs_date", "type_code", "report_zone"]
# Identifies one page of an API response.
PAGE_KEY = ["feed", "feed_key", "page_offset"]

# Column aliases used by CSV exports and site lists, in priority order.
COLUMN_ALIASES = {
    "obs_date": ("date",),
    "state_name": ("state",),
    "region_code": ("region", "respondent"),
    "type_code": ("type",),
    "report_zone": ("timezone",),
    "demand": ("value",),
    "value_units": ("value-units",),
}


def get_column_aliases(column: str) -> tuple[str, ...]:
    """Return the lowercase header names accepted for ``column``, in priority order."""
    return (column, *COLUMN_ALIASES.get(column, ()))
