"""Parse JSON API payloads into rows. A malformed record does not affect the other records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.dates import DateWindow
from wattvane.functions.parsing import is_json, iso_to_date, parse_hour, parse_number

FIRST_ERROR_STATUS = 400

# Read values as strings because the APIs return both quoted and unquoted numbers.
_OBJECT_ARRAY_TYPE = "array<map<string,string>>"
_PAIR_ARRAY_TYPE = "array<array<string>>"
# Daily record fields that map to columns. The remaining fields are stored in a single JSON column.
_DAILY_COLUMNS = {
    "subregion": "subregion",
    "type": "type_code",
    "timezone": "report_zone",
    "value_units": "value_units",
}

# In well-formed JSON, captures a key with its colon, the quotes of a string value, or the first digit of a number.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_SKELETON_PATTERN = rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")|-?(\d)[\d.eE+-]*+'
# Maps the first character of a skeleton value to its JSON type. Any other character is a digit, meaning a number.
_JSON_TYPES = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def is_successful_response() -> Column:
    """Return whether a response has a success status and a well-formed JSON body. Never null."""
    return F.when(
        F.col("http_status") < FIRST_ERROR_STATUS, is_json("payload")
    ).otherwise(False)


def _with_variant_fallback(parsed: Column, path: str, data_type: str) -> Column:
    """Fall back to variant parsing, which nulls only a malformed element; the faster ``from_json`` nulls the array."""
    return F.coalesce(
        parsed, F.try_variant_get(F.try_parse_json("payload"), path, data_type)
    )


def _parse_weather_records() -> Column:
    return _with_variant_fallback(
        F.from_json("payload", f"results {_OBJECT_ARRAY_TYPE}")["results"],
        "$.results",
        _OBJECT_ARRAY_TYPE,
    )


def _parse_daily_records() -> Column:
    parsed = F.from_json("payload", f"response struct<data:{_OBJECT_ARRAY_TYPE}>")[
        "response"
    ]["data"]
    return _with_variant_fallback(parsed, "$.response.data", _OBJECT_ARRAY_TYPE)


def _parse_first_series_field(field: str, data_type: str) -> Column:
    parsed = F.get(
        F.from_json("payload", f"series array<struct<{field}:{data_type}>>")["series"],
        0,
    )[field]
    return _with_variant_fallback(parsed, f"$.series[0].{field}", data_type)


def _parse_hourly_points() -> Column:
    return _parse_first_series_field("data", _PAIR_ARRAY_TYPE)


def read_observations(pages: DataFrame) -> DataFrame:
    """Parse weather pages into one ``(station_id, obs_date, datatype, reading)`` row per record."""
    record = F.col("record")
    records = pages.filter(F.col("feed") == "weather").select(
        F.col("feed_key").alias("station_id"),
        F.explode(_parse_weather_records()).alias("record"),
    )
    return records.select(
        "station_id",
        iso_to_date(record["date"]).alias("obs_date"),
        record["datatype"].alias("datatype"),
        parse_number(record["value"]).alias("reading"),
    )


def read_daily_energy(pages: DataFrame) -> DataFrame:
    """Parse daily pages into one row per record, with ``seq`` as its position in the region's feed."""
    record = F.col("record")
    records = pages.filter(F.col("feed") == "daily").select(
        "feed_key",
        "page_offset",
        F.posexplode(_parse_daily_records()).alias("position", "record"),
    )
    other_fields = F.map_filter(
        record, lambda name, _: ~name.isin("period", "value", *_DAILY_COLUMNS)
    )
    return records.select(
        F.col("feed_key").alias("region_code"),
        iso_to_date(record["period"]).alias("obs_date"),
        (F.col("page_offset") + F.col("position")).alias("seq"),
        parse_number(record["value"]).alias("demand"),
        *[record[field].alias(column) for field, column in _DAILY_COLUMNS.items()],
        F.to_json(other_fields).alias("other_fields"),
    )


def find_regions_with_records(pages: DataFrame, window: DateWindow) -> DataFrame:
    """Return each ``region_code`` whose daily pages have a record in ``window``. Only the date field is parsed."""
    period_schema = "array<struct<period:string>>"
    parsed = F.from_json("payload", f"response struct<data:{period_schema}>")[
        "response"
    ]["data"]
    periods = _with_variant_fallback(parsed, "$.response.data", period_schema)["period"]
    has_records = F.exists(periods, lambda period: window.contains(iso_to_date(period)))
    regions = pages.groupBy(F.col("feed_key").alias("region_code")).agg(
        F.max(has_records).alias("is_served")
    )
    return regions.filter("is_served").select("region_code")


def read_hourly_series(pages: DataFrame) -> DataFrame:
    """Parse each page's first series into one ``(series_id, value_units, hour_start, demand)`` row per point."""
    point = F.col("point")
    units = _parse_first_series_field("units", "string")
    series = pages.filter(F.col("feed") == "hourly").select(
        F.col("feed_key").alias("series_id"),
        F.coalesce(units, F.lit("")).alias("value_units"),
        "payload",
    )
    return series.select(
        "series_id", "value_units", F.explode(_parse_hourly_points()).alias("point")
    ).select(
        "series_id",
        "value_units",
        parse_hour(F.get(point, 0)).alias("hour_start"),
        parse_number(F.get(point, 1)).alias("demand"),
    )


def flatten_records(responses: DataFrame) -> DataFrame:
    """Flatten all three feeds into a common schema with typed values, raw strings and a validation status."""
    is_weather, is_daily, is_hourly = (
        F.col("feed") == name for name in ("weather", "daily", "hourly")
    )
    points = F.transform(
        _parse_hourly_points(),
        lambda pair: F.create_map(
            F.lit("period"), F.get(pair, 0), F.lit("value"), F.get(pair, 1)
        ),
    )
    records = (
        F.when(is_weather, _parse_weather_records())
        .when(is_daily, _parse_daily_records())
        .when(is_hourly, points)
    )
    record = F.col("record")
    raw_df = responses.select(
        "response_id",
        "feed",
        "feed_key",
        F.posexplode(records).alias("record_no", "record"),
    ).select(
        "response_id",
        "record_no",
        "feed",
        "feed_key",
        F.when(is_weather, record["date"])
        .otherwise(record["period"])
        .alias("time_text"),
        F.when(is_weather, record["datatype"])
        .otherwise(record["type"])
        .alias("measure_code"),
        record["value"].alias("value_text"),
    )
    midnight = iso_to_date("time_text").cast("timestamp_ntz")
    typed_df = raw_df.withColumns(
        {
            "event_time": F.when(is_hourly, parse_hour("time_text")).otherwise(
                midnight
            ),
            "amount": parse_number("value_text"),
        }
    )
    validation_status = (
        F.when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("value_text").isNull(), "no_value")
        .when(F.col("amount").isNull(), "bad_value")
        .otherwise("ok")
    )
    return typed_df.withColumn("verdict", validation_status)


def read_record_fields(responses: DataFrame) -> DataFrame:
    """Return ``(feed, feed_key, fields)`` per weather or daily record, with distinct ``(field_name, json_type)`` pairs.

    The payload is first reduced to a skeleton with empty string values and single-digit numbers. This lets JSON
    types be inferred from values read as strings, regardless of their content. Each record is parsed independently.
    """
    skeleton = F.regexp_replace("payload", _JSON_SKELETON_PATTERN, "$1$2$3$4")
    weather = F.from_json(skeleton, "results array<string>")["results"]
    daily = F.from_json(skeleton, "response struct<data:array<string>>")["response"][
        "data"
    ]
    records = responses.filter(F.col("feed").isin("weather", "daily")).select(
        "feed",
        "feed_key",
        F.explode(F.when(F.col("feed") == "weather", weather).otherwise(daily)).alias(
            "record"
        ),
    )

    def infer_field_type(entry: Column) -> Column:
        type_map = F.create_map(
            *[F.lit(text) for pair in _JSON_TYPES.items() for text in pair]
        )
        json_type = F.try_element_at(
            type_map, F.coalesce(entry["value"], F.lit("null")).substr(1, 1)
        )
        return F.struct(
            entry["key"].alias("field_name"),
            F.coalesce(json_type, F.lit("number")).alias("json_type"),
        )

    fields = F.array_distinct(
        F.transform(
            F.map_entries(F.from_json("record", "map<string,string>")), infer_field_type
        )
    )
    return records.filter(F.col("record").startswith("{")).select(
        "feed", "feed_key", fields.alias("fields")
    )
