"""Export the daily tables as ``weather.csv`` and ``energy.csv``, with the API field names downstream tools expect.

The energy file mixes two layouts. Daily feed rows populate ``respondent``. Daily means of an hourly series
populate ``region`` and format their date as a midnight timestamp. ``read_energy`` accepts both.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattvane import schemas
from wattvane.errors import MissingTableError
from wattvane.sources.tables import (
    read_energy,
    read_weather,
    conform_to_schema,
    write_csv_table,
)

WEATHER_FILE = "weather.csv"
ENERGY_FILE = "energy.csv"


def publish_weather(weather: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``weather.csv`` unless the input is empty, and return the rows read back from storage."""
    export_df = weather.select(F.col("obs_date").alias("date"), "city", "tmax", "tmin")
    return conform_to_schema(
        write_csv_table(export_df, f"{folder}/{WEATHER_FILE}"), weather.schema
    )


def publish_energy(energy: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``energy.csv`` unless the input is empty, and return the rows read back from storage."""
    is_fallback = F.col("feed_source") == schemas.FALLBACK
    export_df = energy.select(
        F.concat("obs_date", F.when(is_fallback, " 00:00:00").otherwise("")).alias(
            "date"
        ),
        "city",
        F.when(~is_fallback, F.col("region_code")).alias("respondent"),
        F.when(is_fallback, F.col("region_code")).alias("region"),
        F.col("type_code").alias("type"),
        F.col("report_zone").alias("timezone"),
        F.col("demand").alias("value"),
        "value_units",
        "subregion",
        "seq",
        "feed_source",
        "other_fields",
    )
    schema = StructType(list(schemas.ENERGY_DAYS)).add("other_fields", "string")
    return conform_to_schema(
        write_csv_table(export_df, f"{folder}/{ENERGY_FILE}"), schema
    )


def read_published(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the weather and energy exports, whichever tool wrote them. A missing export yields an empty DataFrame."""

    def read_or_empty(
        reader: Callable[[SparkSession, str], DataFrame], name: str, schema: StructType
    ) -> DataFrame:
        try:
            return reader(spark, f"{folder}/{name}")
        except MissingTableError:
            return spark.createDataFrame([], schema)

    return read_or_empty(
        read_weather, WEATHER_FILE, schemas.WEATHER_DAYS
    ), read_or_empty(read_energy, ENERGY_FILE, schemas.ENERGY_DAYS)
