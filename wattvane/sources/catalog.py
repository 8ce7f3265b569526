"""Catalog of the tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattvane import schemas
from wattvane.errors import MissingTableError
from wattvane.sources.files import StoragePath
from wattvane.sources.tables import read_energy, read_table

# Accept the ingest job's names for the two daily tables so its output can be used as a data directory.
_TABLE_ALIASES = {"weather_days": "weather", "energy_days": "energy"}


class Catalog:
    """Resolves each table to ``NAME.parquet``, ``NAME`` or ``NAME.csv`` and reads it with its declared schema.

    ``NAME.parquet`` is the native format and is assumed to match the schema. For the others, columns are matched by name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        for name in filter(None, (table, _TABLE_ALIASES.get(table))):
            for suffix in (".parquet", "", ".csv"):
                path = f"{self.folder}/{name}{suffix}"
                if StoragePath(self.spark, path).exists():
                    return path
        raise MissingTableError(f"Table {table} not found in {self.folder}")

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        schema = schemas.TABLES[table]
        if path.endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(path)
        return (
            read_energy(self.spark, path)
            if table == "energy_days"
            else read_table(self.spark, path, schema)
        )

    @cached_property
    def sites(self) -> DataFrame:
        return self.read("sites")

    @cached_property
    def series_map(self) -> DataFrame:
        return self.read("series_map")

    @cached_property
    def feed_responses(self) -> DataFrame:
        return self.read("feed_responses")

    @cached_property
    def station_readings(self) -> DataFrame:
        return self.read("station_readings")

    @cached_property
    def grid_records(self) -> DataFrame:
        return self.read("grid_records")

    @cached_property
    def hourly_points(self) -> DataFrame:
        return self.read("hourly_points")

    @cached_property
    def weather_forecasts(self) -> DataFrame:
        return self.read("weather_forecasts")

    @cached_property
    def weather(self) -> DataFrame:
        return self.read("weather_days")

    @cached_property
    def energy(self) -> DataFrame:
        return self.read("energy_days")

    @cached_property
    def csv_files(self) -> DataFrame:
        return self.read("csv_files")

    @cached_property
    def view_filters(self) -> DataFrame:
        return self.read("view_filters")
