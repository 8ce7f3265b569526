"""Read the configured sites and the mapping from grid regions to their fallback hourly series."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattvane import schemas
from wattvane.errors import ConfigurationError
from wattvane.sources.config import is_config, read_config
from wattvane.sources.tables import read_table, conform_to_schema

# Public IDs of the hourly demand series for five US grid regions, used when no series map is given.
DEFAULT_SERIES = {
    "NYIS": "EBA.NYIS-ALL.D.H",
    "PJM": "EBA.PJM-ALL.D.H",
    "ERCO": "EBA.ERCO.D.H",
    "AZPS": "EBA.AZPS.D.H",
    "SCL": "EBA.SCL.D.H",
}


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read sites from a table or from the ``cities`` list of a YAML config file."""
    if is_config(path):
        return conform_to_schema(
            _read_yaml_cities(spark, str(path)), schemas.SITES, origin=str(path)
        )
    return read_table(spark, path, schemas.SITES)


def read_series_map(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the region-to-series mapping from ``path``, or use ``DEFAULT_SERIES`` if no path is given."""
    if path is not None:
        return read_table(spark, path, schemas.SERIES_MAP)
    defaults = pa.table(
        {
            "region_code": list(DEFAULT_SERIES),
            "series_id": list(DEFAULT_SERIES.values()),
        }
    )
    return spark.createDataFrame(defaults, schemas.SERIES_MAP)


def _read_yaml_cities(spark: SparkSession, path: str) -> DataFrame:
    cities = read_config(spark, path).get("cities")
    if not cities:
        raise ConfigurationError(f"{path} has no 'cities' list")
    fields = dict.fromkeys(field for city in cities for field in city)
    columns = {
        field: pa.array(
            [None if city.get(field) is None else str(city[field]) for city in cities],
            pa.string(),
        )
        for field in fields
    }
    return spark.createDataFrame(pa.table(columns)).withColumnRenamed("name", "city")
