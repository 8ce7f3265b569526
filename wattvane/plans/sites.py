"""Site queries: configuration validation, shared feeds and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from wattvane.operators import sites
from wattvane.sources.catalog import Catalog
from wattvane.sources.sites import read_sites


def site_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the site list and resolve each site's fallback series."""
    tables = Catalog(spark, data_dir)
    return sites.validate_sites(
        read_sites(spark, tables.path("sites")), tables.series_map
    )


def shared_feed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities connected by shared stations or regions. Data within a group is not independent."""
    return sites.shared_feed_groups(Catalog(spark, data_dir).sites)


def nearest_backup_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's nearest weather station other than its own."""
    return sites.nearest_backup_station(Catalog(spark, data_dir).sites)


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures that are within the valid range but deviate from nearby sites on the same day."""
    tables = Catalog(spark, data_dir)
    return sites.neighbour_temperature_check(tables.weather, tables.sites)
