"""Site validation, lookup joins, shared-feed grouping and nearest-neighbour checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.functions.geo import is_valid_coordinate
from wattvane.functions.temperature import is_plausible
from wattvane.operators.components import connected_components
from wattvane.operators.joins import prepare_for_skew_join
from wattvane.operators.nearest import find_nearest_sites
from wattvane.schemas import CITY_DAY_KEY
from wattvane.workspace import pin


def tag_site(df: DataFrame, **labels: str) -> DataFrame:
    """Add literal label columns, such as the city for a single-site export."""
    return df.withColumns({name: F.lit(value) for name, value in labels.items()})


def fan_out_to_sites(df: DataFrame, sites: DataFrame, join_key: str) -> DataFrame:
    """Join the rows of each station or region to every city that it serves."""
    return df.join(sites.select("city", join_key), join_key)


def site_feeds(sites: DataFrame) -> DataFrame:
    """Return ``(city, feed, feed_key)`` for each site's station and region."""
    feed_keys = F.create_map(
        F.lit("weather"), "station_id", F.lit("daily"), "region_code"
    )
    return sites.select("city", F.explode(feed_keys).alias("feed", "feed_key")).filter(
        F.col("feed_key").isNotNull()
    )


def resolve_series(sites: DataFrame, series_map: DataFrame) -> DataFrame:
    """Add the ``series_id`` of each row's region; null where the region has no hourly series."""
    return sites.join(
        series_map.select("region_code", "series_id"), "region_code", "left"
    )


def attach_coordinates(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` by city; null for a city that is not in ``sites``."""
    return df.join(sites.select("city", "lat", "lon"), "city", "left")


def attach_state(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``state_name`` by city; null for a city that is not in ``sites``."""
    return df.join(sites.select("city", "state_name"), "city", "left")


def validate_sites(sites: DataFrame, series_map: DataFrame) -> DataFrame:
    """Return each site's fallback series, counts of sites sharing its feeds or normalised name, and validity flags."""
    sites = sites.withColumn("plain_name", F.lower(F.trim("city")))
    count_columns = {
        "station_id": "station_sites",
        "region_code": "region_sites",
        "plain_name": "namesakes",
    }
    counts = prepare_for_skew_join(
        sites.unpivot([], list(count_columns), "kind", "key")
        .groupBy("kind", "key")
        .count()
    )
    enriched = resolve_series(sites, series_map)
    for key, name in count_columns.items():
        key_counts = counts.filter(F.col("kind") == key).select(
            F.col("key").alias(key), F.col("count").alias(name)
        )
        enriched = enriched.join(key_counts, key, "left")
    return enriched.select(
        "city",
        "series_id",
        F.coalesce("station_sites", F.lit(0)).alias("station_sites"),
        F.coalesce("region_sites", F.lit(0)).alias("region_sites"),
        (F.col("namesakes") - 1).alias("name_twins"),
        is_valid_coordinate().alias("coordinates_ok"),
        (
            is_valid_coordinate()
            & F.col("station_id").isNotNull()
            & F.col("region_code").isNotNull()
        ).alias("site_ok"),
    )


def shared_feed_groups(sites: DataFrame) -> DataFrame:
    """Group sites into connected components by shared station or region, labelled with the minimum city name.

    Stations and regions are the nodes and each site is one edge, which avoids pairwise edges for widely shared feeds.
    """
    station = F.concat(F.lit("station:"), "station_id")
    region = F.concat(F.lit("region:"), "region_code")
    components = connected_components(
        sites.select(station.alias("a"), region.alias("b"))
    )
    labelled = pin(
        sites.withColumn(
            "node", F.coalesce(station, region, F.concat(F.lit("city:"), "city"))
        )
        .join(components, "node", "left")
        .select(
            "city",
            "station_id",
            "region_code",
            F.coalesce("component", "node").alias("component"),
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("city").alias("group_city"),
        F.count("*").alias("site_count"),
        F.count_distinct("station_id").alias("station_count"),
        F.count_distinct("region_code").alias("region_count"),
    )
    return (
        labelled.select("city", "component")
        .join(prepare_for_skew_join(groups), "component")
        .drop("component")
    )


def _geolocated_sites(sites: DataFrame, tag: str) -> DataFrame:
    return sites.filter(is_valid_coordinate()).select(
        F.col("city").alias("name"), F.col(tag).alias("tag"), "lat", "lon"
    )


def nearest_backup_station(sites: DataFrame) -> DataFrame:
    """For each site with valid coordinates, find the nearest site with a different station, at any distance."""
    points = _geolocated_sites(sites, tag="station_id")
    nearest = find_nearest_sites(
        points, points.filter(F.col("tag").isNotNull()), count=1
    )
    return points.join(nearest, "name", "left").select(
        F.col("name").alias("city"),
        F.col("neighbour").alias("backup_city"),
        F.col("neighbour_tag").alias("backup_station"),
        "distance_km",
    )


def neighbour_temperature_check(
    weather: DataFrame,
    sites: DataFrame,
    k: int = 5,
    radius_km: float = 200.0,
    tolerance: float = 15.0,
) -> DataFrame:
    """Return city-days whose plausible ``tmax`` differs from the neighbour median by more than ``tolerance``.

    Uses the ``k`` nearest sites within ``radius_km`` and requires readings from at least two. Each site's readings
    are collected into one array before the join; its size is bounded by the date range.
    """
    points = _geolocated_sites(sites, tag="city")
    self_pairs = points.select(
        "name", F.lit(0).alias("place"), F.col("name").alias("neighbour")
    )
    pairs = pin(
        self_pairs.unionByName(
            find_nearest_sites(points, points, k, radius_km).select(*self_pairs.columns)
        )
    )
    series = (
        weather.filter(is_plausible("tmax"))
        .repartition("city")
        .groupBy(F.col("city").alias("neighbour"))
        .agg(F.collect_list(F.struct("obs_date", "tmax")).alias("readings"))
    )
    tmax, *nearby = (
        F.max(F.when(F.col("place") == rank, F.col("tmax"))) for rank in range(k + 1)
    )
    days = (
        prepare_for_skew_join(series)
        .join(pairs, "neighbour")
        .repartition("name")
        .select("name", "place", F.inline("readings"))
        .groupBy(F.col("name").alias("city"), "obs_date")
        .agg(
            tmax.alias("tmax"),
            F.sort_array(F.array(*nearby), asc=False).alias("nearby"),
            F.count("*").alias("n"),
        )
    )
    # Nulls sort last, and n includes the site's own reading. Days without that reading are filtered out below.
    count = (F.col("n") - 1).cast("int")
    median = (
        F.get("nearby", F.shiftright(count - 1, 1))
        + F.get("nearby", F.shiftright(count, 1))
    ) / 2
    comparison = days.select(
        *CITY_DAY_KEY,
        "tmax",
        median.alias("neighbour_tmax"),
        count.alias("neighbour_count")
    )
    deviation = F.abs(F.col("tmax") - F.col("neighbour_tmax"))
    return comparison.filter(
        (F.col("neighbour_count") >= 2) & (F.round(deviation, 6) > tolerance)
    )
