"""Exact k-nearest-neighbour search on the globe without a cross join.

Points are projected onto the unit sphere and counted in a multi-resolution grid of cubic cells. The smallest
cell around a query with enough eligible targets bounds its search radius (``reach``), and the query probes only
cells within that radius. Where a cell has both many targets and many probes, the probes move to its child cells
and the radius shrinks. Dense and sparse areas therefore cost about the same per point.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from wattvane.operators.joins import prepare_for_skew_join
from wattvane.operators.ordering import GroupOps
from wattvane.workspace import pin

_AXES = ("x", "y", "z")
# A cell is identified by its level and its index along each axis.
_CELL_KEYS = ["level", *[f"cell_{axis}" for axis in _AXES]]
_QUERY_COLUMNS = ["name", "tag", "lat", "lon", *_AXES, "reach"]
# A cell at level L has sides of 2 / 2**L Earth radii: about 20 cm at the finest level.
FINEST_LEVEL = 26
LEVELS_PER_SPLIT = 2
# A cell is searched directly once its target count or probe count is within this limit, so the work stays linear.
DIRECT_SEARCH_LIMIT = 64
_ROUNDING_MARGIN = 1e-12


def find_nearest_sites(
    queries: DataFrame, targets: DataFrame, count: int, within_km: float | None = None
) -> DataFrame:
    """Find each query's ``count`` nearest eligible targets, breaking ties by ascending name.

    Both inputs have a unique ``name``, valid ``lat`` and ``lon``, and a ``tag``. A target is eligible unless
    it has the query's tag; only queries may have a null tag. The result has ``name``, ``place`` (1-based rank),
    ``neighbour``, ``neighbour_tag`` and ``distance_km``.
    """
    targets = _prune_colocated_targets(targets, count).withColumns(unit_vector())
    cells = prepare_for_skew_join(_summarise_cells(targets))
    initial_probes = _initial_cell_visits(
        queries.withColumns(unit_vector()), cells, count, within_km
    )
    probes, levels = _refine_cell_visits(
        initial_probes.join(cells, _CELL_KEYS), cells, count
    )
    candidates = _assign_cells(targets, levels).select(
        *_CELL_KEYS,
        F.col("name").alias("neighbour"),
        *[F.col(name).alias(f"neighbour_{name}") for name in ("tag", "lat", "lon")],
    )
    pairs = (
        probes.join(candidates, _CELL_KEYS)
        .filter(~F.col("tag").eqNullSafe(F.col("neighbour_tag")))
        .withColumn(
            "distance_km",
            great_circle_km("lat", "lon", "neighbour_lat", "neighbour_lon"),
        )
    )
    nearest = GroupOps(["name"]).leading(
        pairs, ["distance_km", "neighbour"], count, "place"
    )
    if within_km is not None:
        nearest = nearest.filter(F.col("distance_km") <= within_km)
    return nearest.select("name", "place", "neighbour", "neighbour_tag", "distance_km")


def _prune_colocated_targets(targets: DataFrame, count: int) -> DataFrame:
    """Keep only the co-located targets that can rank in the top ``count`` when any one tag is excluded.

    Spark also applies a limit this small before the shuffle, so a location with many targets does not cause skew.
    """
    per_tag = GroupOps(["lat", "lon", "tag"]).leading(targets, ["name"], count, "place")
    return (
        GroupOps(["lat", "lon"])
        .leading(per_tag, ["name"], 2 * count, "place")
        .drop("place")
    )


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate * F.pow(2.0, F.col("level") - 1))


def _assign_cells(
    points: DataFrame, levels: Sequence[int] = range(FINEST_LEVEL + 1)
) -> DataFrame:
    """Explode each point to one row per level and add the indices of its containing cell."""
    exploded = points.withColumn(
        "level", F.explode(F.lit(list(levels)).cast("array<int>"))
    )
    return exploded.withColumns(
        {f"cell_{axis}": _cell_index(F.col(axis)) for axis in _AXES}
    )


def _summarise_cells(targets: DataFrame) -> DataFrame:
    """Compute the target count, tag statistics and target bounding box for each non-empty cell."""
    aggregations = [
        F.count("*").alias("targets"),
        F.count_distinct("tag").alias("tags"),
        F.min("tag").alias("first_tag"),
        F.max("tag").alias("last_tag"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    ]
    return _assign_cells(targets).groupBy(*_CELL_KEYS).agg(*aggregations)


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum((component * component for component in components), F.lit(0.0)))


def _is_candidate_cell() -> Column:
    """Check that the cell has an eligible target and that its bounding box is within the query's search radius."""
    gaps = [
        F.greatest(
            F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)
        )
        for a in _AXES
    ]
    has_only_query_tag = (F.col("tags") == 1) & F.col("tag").eqNullSafe(
        F.col("first_tag")
    )
    return ~has_only_query_tag & (_euclidean_norm(gaps) <= F.col("reach"))


def _knn_distance_bound(count: int) -> Column:
    """Return a Euclidean distance within which the cell is guaranteed ``count`` eligible targets, or null."""
    may_have_query_tag = F.col("tag").between(F.col("first_tag"), F.col("last_tag"))
    min_eligible = F.col("tags") - F.when(may_have_query_tag, 1).otherwise(0)
    max_dist = _euclidean_norm(
        [
            F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a))
            for a in _AXES
        ]
    )
    return F.when(min_eligible >= count, max_dist + _ROUNDING_MARGIN)


def _initial_cell_visits(
    queries: DataFrame, cells: DataFrame, count: int, within_km: float | None
) -> DataFrame:
    """Compute each query's search radius and emit a probe for each covering cell, at least twice that wide."""
    angle = math.pi if within_km is None else min(within_km / EARTH_RADIUS_KM, math.pi)
    max_radius = F.lit(2 * math.sin(angle / 2) + _ROUNDING_MARGIN)
    radius = F.col("reach")
    probes = (
        _assign_cells(queries)
        .join(cells, _CELL_KEYS, "left")
        .groupBy(*queries.columns)
        .agg(F.least(F.min(_knn_distance_bound(count)), max_radius).alias("reach"))
        .withColumn(
            "level",
            F.greatest(
                F.lit(0),
                F.least(F.floor(-F.log2(radius)).cast("int"), F.lit(FINEST_LEVEL)),
            ),
        )
    )
    for axis in _AXES:
        cell_indices = F.sequence(
            _cell_index(F.col(axis) - radius), _cell_index(F.col(axis) + radius)
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(cell_indices))
    return probes


def _refine_cell_visits(
    probes: DataFrame, cells: DataFrame, count: int
) -> tuple[DataFrame, list[int]]:
    """Prune probes and split dense cells until all can be searched directly. Return the probes and their levels."""
    is_candidate = _is_candidate_cell()
    min_radius = F.least(
        "reach", F.min(_knn_distance_bound(count)).over(Window.partitionBy("name"))
    )
    pruned = (
        probes.filter(is_candidate).withColumn("reach", min_radius).filter(is_candidate)
    )
    probes = pin(pruned.select(*_QUERY_COLUMNS, *_CELL_KEYS, "targets"))

    level = F.col("level")
    is_dense = (F.least("targets", "count") > DIRECT_SEARCH_LIMIT) & (
        level + LEVELS_PER_SPLIT <= FINEST_LEVEL
    )
    probe_counts = probes.groupBy(*_CELL_KEYS, "targets").count()
    dense_by_level = dict(probe_counts.groupBy("level").agg(F.max(is_dense)).collect())
    if not any(dense_by_level.values()):
        return probes, list(dense_by_level)

    dense = prepare_for_skew_join(probe_counts.filter(is_dense))
    parent_key = [
        level - LEVELS_PER_SPLIT,
        *[F.shiftright(index, LEVELS_PER_SPLIT) for index in _CELL_KEYS[1:]],
    ]
    to_split = probes.join(dense, _CELL_KEYS, "left_semi").select(
        *_QUERY_COLUMNS, F.array(*_CELL_KEYS).alias("parent")
    )
    child_probes = to_split.join(
        cells.withColumn("parent", F.array(*parent_key)), "parent"
    )
    refined, child_levels = _refine_cell_visits(child_probes, cells, count)
    return probes.join(dense, _CELL_KEYS, "left_anti").unionByName(refined), sorted(
        {*dense_by_level, *child_levels}
    )
