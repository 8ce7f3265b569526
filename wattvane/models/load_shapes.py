"""Cluster the daily load shapes of all hourly series."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.errors import ConvergenceError
from wattvane.functions.dates import timestamp_to_date
from wattvane.workspace import pin

HOURS = 24
# Days whose peak-to-mean load ratio exceeds this are excluded as spikes.
MAX_PEAK_RATIO = 3
MAX_STEPS = 1_000
_SHAPES_PER_PARTITION = 20_000


def daily_shapes(loads: DataFrame) -> DataFrame:
    """Return the mean-normalized 24-hour ``shape`` for each series and complete day of positive ``hourly_loads``."""
    days = loads.groupBy(
        "series_id", timestamp_to_date("hour_start").alias("obs_date")
    ).agg(
        F.sort_array(F.collect_list(F.struct("hour_start", "load")))["load"].alias(
            "loads"
        )
    )
    complete_days = days.filter((F.size("loads") == HOURS) & (F.array_min("loads") > 0))
    return (
        complete_days.withColumn(
            "mean",
            F.aggregate("loads", F.lit(0.0), lambda acc, load: acc + load) / HOURS,
        )
        .filter(F.array_max("loads") <= MAX_PEAK_RATIO * F.col("mean"))
        .select(
            "series_id",
            "obs_date",
            F.transform("loads", lambda load: load / F.col("mean")).alias("shape"),
        )
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 4, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` using the best of several k-means restarts.

    Fewer than ``num_clusters`` clusters are returned only if there are too few distinct shapes.

    K-means samples its initial centres per partition. Shapes are therefore partitioned and sorted using only
    their keys and row count, which makes results reproducible on any Spark cluster.
    """
    shapes = pin(shapes)
    count, has_distinct_shapes = shapes.agg(
        F.count("*"), F.min("shape") != F.max("shape")
    ).first()
    if not has_distinct_shapes:
        return pin(shapes.withColumn("cluster_no", F.lit(0)))
    vectors = shapes.withColumn("features", array_to_vector(F.col("shape")))
    keys = ["series_id", "obs_date"]
    training = vectors.repartition(
        math.ceil(count / _SHAPES_PER_PARTITION), *keys
    ).sortWithinPartitions(*keys)
    training = training.select("features").persist()
    try:
        kmeans = KMeans(k=num_clusters, maxIter=MAX_STEPS, predictionCol="cluster_no")
        models = [
            kmeans.setSeed(seed + restart).fit(training) for restart in range(restarts)
        ]
    finally:
        training.unpersist()
    min_cost = min(model.summary.trainingCost for model in models)
    # Restarts that converge to the same clusters differ only by rounding; take the first to keep cluster IDs stable.
    best = next(
        model for model in models if model.summary.trainingCost <= min_cost * (1 + 1e-9)
    )
    if best.summary.numIter >= MAX_STEPS:
        raise ConvergenceError(f"K-means did not settle in {MAX_STEPS} steps")
    centres = [
        centre.tolist()
        for centre, size in zip(best.clusterCenters(), best.summary.clusterSizes)
        if size
    ]
    while len(centres) < num_clusters and (
        farthest_shape := _find_farthest_shape(shapes, centres)
    ):
        centres = _refine_centres(shapes, [*centres, farthest_shape])
    return _assign_clusters(shapes, centres).drop("distance")


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _assign_clusters(shapes: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the nearest centre's ``cluster_no`` and ``distance``."""

    def build_candidate(centre: Column, index: Column) -> Column:
        return F.struct(
            _euclidean_distance(F.col("shape"), centre).alias("distance"),
            index.alias("cluster_no"),
        )

    return shapes.select(
        "*",
        F.inline(F.array(F.array_min(F.transform(F.lit(centres), build_candidate)))),
    )


def _find_farthest_shape(
    shapes: DataFrame, centres: list[list[float]]
) -> list[float] | None:
    """Return the shape farthest from its centre, among clusters with more than one distinct shape."""
    farthest = F.max(F.struct("distance", "shape"))
    clusters = _assign_clusters(shapes, centres).groupBy("cluster_no")
    candidates = clusters.agg(
        F.when(F.min("shape") != F.max("shape"), farthest).alias("stray")
    )
    return candidates.agg(F.max("stray")["shape"]).first()[0]


def _refine_centres(shapes: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Run Lloyd's algorithm from ``centres`` until convergence. Spark's k-means does not accept initial centres."""
    for _ in range(MAX_STEPS):
        new_centres = [
            row.mean_shape
            for row in sorted(
                cluster_centres(_assign_clusters(shapes, centres)).collect()
            )
        ]
        if (
            len(new_centres) == len(centres)
            and max(map(math.dist, new_centres, centres)) < 1e-9
        ):
            return centres
        centres = new_centres
    raise ConvergenceError(f"K-means did not settle in {MAX_STEPS} steps")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's ``day_count`` and ``mean_shape``."""
    mean_shape = F.array(*[F.avg(F.col("shape")[hour]) for hour in range(HOURS)])
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("day_count"), mean_shape.alias("mean_shape")
    )


def with_distance(clustered: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each day's Euclidean ``distance`` to its cluster's mean shape. ``centres`` has one row per cluster."""
    distance = _euclidean_distance(F.col("shape"), F.col("mean_shape"))
    joined = clustered.join(F.broadcast(centres), "cluster_no")
    return joined.select(
        "series_id", "obs_date", "cluster_no", distance.alias("distance")
    )
