"""Test nearest-neighbour search and connected components against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from tests.building import to_sorted_tuples
from wattvane.operators import nearest
from wattvane.operators.components import connected_components


@pytest.fixture(scope="module")
def places():
    """Generate scattered sites, two dense clusters (one with a shared tag) and sites with identical coordinates."""
    rng = np.random.default_rng(3)
    coordinates = np.concatenate(
        [
            np.column_stack(
                [
                    np.degrees(np.arcsin(rng.uniform(-1, 1, 120))),
                    rng.uniform(-180, 180, 120),
                ]
            ),
            rng.normal([40, -100], 0.05, (200, 2)),
            rng.normal([40.5, -101], 0.1, (200, 2)),
            np.tile([12.5, 30.25], (90, 1)),
            [[89.99, 5], [89.98, -170], [0, 180], [0.01, -179.99]],
        ]
    )
    tags = [f"own{n}" for n in range(len(coordinates))]
    tags[120:320] = ["shared"] * 200
    tags[520:610] = ["pile"] * 88 + ["other"] * 2
    tags[0] = tags[530] = None
    names = [f"site{n:03d}" for n in rng.permutation(len(coordinates))]
    return pd.DataFrame(
        {"name": names, "tag": tags, "lat": coordinates[:, 0], "lon": coordinates[:, 1]}
    )


def brute_force_nearest_neighbours(queries, targets, count, within_km):
    neighbours = []
    for query in queries.itertuples():
        dlat = np.radians(targets.lat - query.lat)
        dlon = np.radians(targets.lon - query.lon)
        cos_lat_product = np.cos(np.radians(query.lat)) * np.cos(
            np.radians(targets.lat)
        )
        distance_km = (
            2
            * 6371
            * np.arcsin(
                np.sqrt(np.sin(dlat / 2) ** 2 + cos_lat_product * np.sin(dlon / 2) ** 2)
            )
        )
        eligible = (targets.tag != query.tag) & (distance_km <= (within_km or np.inf))
        closest = sorted(
            zip(distance_km[eligible], targets.name[eligible], strict=True)
        )[:count]
        neighbours += [
            (query.name, rank, name) for rank, (_, name) in enumerate(closest, 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(("count", "within_km"), [(1, None), (5, 200.0)])
def test_nearest_sites_match_brute_force(spark, places, count, within_km):
    queries, targets = places, places.dropna()
    df = nearest.find_nearest_sites(
        spark.createDataFrame(queries), spark.createDataFrame(targets), count, within_km
    )
    assert to_sorted_tuples(
        df, "name place neighbour"
    ) == brute_force_nearest_neighbours(queries, targets, count, within_km)


def test_long_chains_and_hubs_are_connected_across_batches(spark, monkeypatch):
    monkeypatch.setattr("wattvane.operators.components.BATCH_EDGES", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    chain_edges = [(n, n + 1) for n in range(1500)]
    hub_edges = [(5000, n) for n in range(5001, 5400)]
    edges = pd.DataFrame(
        chain_edges + hub_edges + [(9000, 9001), (9001, 9000), (9999, 9999)],
        columns=["a", "b"],
    )
    labels = connected_components(
        session.createDataFrame(edges.sample(frac=1, random_state=0))
    ).toPandas()
    components = sorted(
        sorted(nodes) for _, nodes in labels.groupby("component")["node"]
    )
    assert components == [list(range(1501)), list(range(5000, 5400)), [9000, 9001]]
