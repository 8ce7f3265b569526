"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
rehashes the nodes, merges every node into the lowest-hash node it is known to reach, and rewrites the edges on
the merged nodes. The graph shrinks by a constant factor per iteration, so a chain of any length takes O(log n)
iterations. High-degree nodes need no skew handling: their edges stay distributed across partitions, and an
ordinary aggregation picks their representative. Once the remaining edges fit in one batch, it resolves them all.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.workspace import pin

# Approximate number of edges that a task processes per batch.
BATCH_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that an edge ``(a, b)`` links to another node.

    Each component is labelled with an arbitrary member node.
    """
    edges = pin(_normalize_edges(edges))
    contractions: list[DataFrame] = []
    while edge_count := edges.count():
        pointers = _batch_pointers(
            edges.coalesce(math.ceil(edge_count / BATCH_EDGES)), seed=len(contractions)
        )
        if edge_count <= BATCH_EDGES:
            contractions.append(
                pin(pointers.select("node", F.col("first").alias("component")))
            )
            break
        pointers = pin(
            pointers.groupBy("node").agg(
                F.min_by("first", "first_order").alias("component")
            )
        )
        contraction = pin(_relabel_nodes(pointers, "component", pointers))
        contractions.append(contraction)
        edges = pin(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", contraction), "b", contraction
                )
            )
        )

    if not contractions:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = contractions.pop()
    while contractions:
        labels = _relabel_nodes(contractions.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _batch_pointers(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in a batch to ``first``, the lowest-hash node reachable using only that batch's edges."""
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.withColumns(
        {
            f"order_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    link_batches = partial(_link_within_batches, BATCH_EDGES)
    return hashed.mapInPandas(
        link_batches, f"node {node_type}, first_order long, first {node_type}"
    )


def _rebatch(parts: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= size:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _link_within_batches(
    size: int, parts: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in _rebatch(parts, size):
        endpoint_codes, nodes = pd.factorize(np.concatenate([batch["a"], batch["b"]]))
        hashes = np.empty(len(nodes), np.int64)
        hashes[endpoint_codes] = np.concatenate([batch["order_a"], batch["order_b"]])
        sorted_codes = np.argsort(hashes)
        a, b = np.split(np.argsort(sorted_codes)[endpoint_codes], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        root_codes = sorted_codes[root]
        yield pd.DataFrame(
            {
                "node": nodes[sorted_codes],
                "first_order": hashes[root_codes],
                "first": nodes[root_codes],
            }
        )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
