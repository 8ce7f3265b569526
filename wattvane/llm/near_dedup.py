"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets are collapsed into one node. Locality-sensitive hashing (LSH) generates candidate
pairs: nodes that match on a band of SetSketch registers share a bucket. Pairs whose sketches show they are very
unlikely to reach the threshold are pruned; the rest are verified on the full sets. Comparisons run in *tiles* of
bounded size, which skip already connected nodes and emit only a spanning forest, so pairs are never materialized.

The first pass assigns each node to at most two tiles with likely matches, and connects a cluster of any size at
linear cost. The second is exhaustive: any two unconnected nodes that share a bucket are compared in some tile,
unless the number of shingles they share with other components proves that they cannot match. This pruning step
takes linear time and eliminates the skewed buckets caused by boilerplate and templates.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.errors import ConfigurationError
from wattvane.functions.columns import alias_columns
from wattvane.llm.buffers import (
    as_binary,
    as_lists,
    as_struct,
    to_byte_buffer,
    iter_chunks,
    extend_hash,
    lengths_to_offsets,
    find_run_starts,
    expand_segment_indices,
    word_hashes,
)
from wattvane.llm.corpus import (
    document_key,
    filter_by_document_keys,
    limit_arrow_batches,
    run_steps,
    text_or_empty,
)
from wattvane.llm.set_sketch import NUM_REGISTERS, JointEstimate, sketch_sets
from wattvane.operators.components import connected_components
from wattvane.operators.joins import shuffled
from wattvane.workspace import pin

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
# Maximum probability that a pair exactly at the threshold shares no band. The widest band that meets it is used.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Average number of shingles per slice of nodes. A tile contains one or two slices.
SHINGLES_PER_SLICE = 1_000_000

# Fixed weight, in shingles, added to each node so that the number of nodes per slice is also bounded.
_NODE_OVERHEAD = 2_000
# A true match reaches this log-likelihood ratio, and is wrongly pruned, with probability at most exp(-16).
_LOG_LIKELIHOOD_RATIO_THRESHOLD = 16.0


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    slice_shingles: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    Each document is represented by the 64-bit hashes of its distinct shingles of ``shingle_words`` words, after
    ASCII lowercasing; a shorter text is a single shingle. Documents match if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null texts and texts without words match nothing. Null ids sort last. Duplicate rows count as one document and
    get the same result. Texts are never truncated, and empty input returns no rows.
    """
    return _find_duplicate_components(
        docs, shingle_words, threshold, slice_shingles
    ).select(
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``."""
    components = _find_duplicate_components(
        docs, shingle_words, threshold, SHINGLES_PER_SLICE
    )
    return filter_by_document_keys(
        docs, components.filter(F.col("key") == F.col("first"))
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    words, word_counts = word_hashes(texts)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padded = np.insert(words, np.repeat(np.cumsum(word_counts), width - 1), 0)
    text_idx, position = expand_segment_indices(shingle_counts)
    shingles = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        shingles = extend_hash(shingles, padded[shift : shift + len(shingles)])
    shingles = shingles[
        lengths_to_offsets(word_counts + width - 1)[text_idx] + position
    ]
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    distinct_idx = find_run_starts(text_idx, shingles)
    return shingles[distinct_idx], np.searchsorted(
        text_idx[distinct_idx], np.arange(len(texts) + 1)
    )


def choose_band_width(threshold: float) -> int:
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (NUM_REGISTERS // width) <= MAX_FALSE_NEGATIVE_RATE
    ]
    if not 0 < threshold <= 1 or not valid_widths:
        raise ConfigurationError(
            f"Sketches of {NUM_REGISTERS} registers cannot find similarities of {threshold}."
        )
    return max(valid_widths)


def _find_duplicate_components(
    docs: DataFrame, width: int, threshold: float, slice_shingles: int
) -> DataFrame:
    """Return ``key, n_shingles, first`` for each row, where ``first`` is the smallest key in its component."""
    limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf("struct<n_shingles: long, digest: binary, registers: binary>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_signatures(*build_shingle_sets(chunk, width))
                for chunk in iter_chunks(texts)
            ]
        )

    def build_components() -> DataFrame:
        texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
        signatures = pin(
            texts.select("key", F.inline(F.array(compute_signatures("text"))))
        )
        by_signature = signatures.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "registers"
        )
        nodes = pin(
            by_signature.agg(F.min("key").alias("key")).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )

        labelled = _with_component(
            nodes,
            _CandidateMatcher(
                nodes, texts, width, threshold, slice_shingles
            ).components(),
        )
        labelled = pin(labelled.select("digest", "key", "component"))
        canonical_keys = pin(
            labelled.groupBy("component").agg(F.min("key").alias("first"))
        )
        joined = signatures.join(
            labelled.join(canonical_keys, "component").select("digest", "first"),
            "digest",
            "left",
        )
        return joined.select(
            "key", "n_shingles", F.coalesce("first", "key").alias("first")
        )

    return run_steps(docs.sparkSession, build_components)


def _build_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digests = [
        hashlib.blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in pairwise(offsets)
    ]
    return as_struct(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        registers=as_binary(
            sketch_sets(shingles, offsets).ravel(),
            np.arange(len(offsets)) * NUM_REGISTERS,
        ),
    )


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_unresolved_buckets(members: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the buckets that span multiple components and multiple tiles, with ``aggregations`` over their members."""
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("tile") < F.max("tile")
    )
    buckets = members.groupBy("bucket").agg(
        *alias_columns({"is_open": is_unresolved, **aggregations})
    )
    return pin(buckets.filter("is_open").drop("is_open"))


def _with_slice_counts(
    df: DataFrame,
    counts: DataFrame,
    group_col: str = "group",
    output_col: str = "slices",
) -> DataFrame:
    return df.join(counts.toDF(group_col, output_col), group_col, "left").fillna(
        1, output_col
    )


def _as_ratio(threshold: float) -> tuple[int, int]:
    """Convert the threshold to an integer ratio, so rounding cannot reject a similarity exactly at the threshold."""
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()


class _CandidateMatcher:
    """Runs the two comparison passes over nodes that share an LSH bucket."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        width: int,
        threshold: float,
        slice_shingles: int,
    ):
        self._width = width
        self._threshold = threshold
        self._slice_shingles = slice_shingles
        band_width = choose_band_width(threshold)
        starts = range(0, NUM_REGISTERS - band_width + 1, band_width)
        bands = [
            F.xxhash64(F.lit(start), F.substring("registers", start + 1, band_width))
            for start in starts
        ]
        weight = (F.col("n_shingles") + _NODE_OVERHEAD).alias("weight")
        banded = nodes.select(
            "node", weight, F.explode(F.array(*bands)).alias("bucket")
        )
        buckets = banded.groupBy("bucket").agg(
            F.min("node").alias("pivot"), F.count("*").alias("size")
        )
        self._members = pin(
            banded.join(
                shuffled(pin(buckets.filter("size > 1").drop("size"))), "bucket"
            )
        )
        candidates = nodes.join(self._members.select("node").distinct(), "node").select(
            "key", "node", "registers"
        )
        self._texts = shuffled(
            pin(
                texts.join(shuffled(candidates), "key")
                .dropDuplicates(["key"])
                .drop("key")
            )
        )

    def components(self) -> DataFrame:
        """Return ``node, component`` for each node with at least one match."""
        initial_tiles = pin(self._likely_tiles())
        edges = self._links(
            initial_tiles.select(
                "tile", "node", F.col("node").alias("component")
            ).distinct()
        )
        labels = pin(connected_components(edges))

        nodes = pin(
            _with_component(
                initial_tiles.filter("turn = 0").select("node", "weight", "tile"),
                labels,
            )
        )
        nodes = nodes.join(
            pin(nodes.groupBy("component").agg(F.sum("weight").alias("mass"))),
            "component",
        )
        members = pin(self._members.select("bucket", "node").join(nodes, "node"))
        unresolved = pin(
            members.join(_find_unresolved_buckets(members), "bucket", "left_semi")
        )
        if (
            unresolved.isEmpty()
            or (unresolved := self._able_to_link(unresolved)).isEmpty()
        ):
            return labels
        extra_edges = self._links(self._exhaustive_tiles(unresolved))
        return connected_components(labels.toDF("a", "b").unionByName(extra_edges))

    def _likely_tiles(self) -> DataFrame:
        """Assign first-pass tiles, grouping each node by its smallest bucket pivot and by one random bucket's pivot.

        A bucket's pivot is its smallest node. The slice hash is salted with ``turn``, so the two assignments are
        sliced differently.
        """
        pivots = self._members.groupBy("node", "weight").agg(
            F.array(
                F.min("pivot"), F.min_by("pivot", F.xxhash64("node", "bucket"))
            ).alias("homes")
        )
        assignments = pin(
            pivots.select(
                "node", "weight", F.posexplode("homes").alias("turn", "group")
            )
        )
        tile = F.xxhash64("group", F.pmod(F.xxhash64("node", "turn"), "slices"))
        return _with_slice_counts(
            assignments, self._slice_counts(assignments)
        ).withColumn("tile", tile)

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Keep the members that could reach the threshold with a node from another component in their bucket.

        Uses an upper bound on Jaccard similarity. The intersection is at most the shingles the node shares with
        other components. The union is at least the node's own set plus the smallest number of private (unshared)
        shingles of any bucket member. Adds ``home``, the bucket's remaining component with the largest ``mass``.
        """
        width, (numerator, denominator) = self._width, _as_ratio(self._threshold)

        @F.arrow_udf("array<long>")
        def compute_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = (
                build_shingle_sets(chunk, width) for chunk in iter_chunks(texts)
            )
            return pa.concat_arrays(
                [
                    as_lists(shingles.view(np.int64), offsets)
                    for shingles, offsets in shingle_sets
                ]
            )

        nodes = self._texts.join(members.select("node", "component").distinct(), "node")
        shingle_sets = pin(
            nodes.select("node", "component", compute_shingles("text").alias("set"))
        )
        exploded = shingle_sets.select(
            "node", "component", F.explode("set").alias("shingle")
        )
        shingle_stats = exploded.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("crosses")
        )
        shared_counts = (
            exploded.join(pin(shingle_stats.filter("crosses")), "shingle")
            .groupBy("node")
            .agg(F.count("*").alias("shared"))
        )

        size = F.col("weight") - _NODE_OVERHEAD
        shared = F.col("shared")
        candidates = pin(
            members.join(shared_counts, "node").filter(
                denominator * shared >= numerator * size
            )
        )
        buckets = _find_unresolved_buckets(
            candidates,
            home=F.max(F.struct("mass", "component")),
            least_private=F.min(size - shared),
        )
        return pin(
            candidates.join(buckets, "bucket").filter(
                denominator * shared >= numerator * (size + F.col("least_private"))
            )
        )

    def _exhaustive_tiles(self, members: DataFrame) -> DataFrame:
        """Assign second-pass tiles, pairing each node with every slice of each group it shares a bucket with.

        Small components are grouped by their largest neighbouring component. A large component forms its own group,
        with a negative id, and its slices do not need to be compared with each other.
        """
        is_large = 2 * F.col("mass") > self._slice_shingles
        largest_neighbour = F.max("home").over(Window.partitionBy("node"))["component"]
        group = F.when(is_large, -1 - F.col("component")).otherwise(largest_neighbour)
        grouped = pin(
            members.select(
                "bucket", "node", "weight", "component", group.alias("group")
            )
        )
        slice_counts = self._slice_counts(grouped.drop("bucket").distinct())

        bucket_groups = pin(
            grouped.select("bucket", F.col("group").alias("other")).distinct()
        )
        pairs = grouped.join(bucket_groups, "bucket").filter(
            (F.col("other") != F.col("group")) | (F.col("group") >= 0)
        )
        pairs = _with_slice_counts(pairs.drop("bucket").distinct(), slice_counts)
        pairs = _with_slice_counts(
            pairs, slice_counts, "other", "other_slices"
        ).withColumn(
            "other_slice", F.explode(F.sequence(F.lit(0), F.col("other_slices") - 1))
        )
        slice_id = F.xxhash64("group", F.pmod(F.xxhash64("node"), "slices"))
        other_slice_id = F.xxhash64("other", "other_slice")
        tile = F.xxhash64(
            F.least(slice_id, other_slice_id), F.greatest(slice_id, other_slice_id)
        )
        return pairs.select(tile.alias("tile"), "node", "component")

    def _slice_counts(self, nodes: DataFrame) -> DataFrame:
        """Return ``group, slices`` for the groups that need more than one slice."""
        counts = nodes.groupBy("group").agg(
            F.ceil(F.sum("weight") / self._slice_shingles).alias("slices")
        )
        return pin(counts.filter("slices > 1"))

    def _links(self, tiles: DataFrame) -> DataFrame:
        width, threshold = self._width, self._threshold

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            edges = np.array(
                list(_find_spanning_edges(tile, width, threshold)), np.int64
            ).reshape(-1, 2)
            return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

        return pin(
            tiles.join(self._texts, "node")
            .groupBy("tile")
            .applyInArrow(find_tile_edges, "a long, b long")
        )


def _find_spanning_edges(
    tile: pa.Table, width: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the verified matches between the tile's components."""
    labels = tile["component"].to_numpy().copy()
    if (labels == labels[0]).all():
        return
    shingles, offsets = build_shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.diff(offsets)
    band_width = choose_band_width(threshold)
    registers = to_byte_buffer(tile["registers"].combine_chunks())[0].reshape(
        -1, NUM_REGISTERS
    )
    bands = np.ascontiguousarray(
        registers[:, : NUM_REGISTERS // band_width * band_width]
    ).view(f"S{band_width}")
    numerator, denominator = _as_ratio(threshold)

    for i in range(len(labels) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimate = JointEstimate(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimate.evidence_against(threshold) < _LOG_LIKELIHOOD_RATIO_THRESHOLD
        ]

        node_set = shingles[offsets[i] : offsets[i + 1]]
        candidate_idx, position = expand_segment_indices(sizes[candidates])
        candidate_sets = shingles[offsets[candidates][candidate_idx] + position]
        overlap = np.bincount(
            candidate_idx[
                node_set.take(np.searchsorted(node_set, candidate_sets), mode="clip")
                == candidate_sets
            ],
            None,
            len(candidates),
        )
        matched_labels = np.unique(
            labels[
                candidates[
                    denominator * overlap
                    >= numerator * (sizes[i] + sizes[candidates] - overlap)
                ]
            ]
        )
        yield from ((labels[i], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[i]
