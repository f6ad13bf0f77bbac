"""Detect near-duplicate vectors with Euclidean p-stable LSH and exact cosine verification.

For unit vectors, a cosine similarity of at least t implies a distance of at most sqrt(2 - 2t). Each
hash table projects the unit vectors onto a few Gaussian directions and quantises the results, so
similar vectors often share a bucket and others rarely do (Datar, Immorlica, Indyk and Mirrokni,
"Locality-sensitive hashing scheme based on p-stable distributions", 2004).

Exact duplicates are merged first. Bucketing then shuffles only ids; a vector is joined only to the
buckets it shares with others, and large buckets are compared in tiles of bounded size. A dense
cluster of near-duplicates is verified against its centroid (:mod:`cohortmill.llm.cliques`), and its
members are then compared only with vectors outside the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
)

from cohortmill.functions.numbers import zero_if_null
from cohortmill.llm.arrays import (
    lists_to_matrix,
    columns,
    matrix_to_lists,
    runs,
    rebatch_by_group,
)
from cohortmill.llm.cliques import find_cliques, count_intra_clique_links
from cohortmill.llm.shipping import Batches, make_batch_udf, map_batches
from cohortmill.llm.tiles import (
    SpanningForest,
    assign_clique_aware_blocks,
    find_shared_buckets,
    tiled,
    with_components,
)
from cohortmill.llm.vectors import (
    dimension_masks,
    is_valid_vector,
    rescale_rows,
    l2_normalize,
)
from cohortmill.operators.joins import salted_join, skew_join
from cohortmill.storage import materialize

_BUCKET_KEYS = ("cell", "table", "label", "dimension")


@dataclass(frozen=True)
class StableHashing:
    """LSH parameters, sized to miss a pair exactly at ``threshold`` with probability ``miss_rate``.

    More similar pairs are missed far less often. More ``projections`` per table reduce false
    positives but require more tables; add one each time the vector count triples beyond a million
    per label. ``cell_width`` is the quantisation step, in multiples of the threshold distance.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-5
    projections: int = 12
    cell_width: float = 7.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not -1 < self.threshold < 1:
            raise ValueError("the cosine threshold must lie strictly between -1 and 1")

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        width = self.cell_width
        split_prob = math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))
        collision_prob = (
            math.erf(width / math.sqrt(2)) - split_prob
        ) ** self.projections
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table, as a 64-bit hash of its quantised projections."""
        rng = np.random.default_rng(self.seed)
        count = self.tables * self.projections
        step = self.cell_width * math.sqrt(2 - 2 * self.threshold)
        directions = rng.standard_normal((vectors.shape[1], count)) / step
        quantised = np.floor(
            l2_normalize(vectors) @ directions + rng.random(count)
        ).astype(np.int64)
        quantised *= rng.integers(1, 2**63, count)
        return quantised.reshape(len(vectors), self.tables, -1).sum(axis=2)


def near_duplicate_vectors(
    vectors: DataFrame,
    hashing: StableHashing = StableHashing(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_size: int = 256,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Two rows are linked if their labels match and their double-precision cosine similarity is at
    least the threshold; without ``label_column`` all rows are compared. ``component_id`` is the
    smallest id in the row's connected component, and the row with that id is marked ``kept``.

    A row is kept with no links if its id or label is null, or its vector is null, zero or contains
    non-finite values. Vectors of different dimensions never link. Fully duplicated rows link to each
    other like any other duplicates. Other columns are ignored; empty input gives an empty result.
    """
    is_valid = is_valid_vector(vector_column) & col(id_column).isNotNull()
    rows = vectors.select(
        col(id_column).alias("id"),
        (col(label_column) if label_column else lit(0)).alias("label"),
        when(is_valid, col(vector_column)).alias("vector"),
    )
    nodes = _deduplicate_vectors(rows.dropna(), hashing)
    tiles, cliques = _build_tiles_and_cliques(nodes, hashing.threshold, block_size)
    schema = "node long, anchor long, links long"
    tile_links = map_batches(tiles, _compare_tiles, schema, threshold=hashing.threshold)
    links = materialize(
        tile_links.unionByName(count_intra_clique_links(cliques)), "links"
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_components(nodes.select("node", "first_id"), links).drop(
        "first_id"
    )
    node_results = (
        nodes.drop("cells", "ticket")
        .join(components, "node")
        .join(degrees, "node", "left")
    )
    component_id = coalesce("component_id", "id")
    return salted_join(rows, node_results, ["label", "vector"], "left").select(
        col("id").alias(id_column),
        zero_if_null(col("copies") - 1 + zero_if_null("links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _deduplicate_vectors(rows: DataFrame, hashing: StableHashing) -> DataFrame:
    """Assign a ``node`` id to each distinct (label, vector), materialized to keep the ids stable."""
    hash_udf = make_batch_udf(
        rows.sparkSession, _hash_cells, "array<long>", hashing=hashing
    )
    distinct_vectors = rows.groupBy("label", "vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    node_columns = {
        "cells": hash_udf("vector"),
        "ticket": xxhash64("vector"),
        "node": monotonically_increasing_id(),
    }
    return materialize(distinct_vectors.withColumns(node_columns), "vectors")


def _hash_cells(vectors: pa.Array, hashing: StableHashing) -> pa.Array:
    cells = np.empty((len(vectors), hashing.tables), np.int64)
    for mask in dimension_masks(vectors):
        cells[mask] = hashing.cells(lists_to_matrix(vectors.filter(mask)))
    return matrix_to_lists(cells)


def _build_tiles_and_cliques(
    nodes: DataFrame, threshold: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build comparison tiles and find cliques around the pivots of buckets over ``block_size``.

    Each tile row includes its vector and its cells in earlier hash tables. Nodes outside any clique
    are treated as singleton cliques.
    """
    pivot = min_by("node", "ticket").alias("pivot")
    shared_buckets = materialize(
        find_shared_buckets(_members(nodes, "ticket"), _BUCKET_KEYS, pivot), "buckets"
    )
    large_buckets = materialize(
        shared_buckets.where(col("size") > block_size), "crowded"
    )
    candidates = (
        skew_join(_members(nodes), large_buckets, _BUCKET_KEYS)
        .select("node", "pivot")
        .distinct()
    )
    cliques = materialize(find_cliques(candidates, nodes, threshold), "cliques")

    members = _members(nodes.join(cliques.drop("copies"), "node", "left"), "clique")
    blocks = assign_clique_aware_blocks(
        members, shared_buckets, _BUCKET_KEYS, block_size
    )
    enriched = skew_join(
        blocks, nodes.select("node", "vector", "copies", "cells"), "node"
    )
    # Singletons get negative ids to avoid collisions: a pivot may be outside the clique using its id.
    clique = coalesce("clique", -1 - col("node"))
    tile_columns = {"cells": F.slice("cells", 1, col("table")), "clique": clique}
    return tiled(enriched.withColumns(tile_columns), _BUCKET_KEYS), cliques


def _members(nodes: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each ``node`` into one row per hash table, with its bucket keys."""
    dimension = F.size("vector").alias("dimension")
    cells = posexplode("cells").alias("table", "cell")
    return nodes.select("node", *extra_columns, "label", dimension, cells)


def _compare_tiles(batches: Batches, threshold: float) -> Batches:
    """Check cosine similarity within tiles, counting a pair only in the first table it collides in."""
    for batch in rebatch_by_group(batches, [*_BUCKET_KEYS, "tile"]):
        nodes, copies, sides, cliques = columns(
            batch, "node", "copies", "side", "clique"
        )
        read_vectors = _make_row_reader(batch["vector"])
        read_cells = _make_row_reader(batch["cells"])
        forest = SpanningForest(nodes)
        links = np.zeros(len(forest.nodes), np.int64)
        for start, size in zip(*runs(*columns(batch, *_BUCKET_KEYS, "tile"))):
            tile = slice(start, start + size)
            left, right = _find_uncounted_pairs(
                read_cells(start, size), sides[tile], cliques[tile]
            )
            if not len(left):
                continue
            vectors = rescale_rows(read_vectors(start, size).astype(np.float64))
            dot_products = vectors @ vectors.T
            norms = np.sqrt(dot_products.diagonal())
            is_match = (
                dot_products[left, right] / (norms[left] * norms[right]) >= threshold
            )
            left = start + left[is_match]
            right = start + right[is_match]
            np.add.at(links, forest.node_of_row[left], copies[right])
            np.add.at(links, forest.node_of_row[right], copies[left])
            forest.link(left, right)
        result = pa.record_batch(
            {"node": forest.nodes, "anchor": forest.anchors, "links": links}
        )
        yield result.filter(links > 0)


def _find_uncounted_pairs(
    earlier_cells: np.ndarray, sides: np.ndarray, cliques: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's candidate pairs, excluding those counted by a clique or an earlier table."""
    indices = np.arange(len(sides))
    is_candidate = (
        (indices[:, None] < indices)
        & (sides[:, None] == -sides)
        & (cliques[:, None] != cliques)
    )
    return np.nonzero(
        is_candidate & (earlier_cells[:, None] != earlier_cells).all(axis=2)
    )


def _make_row_reader(lists: pa.Array) -> Callable[[int, int], np.ndarray]:
    """Return a function that reads ``size`` equal-length lists from row ``start`` as a matrix."""
    values = np.asarray(lists.values)
    offsets = np.asarray(lists.offsets)
    return lambda start, size: values[offsets[start] : offsets[start + size]].reshape(
        size, -1
    )
