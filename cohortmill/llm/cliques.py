"""Detect cliques of near-duplicate vectors without pairwise comparison.

By the triangle inequality, two vectors that are each within half the threshold angle of a third
are within the threshold angle of each other. One exact cosine similarity per vector, against the
centroid of a dense cluster, therefore proves that the cluster is a clique and avoids a quadratic
number of comparisons.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from cohortmill.llm.arrays import lists_to_matrix
from cohortmill.llm.shipping import make_batch_udf
from cohortmill.llm.vectors import dimension_masks, is_valid_vector, l2_normalize
from cohortmill.operators.aggregates import with_group_totals
from cohortmill.operators.joins import skew_join
from cohortmill.storage import materialize

# Well above cosine rounding error, so that borderline pairs fall back to pairwise comparison.
MARGIN = 1e-9


def find_cliques(
    candidates: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for each node that belongs to a clique.

    ``candidates`` pairs each node with candidate ``pivot`` nodes, and ``nodes`` holds each node's
    ``vector``, ``copies`` and pseudo-random ``ticket``. Among the pivots that meet the similarity
    threshold, a node is assigned to the one with the lowest ticket, so a cluster picks the same
    pivot even if it spans several hash buckets. A clique is identified by its pivot and contains
    the assigned nodes that are close to their centroid.
    """
    cosine = make_batch_udf(nodes.sparkSession, _cosines, "double")
    vectors = nodes.select("node", "vector", "copies")
    pivots = nodes.select("node", "vector", "ticket").toDF(
        "pivot", "pivot_vector", "ticket"
    )
    assignments = (
        skew_join(candidates.join(vectors, "node"), pivots, "pivot")
        .where(cosine("vector", "pivot_vector") >= threshold + MARGIN)
        .groupBy("node")
        .agg(min_by("pivot", "ticket").alias("clique"))
    )
    members = materialize(assignments.join(vectors, "node"), "followers")
    return (
        skew_join(members, _compute_centroids(members), "clique")
        .where(cosine("vector", "centre") >= math.sqrt((1 + threshold) / 2) + MARGIN)
        .select("node", "copies", "clique")
    )


def count_intra_clique_links(cliques: DataFrame) -> DataFrame:
    """Count each node's ``links`` to other nodes in its clique, with its pivot as ``anchor``."""
    with_totals = with_group_totals(cliques, "clique", total=F.sum("copies"))
    links = (col("total") - col("copies")).alias("links")
    return with_totals.select("node", col("clique").alias("anchor"), links)


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each clique's mean direction, using integer sums for deterministic results."""
    max_abs = greatest(array_max("vector"), -array_min("vector")).alias("peak")
    totals = (
        members.select("clique", "vector", max_abs)
        .select("clique", "peak", posexplode("vector").alias("axis", "value"))
        .groupBy("clique", "axis")
        .agg(F.sum((col("value") / col("peak") * 2**20).cast("long")).alias("total"))
    )
    by_axis = sort_array(collect_list(struct("axis", "total")))
    centroids = totals.groupBy("clique").agg(
        by_axis["total"].cast("array<double>").alias("centre")
    )
    return centroids.where(is_valid_vector("centre"))


def _cosines(vectors: pa.Array, others: pa.Array) -> pa.Array:
    similarities = np.empty(len(vectors))
    for mask in dimension_masks(vectors):
        left, right = (
            l2_normalize(lists_to_matrix(side.filter(mask)))
            for side in (vectors, others)
        )
        similarities[mask] = np.einsum("ij,ij->i", left, right)
    return pa.array(similarities)
