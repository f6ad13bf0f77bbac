"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage."""

from __future__ import annotations

from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cohortmill.operators.aggregates import scalar_aggregate, with_group_totals
from cohortmill.operators.joins import skew_join
from cohortmill.storage import materialize

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into its neighbour with the smallest hash, shrinking the
    graph by a constant factor per iteration. Even a long chain takes a logarithmic number of
    iterations, each cheaper than the last, and no component is collected into a single task.
    Alternate iterations merge by smallest id instead, which resolves stars and cliques immediately.
    """
    root_mappings = []
    current_edges = materialize(_normalize_edges(edges, src_col, dst_col), "links")
    for seed in count():
        root_mapping = materialize(_find_min_neighbours(current_edges, seed), "merges")
        root_mappings.append(root_mapping)
        for endpoint in ("a", "b"):
            joined = skew_join(
                current_edges,
                root_mapping.withColumnRenamed("node", endpoint),
                endpoint,
            )
            current_edges = joined.withColumn(endpoint, col("root")).drop("root")
        current_edges = materialize(_normalize_edges(current_edges, "a", "b"), "links")
        if current_edges.isEmpty():
            break

    roots = root_mappings.pop()
    for previous_mapping in reversed(root_mappings):
        chained = skew_join(
            previous_mapping, roots.toDF("root", "final"), "root", "left"
        )
        roots = chained.select("node", coalesce("final", "root").alias("root"))
    labelled = with_group_totals(
        materialize(roots, "roots"), "root", component=F.min("node")
    )
    return labelled.select("node", "component")


def bipartite_pagerank(
    edges: DataFrame,
    node_col: str,
    neighbour_col: str,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each node in ``node_col``.

    ``edges`` must contain distinct undirected edges. Each side's scores depend only on the other
    side's previous scores, so each iteration updates just one side, which halves the work.
    """
    sides = cycle(
        [node_col, neighbour_col] if iterations % 2 == 0 else [neighbour_col, node_col]
    )
    src_col = next(sides)
    # Scores are scaled by the node count and normalized at the end.
    scores = edges.groupBy(src_col).agg(
        F.count("*").alias("degree"), lit(1.0).alias("score")
    )
    for step, dst_col in zip(range(1, iterations + 1), sides):
        contributions = scores.select(
            src_col, (col("score") / col("degree")).alias("share")
        )
        score = (1 - damping) + damping * F.sum("share")
        scores = (
            skew_join(edges, contributions, src_col)
            .groupBy(dst_col)
            .agg(F.count("*").alias("degree"), score.alias("score"))
        )
        if step % CHECKPOINT_INTERVAL == 0 and step < iterations:
            scores = materialize(scores, "scores")
        src_col = dst_col
    node_count = scalar_aggregate(
        edges, count_distinct(node_col) + count_distinct(neighbour_col)
    )
    return scores.withColumn("score", col("score") / node_count)


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and return deduplicated edges with ``a < b``."""
    endpoints = least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias(
        "b"
    )
    return edges.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``, the minimum of itself and its neighbours.

    Nodes are compared by id for even seeds and by hash for odd seeds.
    """
    endpoints = explode(array("a", "b")).alias("node")
    if seed % 2 == 0:
        return (
            edges.select(endpoints, "a").groupBy("node").agg(F.min("a").alias("root"))
        )
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        endpoints,
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("ticket"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "ticket").alias("root"))
