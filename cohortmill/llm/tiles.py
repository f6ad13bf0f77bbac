"""Blocked self-joins within buckets of any size, and connected components of the resulting edges.

Each bucket is hash-partitioned into blocks, and each pair of blocks is a *tile*: a bounded unit of
work that any task can process. A tile emits a spanning forest instead of its full edge list, so a
large cluster of near-duplicates produces only one row per member in each tile.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
    struct,
    when,
    xxhash64,
)

from cohortmill.functions.numbers import ceil_div, zero_if_null
from cohortmill.operators.aggregates import with_group_totals
from cohortmill.operators.graphs import connected_components
from cohortmill.operators.joins import skew_join


def find_shared_buckets(
    members: DataFrame, bucket_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return buckets with more than one member, with their ``size`` and any extra aggregates."""
    bucket_sizes = members.groupBy(*bucket_cols).agg(
        count("*").alias("size"), *aggregates
    )
    return bucket_sizes.where(col("size") > 1)


def assign_blocks(
    members: DataFrame, bucket_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Assign a ``block`` to each ``node`` of a shared bucket; ``partners`` is the block count."""
    num_partners = ceil_div("size", block_size).alias("partners")
    block_counts = find_shared_buckets(members, bucket_cols).select(
        *bucket_cols, num_partners
    )
    return skew_join(members, block_counts, bucket_cols).withColumn(
        "block", _hash_to_block("partners")
    )


def assign_clique_aware_blocks(
    members: DataFrame,
    shared_buckets: DataFrame,
    bucket_cols: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Like :func:`assign_blocks`, but members of the same non-null ``clique`` need no comparison.

    The largest clique in each of ``shared_buckets`` is assigned the last blocks, and its
    ``partners`` are only the preceding blocks. A bucket containing only that clique is skipped.
    """
    clique_sizes = (
        members.dropna(subset="clique").groupBy(*bucket_cols, "clique").count()
    )
    largest_cliques = clique_sizes.groupBy(*bucket_cols).agg(
        F.max(struct("count", "clique")).alias("largest")
    )
    largest_size = zero_if_null(col("largest.count"))
    block_counts = shared_buckets.join(
        largest_cliques, list(bucket_cols), "left"
    ).select(
        *bucket_cols,
        col("largest.clique").alias("largest"),
        ceil_div(col("size") - largest_size, block_size).alias("outer_blocks"),
        ceil_div(largest_size, block_size).alias("inner_blocks"),
    )
    outer_blocks = col("outer_blocks")
    in_largest = col("clique") == col("largest")
    block = when(in_largest, outer_blocks + _hash_to_block("inner_blocks")).otherwise(
        _hash_to_block("outer_blocks")
    )
    num_partners = when(in_largest, outer_blocks).otherwise(
        outer_blocks + col("inner_blocks")
    )
    return skew_join(members, block_counts.where(outer_blocks > 0), bucket_cols).select(
        *members.columns, block.alias("block"), num_partners.alias("partners")
    )


def tiled(members: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Replicate each ``node`` to one tile per partner block, sorted by bucket and ``tile``.

    ``side`` is 0 in a tile that joins a block with itself, and otherwise -1 or 1. Any two members
    of partner blocks are paired exactly once: on side 0, or on opposite sides.
    """
    block = col("block")
    other_block = col("other")
    tile_id = shiftleft(least(block, other_block), 32) + greatest(block, other_block)
    return (
        members.withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"tile": tile_id, "side": signum(block - other_block).cast("byte")}
        )
        .drop("block", "partners", "other")
        .repartition(*bucket_cols, "tile")
        .sortWithinPartitions(*bucket_cols, "tile", "side")
    )


def _hash_to_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


class SpanningForest:
    """Vectorized union-find over the nodes of one batch, with edges given as row indices."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes, self.node_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        edge_roots = self._roots[self.node_of_row[np.stack([left_rows, right_rows])]]
        while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
            np.minimum.at(self._roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            edge_roots = self._roots[edge_roots]

    @property
    def anchors(self) -> np.ndarray:
        """The smallest node in each node's component, aligned with ``nodes``."""
        return self.nodes[self._roots]


def with_components(nodes: DataFrame, forests: DataFrame) -> DataFrame:
    """Add each ``node``'s connected component (``group``) and its ``component_id``.

    ``forests`` holds the edges from ``node`` to ``anchor``. ``group`` is the component's smallest
    node, and ``component_id`` is its minimum ``first_id``.
    """
    joined = skew_join(
        nodes, connected_components(forests, "node", "anchor"), "node", "left"
    )
    grouped = joined.withColumn("group", coalesce("component", "node")).drop(
        "component"
    )
    return with_group_totals(grouped, "group", component_id=F.min("first_id"))
