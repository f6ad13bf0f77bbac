"""Exact frequent-pair mining and set similarity joins over distinct (set id, item) rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cohortmill.functions.numbers import ceil_div, indicator, safe_divide
from cohortmill.operators.aggregates import union_by_name, with_group_totals
from cohortmill.operators.joins import blocked_join, skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.storage import materialize

ITEMS_PER_BLOCK = 128


def set_fingerprint(*cols: str) -> Column:
    """Aggregate distinct rows into a 128-bit set fingerprint, with map-side partial aggregation."""
    halves = [bit_xor(xxhash64(lit(seed), *cols)) for seed in (1, 2)]
    return struct(halves[0].alias("high"), halves[1].alias("low"))


def find_identical_sets(
    members: DataFrame, set_id: str, item: str, min_size: int = 1
) -> DataFrame:
    """Identify duplicate sets among those with at least ``min_size`` items.

    Returns each set's ``size``, the number of identical sets including itself (``copies``) and
    their minimum id (``original``). Sets are compared by fingerprint to avoid collecting items.
    """
    sets = (
        members.groupBy(set_id)
        .agg(count("*").alias("size"), set_fingerprint(item).alias("fingerprint"))
        .where(col("size") >= min_size)
    )
    return with_group_totals(
        sets, ["size", "fingerprint"], original=F.min(set_id), copies=count("*")
    ).drop("fingerprint")


def frequent_pairs(
    members: DataFrame,
    set_id: str,
    item: str,
    min_support: int,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find pairs ``item_a < item_b`` that occur ``together`` in at least ``min_support`` sets.

    Four optimizations avoid a full self-join:

    * Identical sets are deduplicated and weighted by their count.
    * Items below the minimum support are pruned first.
    * The largest sets (up to ``min_support - 1``, counting duplicates) are only checked for
      membership, never expanded into pairs, since every frequent pair also occurs in another set.
    * Other large sets are split into blocks, whose combinations are distributed across the cluster
      and counted map-side.
    """
    members = members.select(col(set_id).alias("set_id"), col(item).alias("item"))
    sets = find_identical_sets(members, "set_id", "item")
    canonical_sets = materialize(sets.where(col("set_id") == col("original")), "sets")
    members = skew_join(members, canonical_sets, "set_id")
    # Encode each item's membership in the largest sets as a bitmask, with one bit per set copy.
    bitmask = lit(0)
    used_bits = 0
    max_bits = min(min_support - 1, 63)
    eligible_sets = canonical_sets.where(col("copies") <= max_bits)
    for large_set in eligible_sets.orderBy(desc("size"), "set_id").take(max_bits):
        if used_bits + large_set.copies <= max_bits:
            bitmask += indicator(col("set_id") == large_set.set_id) * (
                2**large_set.copies - 1 << used_bits
            )
            used_bits += large_set.copies
    frequent_items = (
        members.groupBy("item")
        .agg(F.sum("copies").alias("sets"), bit_or(bitmask).alias("largest"))
        .where(col("sets") >= min_support)
    )
    block_id = pmod(xxhash64("item"), col("blocks")).alias("block")
    blocks = materialize(
        skew_join(members.where(bitmask == 0), frequent_items, "item")
        .withColumn("blocks", ceil_div("size", block_size))
        .groupBy("set_id", block_id, "blocks", "copies")
        .agg(collect_list(struct("item", "sets", "largest")).alias("items")),
        "blocks",
    )
    pair_cols = {
        f"{name}_{side}": col(side)[name]
        for side in "ab"
        for name in frequent_items.columns
    }
    support = F.sum("copies") + bit_count(col("largest_a").bitwiseAND(col("largest_b")))
    return (
        _pairs_in_blocks(blocks)
        .withColumns(pair_cols)
        .groupBy(*pair_cols)
        .agg(support.alias("together"))
        .select("item_a", "item_b", "together", "sets_a", "sets_b")
        .where(col("together") >= min_support)
    )


def similar_sets(
    members: DataFrame, set_id: str, item: str, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find pairs ``set_a < set_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    The ``shared`` column holds the intersection size. Identical sets are deduplicated before the
    search, which uses the prefix-filtered join of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008): similar sets must share one of their rarest items, so very common
    items generate no candidates.
    """
    members = members.select(col(set_id).alias("set_id"), col(item).alias("item"))
    sets = materialize(find_identical_sets(members, "set_id", "item", min_size), "sets")
    canonical_sets = sets.where(col("set_id") == col("original"))
    entries = with_group_totals(
        skew_join(members, canonical_sets.select("set_id", "size"), "set_id"),
        "item",
        frequency=count("*"),
    )
    sorted_entries = partition_by_order(entries, "set_id", ["frequency", "item"])
    candidates = _prefix_candidates(sorted_entries.position("position").rows, threshold)
    similar_pairs = _verify_candidates(candidates, sorted_entries.rows, threshold)
    identical_pairs = canonical_sets.where(col("copies") > 1).select(
        col("original").alias("small"),
        col("original").alias("large"),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    return _expand_to_duplicate_sets(
        union_by_name(similar_pairs, identical_pairs), sets
    )


def _pairs_in_blocks(blocks: DataFrame) -> DataFrame:
    """Generate each item pair in a set once, as structs ``a`` and ``b`` with ``a.item < b.item``."""
    multi_block_sets = blocks.where(col("blocks") > 1)
    earlier_block_ids = explode(sequence(lit(0), col("block") - 1))
    later_blocks = multi_block_sets.where(col("block") > 0).select(
        "set_id", earlier_block_ids.alias("block"), col("items").alias("others")
    )
    cross_block_pairs = (
        skew_join(
            later_blocks, multi_block_sets.hint("shuffle_hash"), ["set_id", "block"]
        )
        .select(explode("items").alias("x"), "others", "copies")
        .select("x", explode("others").alias("y"), "copies")
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"), "copies")
    )
    within_block_pairs = (
        blocks.select(explode("items").alias("a"), "items", "copies")
        .select("a", explode("items").alias("b"), "copies")
        .where(col("a.item") < col("b.item"))
    )
    return union_by_name(within_block_pairs, cross_block_pairs)


def _prefix_candidates(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate (``small``, ``large``) set pairs by prefix and positional filtering."""
    remaining = col("size") - col("position") + 1

    def select_prefix(side: str, min_overlap: Fraction) -> DataFrame:
        return entries.where(
            _meets_ratio_threshold(remaining, min_overlap, col("size"))
        ).select(
            "item",
            col("set_id").alias(side),
            col("size").alias(f"{side}_size"),
            remaining.alias(f"{side}_remaining"),
        )

    large = select_prefix("large", threshold)
    small = select_prefix("small", 2 * threshold / (1 + threshold))
    return (
        blocked_join(large, small, "item")
        .where(array("small_size", "small") < array("large_size", "large"))
        .where(_is_similar(least("small_remaining", "large_remaining"), threshold))
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets ``threshold``.

    Intersections are counted with joins to avoid collecting a set into a single row.
    """
    small_items = entries.select(col("set_id").alias("small"), "item")
    large_items = entries.select(col("set_id").alias("large"), "item")
    union_size = col("small_size") + col("large_size") - col("shared")
    probes = skew_join(candidates, small_items, "small")
    return (
        skew_join(probes, large_items, ["large", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .where(_is_similar(col("shared"), threshold))
        .select(
            "small",
            "large",
            "shared",
            safe_divide("shared", union_size).alias("similarity"),
        )
    )


def _expand_to_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of canonical sets to include all of their duplicates."""
    small_sets = sets.select(col("original").alias("small"), col("set_id").alias("x"))
    large_sets = sets.select(col("original").alias("large"), col("set_id").alias("y"))
    return (
        blocked_join(skew_join(small_sets, pairs, "small"), large_sets, "large")
        .where((col("small") != col("large")) | (col("x") < col("y")))
        .select(
            least("x", "y").alias("set_a"),
            greatest("x", "y").alias("set_b"),
            "shared",
            "similarity",
        )
    )


def _is_similar(overlap: Column, threshold: Fraction) -> Column:
    return _meets_ratio_threshold(
        overlap, threshold, col("small_size") + col("large_size") - overlap
    )


def _meets_ratio_threshold(value: Column, threshold: Fraction, total: Column) -> Column:
    return value * threshold.denominator >= total * threshold.numerator
