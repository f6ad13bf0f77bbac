"""Recommend items that are popular in a member's group and that the member does not yet hold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cohortmill.functions.numbers import zero_if_null
from cohortmill.operators.aggregates import explode_range, union_by_name, tally, top_k
from cohortmill.operators.joins import Keys, normalize_keys, skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.storage import materialize


@dataclass(frozen=True)
class SharedItems:
    """Items held by every member of a pool, stored once per pool.

    ``members`` maps each pooled member to its ``_pool``. ``items`` contains distinct
    (``_pool``, group, item) rows.
    """

    members: DataFrame
    items: DataFrame

    def beyond(self, holdings: DataFrame, item: str) -> DataFrame:
        """Return the ``holdings`` that are not already covered by the member's pool."""
        pooled = skew_join(
            holdings, self.members, self.members.drop("_pool").columns, "left"
        )
        return skew_join(pooled, self.items, ["_pool", item], "left_anti").drop("_pool")


def recommend_popular_items(
    holdings: DataFrame,
    members: DataFrame,
    group: Keys,
    item: str,
    k: int,
    shared: SharedItems | None = None,
) -> DataFrame:
    """Return the top ``k`` items each member does not hold, ranked by ``holders`` in its group.

    ``members`` contains distinct rows of the member key columns, which include ``group``.
    ``holdings`` contains distinct rows of those columns and ``item``, for these members and any
    others, excluding holdings covered by ``shared``. Ties are broken by ascending item.

    Items are ranked once per group. A member with m items only needs the top m + k ranks, so there
    is no self-join of members and the work is linear even if one group contains most rows.
    Pooled members use a ranking that excludes their pool's items.
    """
    member_keys = members.columns
    group = normalize_keys(group)
    holder_counts = [holdings.select(*group, item, lit(1).alias("holders"))]
    if shared:
        pool_sizes = shared.members.groupBy("_pool").agg(count("*").alias("holders"))
        holder_counts.append(skew_join(shared.items, pool_sizes, "_pool").drop("_pool"))
    popularity = tally([*group, item], *holder_counts).withColumn(
        "most_first", -col("holders")
    )
    ranked = (
        partition_by_order(popularity, group, ["most_first", item])
        .position("rank")
        .rows
    )
    item_counts = members.join(
        holdings.groupBy(*member_keys).count(), member_keys, "left"
    )
    rank_limits = item_counts.select(
        *member_keys, (zero_if_null("count") + k).alias("depth")
    )
    if shared:
        pooled_limits = materialize(rank_limits.join(shared.members, member_keys))
        ranked = materialize(ranked)
        candidates = union_by_name(
            _top_ranked_items(
                rank_limits.join(shared.members, member_keys, "left_anti"),
                ranked,
                group,
            ),
            _top_ranked_items(
                pooled_limits,
                _pool_rankings(ranked, pooled_limits, shared, group, item),
                ["_pool"],
            ),
        )
    else:
        candidates = _top_ranked_items(rank_limits, ranked, group)
    missing_items = candidates.join(holdings, [*member_keys, item], "left_anti")
    return top_k(missing_items, member_keys, ["rank"], k).select(
        *member_keys, "place", item, "holders"
    )


def _top_ranked_items(
    rank_limits: DataFrame, ranked: DataFrame, by: list[str]
) -> DataFrame:
    return skew_join(explode_range(rank_limits, "rank", "depth"), ranked, [*by, "rank"])


def _pool_rankings(
    ranked: DataFrame,
    pooled_limits: DataFrame,
    shared: SharedItems,
    group: list[str],
    item: str,
) -> DataFrame:
    """Rank the items missing from each pool, up to the largest rank limit among its members."""
    rank_limits = tally(
        ["_pool", *group],
        pooled_limits.groupBy("_pool", *group).agg(F.max("depth").alias("depth")),
        shared.items.select("_pool", *group, lit(1).alias("depth")),
    )
    missing_items = _top_ranked_items(rank_limits, ranked, group).join(
        shared.items, ["_pool", item], "left_anti"
    )
    missing_items = missing_items.select(
        "_pool", item, "holders", col("rank").alias("rank_in_group")
    )
    return (
        partition_by_order(missing_items, "_pool", "rank_in_group")
        .position("rank")
        .rows
    )
