"""Many-to-many joins from owners to the items in their sets, where large sets have many owners.

For example, clients own tokens, and tokens have products. If one invalid token id appears in many
rows of both tables, the join output is quadratic, although per-client counts and top items are
not. To avoid this, owners with the same hot (*crowded*) sets are grouped into a *pool*, whose items
are aggregated once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc, lit, struct

from cohortmill.functions.numbers import zero_if_null
from cohortmill.operators.aggregates import union_by_name, tally, top_k
from cohortmill.operators.joins import Keys, blocked_join, normalize_keys, skew_join
from cohortmill.operators.sets import set_fingerprint
from cohortmill.storage import materialize

# Also caps the join fan-out factor of any set that is not pooled.
POOLING_THRESHOLD = 100


def crowded_sets(
    set_id: str, *dfs: DataFrame, crowd: int = POOLING_THRESHOLD
) -> DataFrame | None:
    """Return the set ids with more than ``crowd`` rows in every input, or None if there are none.

    Inputs are scanned in order until no candidate ids remain, so pass the smallest first.
    """
    hot_sets = None
    for df in dfs:
        counts = df.dropna(subset=set_id).groupBy(set_id).count()
        ids = counts.where(col("count") > crowd).select(set_id)
        hot_sets = materialize(
            ids.join(hot_sets, set_id) if hot_sets else ids, "crowded"
        )
        if hot_sets.isEmpty():
            return None
    return hot_sets


@dataclass(frozen=True)
class Pools:
    """Groups of owners that have identical rows for hot sets.

    ``members`` maps each pooled owner to its ``_pool``. ``sets`` holds each pool's deduplicated
    rows without the owner columns. ``rest`` holds the rows for all other sets.
    """

    members: DataFrame
    sets: DataFrame
    rest: DataFrame

    @classmethod
    def of(cls, df: DataFrame, owner_keys: Keys, hot_sets: DataFrame) -> Pools:
        """Build pools from distinct rows of owner keys, a set id and any additional columns."""
        owner_keys, (set_id,) = normalize_keys(owner_keys), hot_sets.columns
        entry_cols = [name for name in df.columns if name not in owner_keys]
        pooled = skew_join(df, hot_sets, set_id, "left_semi")
        members = materialize(
            pooled.groupBy(*owner_keys).agg(set_fingerprint(*entry_cols).alias("_pool"))
        )
        sets = (
            skew_join(pooled, members, owner_keys, nulls_match=True)
            .drop(*owner_keys)
            .distinct()
        )
        return cls(members, sets, skew_join(df, hot_sets, set_id, "left_anti"))


def build_owned_items(
    owners: DataFrame, members: DataFrame, crowd: int = POOLING_THRESHOLD
) -> OwnedItems:
    """Join ``owners`` to ``members``, pooling sets with more than ``crowd`` rows on both sides.

    ``owners`` contains distinct (set id, owner) rows. ``members`` contains the set id, an item and
    at least one numeric measure, in that order. Results are exact for any value of ``crowd``.
    """
    hot_sets = crowded_sets(members.columns[0], owners, members, crowd=crowd)
    return (
        _PooledItems(owners, members, hot_sets)
        if hot_sets
        else OwnedItems(owners, members)
    )


class OwnedItems:
    """Measures summed per owner and item. Create instances with :func:`build_owned_items`."""

    def __init__(self, owners: DataFrame, members: DataFrame) -> None:
        self._set_id, self._item, *self._measures = members.columns
        (self._owner,) = set(owners.columns) - {self._set_id}
        self._members = tally([self._set_id, self._item], members)
        self._joined = skew_join(self._members, owners, self._set_id).drop(self._set_id)

    def pairs(self, *facts: DataFrame) -> DataFrame:
        """Sum the measures and the columns of ``facts`` per (owner, item) pair.

        The sums are exact and cover at least the pairs present in ``facts``.
        """
        return tally([self._owner, self._item], self._joined, *facts)

    def left_out(self, pairs: DataFrame, count_col: str) -> list[DataFrame]:
        """Return partial counts that sum to each owner's number of items missing from ``pairs``."""
        return []

    def item_counts(self, count_col: str) -> DataFrame:
        """Return partial counts that sum to each owner's number of distinct items."""
        pairs = self.pairs()
        return union_by_name(
            pairs.select(self._owner, lit(1).alias(count_col)),
            *self.left_out(pairs, count_col),
        )

    def top_items(self, measure: str, k: int) -> DataFrame:
        """Return each owner's top ``k`` items by total ``measure``, which must be non-negative."""
        order_by = [desc(measure), asc(self._item)]
        return top_k(
            self.pairs(*self._contenders(order_by, k)), self._owner, order_by, k
        )

    def _contenders(self, order_by: list[Column], k: int) -> list[DataFrame]:
        return []


class _PooledItems(OwnedItems):
    """Variant that aggregates each pool once and joins the totals back to its owners."""

    def __init__(
        self, owners: DataFrame, members: DataFrame, hot_sets: DataFrame
    ) -> None:
        pools = Pools.of(owners, owners.drop(*hot_sets.columns).columns, hot_sets)
        super().__init__(pools.rest, members)
        self._pools = pools.members
        pool_items = blocked_join(pools.sets, self._members, self._set_id).drop(
            self._set_id
        )
        self._pooled = materialize(tally(["_pool", self._item], pool_items), "pooled")

    def pairs(self, *facts: DataFrame) -> DataFrame:
        unpooled_totals = super().pairs(*facts)
        sums = {
            name: col(name) + zero_if_null(f"_pooled.{name}") for name in self._measures
        }
        return (
            self._looked_up(unpooled_totals, "left")
            .withColumns(sums)
            .select(*unpooled_totals.columns)
        )

    def left_out(self, pairs: DataFrame, count_col: str) -> list[DataFrame]:
        pool_sizes = self._pooled.groupBy("_pool").agg(count("*").alias(count_col))
        return [
            skew_join(self._pools, pool_sizes, "_pool").drop("_pool"),
            self._looked_up(pairs, "inner").select(
                self._owner, lit(-1).alias(count_col)
            ),
        ]

    def _contenders(self, order_by: list[Column], k: int) -> list[DataFrame]:
        """Return each pool's top ``k`` items as candidates for its owners.

        An item owned only through a pool can be in an owner's top ``k`` only if it is also in the
        pool's top ``k``.
        """
        candidates = skew_join(
            self._pools, top_k(self._pooled, "_pool", order_by, k), "_pool"
        )
        return [candidates.select(self._owner, self._item)]

    def _looked_up(self, pairs: DataFrame, how: str) -> DataFrame:
        pool_totals = self._pooled.select(
            "_pool", self._item, struct(*self._measures).alias("_pooled")
        )
        with_pool = skew_join(pairs, self._pools, self._owner, how, nulls_match=True)
        return skew_join(with_pool, pool_totals, ["_pool", self._item], how)
