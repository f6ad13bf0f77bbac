"""Window calculations that scale to groups of any size.

A Spark window sorts each group in one task, which fails when one client or token accounts for a
large share of a table. This module range-partitions rows by group key and sort order into
similarly sized partitions (identified by ``_slice``), so a hot key spans many partitions. Windows
run within each partition, and the results are combined with a carry value from the key's other
partitions, computed from a summary of at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from cohortmill.functions.numbers import as_column, zero_if_null
from cohortmill.operators.joins import Keys, normalize_keys, skew_join
from cohortmill.storage import materialize


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned by :func:`partition_by_order`. Each method returns a new instance."""

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    has_many_slices: bool
    _stored: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by ``condition``; later calculations use only the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def position(self, output_col: str) -> OrderedRows:
        """Add a 1-based row number within each group."""
        return self.running_sum(output_col, lit(1))

    def running_sum(self, output_col: str, value: Column | str) -> OrderedRows:
        """Add the running sum of ``value``, including the current row; nulls count as 0."""
        local_result = zero_if_null(
            F.sum(value).over(self._window.rowsBetween(Window.unboundedPreceding, 0))
        )
        return self._scan(
            output_col,
            local_result,
            value,
            F.sum,
            lambda own, carry: own + zero_if_null(carry),
        )

    def running_max(
        self, output_col: str, value: Column | str, *, inclusive: bool = True
    ) -> OrderedRows:
        """Add the running maximum of non-null values, including the current row if ``inclusive``."""
        frame = self._window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        return self._scan(output_col, F.max(value).over(frame), value, F.max, greatest)

    def previous(self, output_col: str, value: Column | str) -> OrderedRows:
        """Add the previous row's ``value`` (lag); null for the first row of a group."""
        entry = self._entry(value)
        return self._scan(
            output_col, lag(entry).over(self._window), entry, F.max, _nearest_value
        )

    def following(self, output_col: str, value: Column | str) -> OrderedRows:
        """Add the next row's ``value`` (lead); null for the last row of a group."""
        entry = self._entry(value)
        local_result = lead(entry).over(self._window)
        return self._scan(
            output_col, local_result, entry, F.min, _nearest_value, direction=desc
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.keys).orderBy(*self.order)

    def _entry(self, value: Column | str) -> Column:
        return struct(
            struct(*self.order).alias("order"), as_column(value).alias("value")
        )

    def _scan(
        self,
        output_col: str,
        local_result: Column,
        value: Column | str,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = asc,
    ) -> OrderedRows:
        """Combine each partition-local result with an aggregate of the preceding partitions."""
        df = self.sliced.withColumn("_local", local_result)
        if self.has_many_slices:
            carries = self._carries(value, aggregate, direction)
            # Safe to broadcast: at most two rows per shuffle partition, regardless of input size.
            df = df.withColumn("_group", self._group).join(
                broadcast(carries), ["_slice", "_group"], "left"
            )
        else:
            df = df.withColumn("_carry", lit(None))
        result = combine(col("_local"), col("_carry")).alias(output_col)
        return replace(self, sliced=df.select(*self.sliced.columns, result))

    @property
    def _group(self) -> Column:
        return struct(*self.keys) if self.keys else lit(True)

    def _carries(
        self,
        value: Column | str,
        aggregate: Callable[[Column | str], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Compute carry values for the first and last group of each partition.

        Only these groups can cross a partition boundary.
        """
        df = self.sliced.withColumn("_group", self._group)
        # Read bounds from the materialized data so chained steps share one scan and one broadcast.
        boundary_groups = array(F.min(self._group), F.max(self._group))
        partition_bounds = self._stored.groupBy("_slice").agg(
            boundary_groups.alias("_ends")
        )
        totals = (
            df.join(broadcast(partition_bounds), "_slice")
            .where(array_contains("_ends", col("_group")))
            .groupBy("_slice", "_group")
            .agg(aggregate(value).alias("_total"))
        )
        group_window = Window.partitionBy("_group").orderBy(direction("_slice"))
        carry = aggregate("_total").over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return totals.select("_slice", "_group", carry.alias("_carry"))


def partition_by_order(rows: DataFrame, by: Keys, order_by: Keys) -> OrderedRows:
    """Range-partition ``rows`` for window calculations per ``by`` group; ``[]`` means one group.

    The sort order is ascending with nulls first, and should be unique within a group. Range bounds
    are sampled, so the result is materialized to keep partitions consistent across later steps.
    """
    keys = normalize_keys(by)
    order_by = normalize_keys(order_by)
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(partitioned, "slices")
    return OrderedRows(
        materialized, keys, order_by, len(materialized.inputFiles()) > 1, materialized
    )


def exact_quantiles(
    rows: DataFrame, by: Keys, value: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's ``size`` and, for each quantile q, the value at rank ceil(q * size).

    Nulls are excluded. Duplicate values are aggregated into counts before sorting.
    """
    keys = normalize_keys(by)
    histogram = partition_by_order(
        rows.dropna(subset=value).groupBy(*keys, value).count(), keys, value
    )
    sizes = histogram.rows.groupBy(*keys).agg(F.sum("count").alias("size"))
    ranked = skew_join(
        histogram.running_sum("so_far", "count").rows, sizes, keys, nulls_match=True
    )

    def compute_quantile(quantile: Fraction) -> Column:
        reaches_rank = (
            col("so_far") * quantile.denominator >= col("size") * quantile.numerator
        )
        return F.min(when(reaches_rank, col(value)))

    return ranked.groupBy(*keys, "size").agg(
        *[
            compute_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ]
    )


def _nearest_value(own: Column, carry: Column) -> Column:
    return coalesce(own, carry)["value"]
