"""Operators for combining and aggregating DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from cohortmill.operators.joins import Keys, has_hot_key, normalize_keys, skew_join
from cohortmill.storage import materialize

NUMBERS_PER_CHUNK = 4_096
ROWS_PER_TASK = 500_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tally(by: Keys, *facts: DataFrame) -> DataFrame:
    """Sum the numeric columns of several DataFrames per key, using 0 where one lacks the key.

    Equivalent to aggregating each DataFrame and full-outer-joining the results, in one shuffle.
    Map-side aggregation reduces a hot key to one row per task. Null keys form their own group.
    """
    keys = normalize_keys(by)
    df = union_by_name(*facts)
    sums = [
        expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


def aggregate_by_key(
    df: DataFrame,
    by: Keys,
    aggregate: Callable[[DataFrame], DataFrame],
    is_hot: Column | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition once by key and apply ``aggregate``, whose groups must not span keys.

    Map-side aggregation does not help keys with few rows, so only ``is_hot`` rows use it, to avoid
    skewed partitions. If ``is_hot`` is None, every key is treated as hot.
    """
    if is_hot is None:
        return aggregate(df)
    keys = normalize_keys(by)
    non_hot = df.where(~is_hot)
    repartitioned = (
        non_hot.repartition(num_partitions, *keys)
        if num_partitions
        else non_hot.repartition(*keys)
    )
    return union_by_name(aggregate(repartitioned), aggregate(df.where(is_hot)))


def high_cardinality_tally(by: Keys, *facts: DataFrame) -> DataFrame:
    """Run :func:`tally` on high-cardinality keys with bounded memory per task.

    A task holds an aggregation buffer per key. Spark sizes partitions by compressed bytes, and
    small counters compress so well that a task can get millions of keys, so size by rows instead.
    """
    df = materialize(union_by_name(*facts), "facts")
    return aggregate_by_key(
        df,
        by,
        lambda subset: tally(by, subset),
        has_hot_key(df, by),
        _estimate_partition_count(df),
    )


def _estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that uses all cores and averages at most ``ROWS_PER_TASK`` rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))


def with_group_totals(df: DataFrame, by: Keys, **totals: Column) -> DataFrame:
    """Join group aggregates onto each row. A window would put each group in a single partition."""
    keys = normalize_keys(by)
    group_totals = df.groupBy(*keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return skew_join(df, group_totals, keys, nulls_match=True)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over ``df`` as a scalar subquery for use in any other DataFrame."""
    return df.agg(aggregate).scalar()


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with distinct column names into one row."""
    combined = union_by_name(*dfs)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals or scalar expressions without a Python worker."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def top_k(df: DataFrame, by: Keys, order_by: list[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1 in a ``place`` column.

    Spark also applies this window group limit before the shuffle, so each task shuffles at most
    ``k`` rows of a hot group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*normalize_keys(by)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(col("place") <= k)


def explode_range(
    df: DataFrame, output_col: str, end_col: str, chunk_size: int = NUMBERS_PER_CHUNK
) -> DataFrame:
    """Explode each row over the range 1 to ``end_col``, splitting long ranges across tasks."""
    chunk_starts = explode(sequence(lit(1), col(end_col), lit(chunk_size)))
    chunks = (
        df.where(col(end_col) > 0).withColumn("_first", chunk_starts).hint("rebalance")
    )
    numbers = sequence("_first", least(col("_first") + (chunk_size - 1), col(end_col)))
    return chunks.withColumn(output_col, explode(numbers)).drop("_first")
