"""Equi-joins that handle skewed keys.

Aggregate before joining wherever possible. Then choose a join based on the large side:

* raw table rows, including duplicates: :func:`salted_join`
* distinct rows from upstream steps: :func:`skew_join`
* few distinct rows with high fan-out: :func:`blocked_join`
* duplicate rows with high fan-out: :func:`cohortmill.operators.multisets.multiset_join`
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cohortmill.functions.numbers import ceil_div

Keys = str | Sequence[str]

PARTNERS_PER_BLOCK = 256
# Salt keys that account for at least 1/N of the rows. This also caps the number of hot keys at N.
HOT_KEY_ONE_IN = 50


def normalize_keys(keys: Keys) -> list[str]:
    """Convert a column name or a sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark skips skew join optimization when one side is already partitioned by the join key (as any
    pre-aggregated side is), or when the next aggregation could reuse the join's partitioning.
    Adding the key's hash as a temporary join column prevents both cases. A side that turns out to
    be small at runtime is still broadcast.

    An inner join may have hot keys on both sides. For ``left``, ``left_semi`` and ``left_anti``
    only the left side can be split, so reduce the right side to one row per key first.
    """
    keys = normalize_keys(on)
    for key in keys:
        if dict(left.dtypes)[key] != dict(right.dtypes)[key]:
            raise TypeError(f"join key {key} has different types on the two sides")
    if nulls_match:
        # Struct fields are compared with null-safe equality.
        key_struct = struct(*keys)
        left = left.withColumn("_key", key_struct)
        right = right.withColumn("_key", key_struct).drop(*keys)
        return skew_join(left, right, "_key", how).drop("_key")
    key_hash = F.hash(*keys)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`skew_join` after salting the hot keys of ``df``, detected by row count.

    AQE measures compressed bytes, so it misses skew caused by many identical rows. A
    frequent-items sketch finds these keys in one scan of the key columns, without a shuffle. Hot
    rows are salted by input partition id, and ``lookup`` rows are replicated only for hot keys.
    Pass ``keys_from`` to detect hot keys on a DataFrame with the same keys that is cheaper to scan.
    """
    keys = normalize_keys(on)
    key_hash = F.hash(*keys)
    hot_hashes = _frequent_values(df if keys_from is None else keys_from, key_hash)
    if not hot_hashes:
        return skew_join(df, lookup, keys, how, nulls_match=nulls_match)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(key_hash.isin(hot_hashes), num_partitions).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return skew_join(
        salted, replicated, [*keys, "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


def blocked_join(
    left: DataFrame, right: DataFrame, on: Keys, block_size: int = PARTNERS_PER_BLOCK
) -> DataFrame:
    """Run an inner join that spreads keys with high fan-out across tasks.

    AQE only considers input size and would process such a key in a single task. Each key's right
    rows, which should be distinct, are salted into blocks of about ``block_size``, and each left
    row is replicated to every block for its key.
    """
    keys = normalize_keys(on)
    block_counts = right.groupBy(*keys).agg(
        ceil_div(count("*"), block_size).alias("_blocks")
    )
    block_id = pmod(xxhash64(*right.columns), col("_blocks"))
    all_block_ids = explode(sequence(lit(0), col("_blocks") - 1))
    salted = (
        skew_join(right, block_counts, keys)
        .withColumn("_block", block_id)
        .drop("_blocks")
    )
    replicated = (
        skew_join(left, block_counts, keys)
        .withColumn("_block", all_block_ids)
        .drop("_blocks")
    )
    return skew_join(replicated, salted.hint("shuffle_hash"), [*keys, "_block"]).drop(
        "_block"
    )


def has_hot_key(df: DataFrame, on: Keys) -> Column:
    """Return a predicate matching rows whose key accounts for a large share of ``df``."""
    key_hash = F.hash(*normalize_keys(on))
    return key_hash.isin(_frequent_values(df, key_hash))


def _frequent_values(df: DataFrame, value: Column) -> list:
    top_values = call_function(
        "approx_top_k", value, lit(HOT_KEY_ONE_IN), lit(20 * HOT_KEY_ONE_IN)
    )
    estimates, total = df.agg(top_values, count("*")).first()
    return [item for item, estimate in estimates if estimate * HOT_KEY_ONE_IN >= total]
