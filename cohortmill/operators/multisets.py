"""Joins with high fan-out caused by duplicate keys and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from cohortmill.operators.aggregates import explode_range, union_by_name
from cohortmill.operators.joins import blocked_join, skew_join


def multiset_join(
    key: str,
    first: DataFrame,
    *others: DataFrame,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Chain ``inner`` or ``left`` joins on one key, balancing tasks by output size.

    Duplicate rows are collapsed into one row with a count and joined in blocks. The duplicates are
    restored in chunks at the end, so no single task builds a hot key's full Cartesian product.
    """

    def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
        # Struct fields are compared with null-safe equality.
        join_key = struct(key) if nulls_match else col(key)
        return (
            df.groupBy(*df.columns)
            .agg(count("*").alias(count_col))
            .withColumn("_on", join_key)
        )

    joined = count_duplicates(first, "_rows")
    for other in others:
        right = count_duplicates(other, "_partners").drop(key)
        matched = blocked_join(joined, right, "_on")
        parts = [
            matched.withColumn("_rows", col("_rows") * col("_partners")).drop(
                "_partners"
            )
        ]
        if how == "left":
            parts.append(
                skew_join(joined, right.select("_on").distinct(), "_on", "left_anti")
            )
        joined = union_by_name(*parts)
    return explode_range(joined, "_copy", "_rows").drop("_on", "_rows", "_copy")
