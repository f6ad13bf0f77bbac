"""Drift detection between two copies of a table that may have duplicate keys and rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, explode, least, lit, when

from cohortmill.operators.aggregates import tally
from cohortmill.operators.joins import skew_join
from cohortmill.storage import materialize


def find_drifted_keys(
    mirror: DataFrame, extract: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ as multisets, using null-safe equality on keys and values.

    ``drift`` is ``missing`` if the key is absent from the mirror, ``extra`` if it is absent from the
    extract, ``repeats`` if only duplicate counts differ, and ``changed`` otherwise. For changed
    keys, ``changed_columns`` lists the columns whose distinct values differ. The values themselves
    are not reported, and the comparison uses counts rather than collecting each key's rows.
    """
    row_counts = tally(
        [key, *value_cols],
        mirror.select(key, *value_cols, lit(1).alias("mirror_rows")),
        extract.select(key, *value_cols, lit(1).alias("extract_rows")),
    )
    is_unmatched = least("mirror_rows", "extract_rows") == 0
    drift_type = (
        when(F.sum("mirror_rows") == 0, "missing")
        .when(F.sum("extract_rows") == 0, "extra")
        .when(bool_or(is_unmatched), "changed")
        .when(bool_or(col("mirror_rows") != col("extract_rows")), "repeats")
    )
    totals = [F.sum(name).alias(name) for name in ("mirror_rows", "extract_rows")]
    key_summary = row_counts.groupBy(key).agg(drift_type.alias("drift"), *totals)
    drifted_keys = materialize(key_summary.where(col("drift").isNotNull()), "drifted")

    # Explode each row of a changed key into one row per value column, nulling out the others.
    changed_keys = drifted_keys.where(col("drift") == "changed")
    column_values = (
        skew_join(row_counts, changed_keys, key, "left_semi", nulls_match=True)
        .withColumn("_column", explode(lit(list(value_cols))))
        .withColumns(
            {name: when(col("_column") == name, col(name)) for name in value_cols}
        )
    )
    diff_exprs = [
        F.max(when(is_unmatched & (col("_column") == name), name))
        for name in value_cols
    ]
    changed_columns = (
        tally([key, "_column", *value_cols], column_values)
        .groupBy(key)
        .agg(concat_ws(",", *diff_exprs).alias("changed_columns"))
    )
    return skew_join(drifted_keys, changed_columns, key, "left", nulls_match=True)
