"""Content-based row keys for tables whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, explode, lit, struct, xxhash64

from cohortmill.operators.aggregates import NUMBERS_PER_CHUNK, explode_range, top_k
from cohortmill.operators.joins import salted_join
from cohortmill.storage import materialize


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key that rows share only if both their id and content match."""
    digest = xxhash64(
        *content_columns, *[col(name).isNull() for name in content_columns]
    )
    # Match the type read back from Parquet; a cast in a later join would cost a second shuffle.
    return struct(id_column, digest).cast("struct<id: long, digest: long>")


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``doc`` struct alongside its ``key`` to avoid column name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("doc"))


def select_rows_by_key(docs: DataFrame, key: Column, selection: DataFrame) -> DataFrame:
    """Return one matching row of ``docs`` per ``key`` in ``selection``, repeated ``copies`` times.

    If any copy count is very high, replication is distributed over tasks at the cost of a shuffle.
    """
    selection = materialize(selection.where(col("copies") > 0), "wanted")
    joined = _deduplicate_by_key(docs, key).join(selection, "key")
    if not selection.where(col("copies") > NUMBERS_PER_CHUNK).isEmpty():
        return explode_range(joined, "copy", "copies").select("doc.*")
    repeat_expr = explode(array_repeat(lit(0), col("copies").cast("int")))
    return joined.select("doc", repeat_expr).select("doc.*")


def select_rows_in_order(
    docs: DataFrame, key: Column, selection: DataFrame
) -> DataFrame:
    """Look up one row of ``docs`` by ``key`` for each ``selection`` row, ordered by ``position``.

    If any key is very frequent, replication is distributed over tasks at the cost of a shuffle.
    """
    selection = materialize(selection, "wanted")
    deduped = _deduplicate_by_key(docs, key)
    hot_keys = selection.groupBy("key").count().where(col("count") > NUMBERS_PER_CHUNK)
    joined = (
        selection.join(deduped, "key")
        if hot_keys.isEmpty()
        else salted_join(selection, deduped, "key")
    )
    return joined.select("position", "doc").orderBy("position").select("doc.*")


def _deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    return top_k(pack_rows(docs, key), "key", [col("key.digest")], 1)
