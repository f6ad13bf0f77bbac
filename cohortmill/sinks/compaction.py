"""Compaction of the small files that daily appends create in a lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct
from pyspark.sql.types import StructType

from cohortmill.functions.numbers import ceil_div
from cohortmill.operators.ordered import partition_by_order
from cohortmill.schemas import BIGINT, build_schema
from cohortmill.sinks.datasets import write_dataset
from cohortmill.sinks.lake import Lake
from cohortmill.sinks.versions import VersionedTable
from cohortmill.storage import is_complete, mark_complete, materialize


def get_partition_file_stats(lake: Lake, table: str) -> DataFrame:
    """Return each partition's non-empty file count, row count and maximum rows per file."""
    partition_cols = lake.partition_columns(table)
    file_row_counts = (
        lake.read(table).groupBy(*partition_cols, col("_metadata.file_path")).count()
    )
    return file_row_counts.groupBy(*partition_cols).agg(
        count("*").alias("files"),
        F.sum("count").alias("row_count"),
        F.max("count").alias("largest"),
    )


def compact(lake: Lake, table: str, rows_per_file: int) -> None:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows.

    Already compacted partitions are skipped. The rest are staged in full and then overwritten from
    the staged copy. The overwrite is idempotent, so an interrupted run loses no data and the next
    call completes it. No other writer may modify the table until a call has returned.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    schema = lake.read(table).schema
    partition_cols = lake.partition_columns(table)
    folder = lake.location(f"compaction/{table}")
    staging_schema = StructType([*schema, *build_schema(_file=BIGINT)])
    staging_table = VersionedTable(lake.spark, f"{folder}/copies", staging_schema)

    def overwrite_partitions(version: int) -> None:
        if not is_complete(lake.spark, marker_path := f"{folder}/done/{version}"):
            staged_df = staging_table.read(version).repartition(
                *partition_cols, "_file"
            )
            write_options = {
                "partition_by": partition_cols,
                "rebalance": False,
                "rows_per_file": rows_per_file,
            }
            write_dataset(staged_df, lake.location(table), schema, **write_options)
            mark_complete(lake.spark, marker_path)

    existing_versions = staging_table.versions()
    for version in existing_versions[-1:]:
        overwrite_partitions(version)
    lake.register(table, schema)

    has_excess_files = col("files") > ceil_div("row_count", rows_per_file)
    target_partitions = get_partition_file_stats(lake, table).where(
        has_excess_files | (col("largest") > rows_per_file)
    )
    target_partitions = materialize(
        target_partitions.select(struct(*partition_cols).alias("_untidy")), "partitions"
    )
    if target_partitions.isEmpty():
        return
    row_position = struct("_metadata.file_path", "_metadata.row_index").alias("_place")
    # Safe to broadcast: one row per partition, and the catalog already holds the full list.
    join_condition = struct(*partition_cols) == col("_untidy")
    df = (
        lake.read(table)
        .select("*", row_position)
        .join(broadcast(target_partitions), join_condition, "left_semi")
    )
    numbered_df = (
        partition_by_order(df, partition_cols, "_place").position("_number").rows
    )
    staging_table.write(
        len(existing_versions),
        numbered_df.withColumn("_file", ceil_div("_number", rows_per_file)),
    )
    overwrite_partitions(len(existing_versions))
    lake.register(table, schema)
