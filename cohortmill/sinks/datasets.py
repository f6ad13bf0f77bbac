"""Partitioned Snappy Parquet datasets."""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import DataType, StructType

from cohortmill.schemas import (
    BIGINT,
    DATE,
    conform_to_schema,
    create_empty_df,
    build_schema,
)
from cohortmill.storage import exists

DATE_PARTITIONS = ("year", "month", "date")

# Maps each write mode to Spark's save mode and partition overwrite mode.
WRITE_MODES = {
    "append": ("append", "static"),
    "overwrite": ("overwrite", "static"),
    "overwrite_partitions": ("overwrite", "dynamic"),
}


def date_partitioned_schema(**columns: DataType) -> StructType:
    """Build a schema of the given columns followed by the three date partition columns."""
    return build_schema(**columns, year=BIGINT, month=BIGINT, date=DATE)


def write_dataset(
    rows: DataFrame,
    path: str,
    schema: StructType,
    mode: str = "overwrite_partitions",
    partition_by: Sequence[str] = DATE_PARTITIONS,
    *,
    rebalance: bool = True,
    rows_per_file: int | None = None,
) -> None:
    """Write ``rows`` as partitioned Parquet conforming to ``schema``.

    ``append`` adds the rows, ``overwrite`` replaces the whole dataset and ``overwrite_partitions``
    replaces only the partitions that receive rows. The mode is set on the writer, so the session
    config is neither used nor modified. Rebalancing writes a small partition as one file and
    splits a large one across tasks; it can be skipped when writing a single partition.
    """
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; choose from {sorted(WRITE_MODES)}"
        )
    save_mode, overwrite_mode = WRITE_MODES[mode]
    rows = conform_to_schema(rows, schema)
    if rebalance:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode(save_mode).option("partitionOverwriteMode", overwrite_mode)
    # Hadoop commits every finished task under the application attempt ID. With the default of 0,
    # an append would also commit leftover output from a crashed write, duplicating its rows.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    if rows_per_file:
        writer.option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy(*partition_by).parquet(path, compression="snappy")


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset's declared data and partition columns; return no rows if it does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_date_partitions(
    spark: SparkSession, path: str, schema: StructType, days: Iterable[dt.date]
) -> DataFrame:
    """Read the given date partitions without listing files in the rest of the dataset."""
    partition_paths = [
        f"{path}/year={day.year}/month={day.month}/date={day}" for day in days
    ]
    existing_paths = [folder for folder in partition_paths if exists(spark, folder)]
    if not existing_paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*existing_paths)


def partition_totals(dataset: DataFrame, **totals: Column) -> DataFrame:
    """Compute control totals per date partition: ``row_count`` plus any given aggregates."""
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    return dataset.groupBy(*DATE_PARTITIONS).agg(
        count("*").alias("row_count"), *agg_exprs
    )
