"""Exactly-once archiving of the listing change stream to a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, count_distinct, count_if
from pyspark.sql.types import StructType

from cohortmill.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    partition_values,
    report_date,
)
from cohortmill.schemas import SCHEMAS
from cohortmill.sinks.datasets import (
    date_partitioned_schema,
    read_dataset,
    read_date_partitions,
    write_dataset,
)
from cohortmill.sources.tables import Source
from cohortmill.storage import new_scratch_path
from cohortmill.streaming.base import StreamingJob, read_stream

ARCHIVE_SCHEMA = StructType([*SCHEMAS["listing_change"], *date_partitioned_schema()])


class ChangeArchive(StreamingJob):
    """Appends new changes to the archive, partitioned by the reporting date of their event time.

    Duplicates of a change share a date, so each batch reads only the partitions it writes to.
    The archive is the only state; deduplicating against it handles redeliveries and batch replays.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.withColumns(partition_values(report_date("changed_at")))
        # Safe to collect: the list is bounded by the number of distinct dates.
        dates = changes.agg(collect_set("date")).first()[0]
        archived = read_date_partitions(
            self.spark, f"{self.folder}/archive", ARCHIVE_SCHEMA, dates
        )
        new_changes = changes.dropDuplicates(["change_id"]).join(
            archived, "change_id", "left_anti"
        )
        write_dataset(
            new_changes, f"{self.folder}/archive", ARCHIVE_SCHEMA, mode="append"
        )

    def result(self) -> DataFrame:
        return read_dataset(self.spark, f"{self.folder}/archive", ARCHIVE_SCHEMA)


def stream_change_archive(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Archive the listing changes in ``source`` and summarise the archive by day and operation."""
    job = ChangeArchive(spark, target or new_scratch_path(spark, "live-archive"))
    is_late = micros_between("changed_at", "received_at") > MICROS_PER_HOUR
    return (
        job.catch_up(read_stream(spark, source, "listing_change"))
        .groupBy("date", "op")
        .agg(
            count("*").alias("changes"),
            count_distinct("listing_id").alias("listings"),
            count_if(is_late).alias("late_changes"),
        )
    )
