"""Correlate the token and listing change streams to check whether new tokens import listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    lit,
    make_dt_interval,
    struct,
    when,
)

from cohortmill.functions.dates import epoch_micros
from cohortmill.operators.aggregates import union_by_name, tally
from cohortmill.operators.joins import skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.schemas import BIGINT, UTC_TIME, build_schema
from cohortmill.sources.tables import Source
from cohortmill.storage import new_scratch_path
from cohortmill.streaming.base import StreamingJob, read_stream

SYNC_HOURS = 24


class FirstListingSync(StreamingJob):
    """Counts the listings that each token imports within a day of connecting.

    Consumes the output of :func:`union_insert_events`. A stream-stream join would pair every
    connection of a hot token with every one of its imports. Instead, each batch runs a sweep line
    over only its own tokens' events, limited to within a day of their time range in the batch.
    """

    EVENT = build_schema(
        token_id=BIGINT, changed_at=UTC_TIME, change_id=BIGINT, listing_id=BIGINT
    )
    SYNC = build_schema(
        change_id=BIGINT,
        token_id=BIGINT,
        connected_at=UTC_TIME,
        listings=BIGINT,
        first_listing_at=UTC_TIME,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._events = self._log(
            "events", self.EVENT, "token_id", lambda df: df.distinct()
        )
        self._syncs = self._log(
            "syncs", self.SYNC, "token_id", _select_most_complete_syncs
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        time_bounds = batch_df.groupBy("token_id").agg(
            (F.min("changed_at") - _sync_window()).alias("earliest"),
            (F.max("changed_at") + _sync_window()).alias("latest"),
        )
        stored_events = self._events.near(batch_df, batch_id)
        history = skew_join(stored_events, time_bounds, "token_id").where(
            col("changed_at").between(col("earliest"), col("latest"))
        )
        self._syncs.append(
            batch_id, _syncs(union_by_name(batch_df, history.select(*batch_df.columns)))
        )
        self._events.append(batch_id, batch_df.distinct())

    def result(self) -> DataFrame:
        return _select_most_complete_syncs(self._syncs.entries())


def union_insert_events(
    token_changes: DataFrame, listing_changes: DataFrame
) -> DataFrame:
    """Union both feeds' inserts. Connections set ``change_id`` and imports set ``listing_id``."""
    is_insert = (col("op") == "insert") & col("token_id").isNotNull()
    return union_by_name(
        token_changes.where(is_insert).select("token_id", "changed_at", "change_id"),
        listing_changes.where(is_insert).select("token_id", "changed_at", "listing_id"),
    )


def stream_first_listing_sync(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Process both change feeds in ``source`` and return first-day sync metrics per connection."""
    job = FirstListingSync(spark, target or new_scratch_path(spark, "live-syncs"))
    feeds = [
        read_stream(spark, source, feed) for feed in ("token_change", "listing_change")
    ]
    return job.catch_up(union_insert_events(*feeds))


def _sync_window() -> Column:
    return make_dt_interval(hours=lit(SYNC_HOURS))


def _syncs(events: DataFrame) -> DataFrame:
    """Count listings per connection with a reverse-time sweep line, avoiding a range join.

    In reverse time order, a listing's interval opens at an import and closes a day earlier, unless
    an earlier import of the same listing extends it.
    """
    imports = events.where(col("listing_id").isNotNull())
    # A listing's imports on one date are within a day of each other, so only the first and last
    # are needed. This limits each window partition below to one row per date.
    daily_spans = imports.groupBy(
        "token_id", "listing_id", col("changed_at").cast("date")
    ).agg(F.min("changed_at").alias("first"), F.max("changed_at").alias("last"))
    prev_import = lag("last").over(
        Window.partitionBy("token_id", "listing_id").orderBy("first")
    )
    cutoff = col("first") - _sync_window() - expr("INTERVAL 1 MICROSECOND")
    spans = daily_spans.withColumn("leaves", greatest(cutoff, prev_import))
    sweep_events = union_by_name(
        spans.select("token_id", col("last").alias("changed_at"), lit(1).alias("step")),
        spans.select(
            "token_id", col("leaves").alias("changed_at"), lit(-1).alias("step")
        ),
        imports.select("token_id", "changed_at", lit(1).alias("imports")),
        events.where(col("change_id").isNotNull()).drop("listing_id"),
    )
    # On timestamp ties, boundary and import events (null change_id) sort before connections.
    timeline = tally(["token_id", "changed_at", "change_id"], sweep_events).withColumn(
        "latest_first", -epoch_micros("changed_at")
    )
    nearest_import = when(col("imports") > 0, struct("latest_first", "changed_at"))
    return (
        partition_by_order(timeline, "token_id", ["latest_first", "change_id"])
        .running_sum("listings", "step")
        .running_max("next", nearest_import)
        .rows.where(col("change_id").isNotNull())
        .withColumn("connected_at", col("changed_at"))
        .withColumn(
            "first_listing_at", when(col("listings") > 0, col("next.changed_at"))
        )
    )


def _select_most_complete_syncs(entries: DataFrame) -> DataFrame:
    """Return the highest listing count and earliest import time for each connection.

    Additional events can only add listings, so partial results are always superseded.
    """
    return entries.groupBy("change_id", "token_id", "connected_at").agg(
        F.max("listings").alias("listings"),
        F.min("first_listing_at").alias("first_listing_at"),
    )
