"""Detect multi-day token outages in the token change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from cohortmill.functions.business import is_delete
from cohortmill.functions.dates import MICROS_PER_HOUR, micros_between
from cohortmill.functions.numbers import is_true
from cohortmill.operators.aggregates import scalar_aggregate, union_by_name, tally
from cohortmill.operators.joins import skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.schemas import BIGINT, TEXT, UTC_TIME, build_schema
from cohortmill.sinks.versions import build_pruning_filter
from cohortmill.sources.tables import Source
from cohortmill.storage import new_scratch_path
from cohortmill.streaming.base import StreamingJob, read_stream

MIN_OUTAGE_MICROS = 72 * MICROS_PER_HOUR


class TokenOutages(StreamingJob):
    """Tracks downtime intervals of at least three days and their outcomes.

    A late change may split or extend an interval, so each batch recomputes the intervals of the
    affected tokens and logs retractions and additions. Open intervals stay in the state regardless
    of duration, because they can become outages without any further change to the token.
    """

    CHANGE = build_schema(
        token_id=BIGINT, changed_at=UTC_TIME, change_id=BIGINT, state=TEXT
    )
    OUTAGE = build_schema(
        token_id=BIGINT, down_at=UTC_TIME, ended_at=UTC_TIME, outcome=TEXT
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        entry_schema = StructType([*self.OUTAGE, *build_schema(step=BIGINT)])
        self._changes = self._log(
            "changes", self.CHANGE, "token_id", lambda df: df.distinct()
        )
        self._runs = self._log("runs", entry_schema, "token_id", self._net_entries)
        self._clock = self._table("clock", build_schema(changed_at=UTC_TIME))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = (
            when(is_delete(), "deleted")
            .when(col("status"), "restored")
            .when(~col("status"), "down")
            .otherwise("unknown")
        )
        changes = batch_df.select(
            "token_id", "changed_at", "change_id", state.alias("state")
        )
        self._changes.append(batch_id, changes.distinct())
        key_filter = build_pruning_filter(batch_df, "token_id")
        keys = batch_df.select("token_id").distinct()
        history, stored = (
            skew_join(entries.where(key_filter), keys, "token_id", "left_semi")
            for entries in (
                self._changes.entries(batch_id + 1),
                self._runs.entries(batch_id),
            )
        )
        is_short = micros_between("down_at", "ended_at") < MIN_OUTAGE_MICROS
        recomputed = _find_downtime_intervals(history.distinct()).where(
            ~is_true(is_short)
        )
        deltas = union_by_name(
            recomputed.withColumn("step", lit(1)),
            stored.withColumn("step", -col("step")),
        )
        self._runs.append(batch_id, self._net_entries(deltas))
        event_times = union_by_name(
            self._clock.before(batch_id), batch_df.select("changed_at")
        )
        self._clock.write(
            batch_id, event_times.agg(F.max("changed_at").alias("changed_at"))
        )

    def result(self) -> DataFrame:
        latest_ids = self._clock.versions()[-1:]
        intervals = self._net_entries(
            self._runs.entries(max(latest_ids, default=-1) + 1)
        ).drop("step")
        end = coalesce(
            "ended_at",
            scalar_aggregate(self._clock.read(*latest_ids), F.max("changed_at")),
        )
        return intervals.where(micros_between("down_at", end) >= MIN_OUTAGE_MICROS)

    def _net_entries(self, entries: DataFrame) -> DataFrame:
        return tally(self.OUTAGE.names, entries).where(col("step") != 0)


def stream_token_outages(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Process available token changes in ``source`` and return the outages."""
    job = TokenOutages(spark, target or new_scratch_path(spark, "live-outages"))
    return job.catch_up(read_stream(spark, source, "token_change"))


def _find_downtime_intervals(changes: DataFrame) -> DataFrame:
    """Merge consecutive ``down`` changes into intervals, with the next change's time and state."""
    is_down = col("state") == "down"
    return (
        partition_by_order(changes, "token_id", ["changed_at", "change_id"])
        .previous("was_down", is_down)
        .where(is_down != is_true("was_down"))
        .following("end", struct("changed_at", "state"))
        .rows.where(is_down)
        .select(
            "token_id",
            col("changed_at").alias("down_at"),
            col("end.changed_at").alias("ended_at"),
            coalesce("end.state", lit("open")).alias("outcome"),
        )
    )
