"""Sessionize the listing change stream to show how sellers enter costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit
from pyspark.sql.types import StructType

from cohortmill.functions.business import is_costed
from cohortmill.functions.dates import MICROS_PER_HOUR, epoch_micros, micros_between
from cohortmill.functions.numbers import is_true, indicator
from cohortmill.operators.aggregates import union_by_name, tally
from cohortmill.schemas import BIGINT, UTC_TIME, build_schema
from cohortmill.sources.tables import Source
from cohortmill.storage import new_scratch_path
from cohortmill.streaming.base import StreamingJob, read_stream

SESSION_GAP_MICROS = MICROS_PER_HOUR // 2


class EditSessions(StreamingJob):
    """Groups each token's listing changes into sessions with gaps of at most 30 minutes.

    Spark's session windows would sort all of a hot token's changes in one task, and either drop
    late data or re-emit every session with each batch. Instead, each batch merges its changes with
    the affected tokens' stored sessions, retracting and replacing any that grow or merge.
    """

    SESSION = build_schema(
        token_id=BIGINT,
        session_start=UTC_TIME,
        session_end=UTC_TIME,
        changes=BIGINT,
        costed_changes=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        entry_schema = StructType([*self.SESSION, *build_schema(step=BIGINT)])
        self._bursts = self._table("bursts", self.SESSION)
        self._sessions = self._log(
            "sessions", entry_schema, "token_id", self._net_entries
        )
        self._seen = self._log(
            "seen", build_schema(change_id=BIGINT), "change_id", lambda df: df
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("token_id").isNotNull()).select(
            "change_id", "token_id", "changed_at", is_costed().alias("costed")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Redelivered changes are identical, so duplicates in a batch collapse before the shuffle.
        seen_ids = self._seen.near(batch_df, batch_id)
        new_changes = batch_df.distinct().join(seen_ids, "change_id", "left_anti")
        self._seen.append(batch_id, new_changes)
        self._bursts.write(batch_id, _bursts(new_changes))
        new_spans = self._bursts.read(batch_id)
        entries = self._sessions.near(new_spans, batch_id)
        affected_tokens = new_spans.select("token_id").distinct()
        stored = self._net_entries(
            entries.join(affected_tokens, "token_id", "left_semi")
        )
        merged = _merge_sessions(union_by_name(stored, new_spans)).withColumn(
            "step", lit(1)
        )
        deltas = self._net_entries(
            union_by_name(merged, stored.withColumn("step", lit(-1)))
        )
        self._sessions.append(batch_id, deltas)

    def result(self) -> DataFrame:
        return self._net_entries(self._sessions.entries()).drop("step")

    def _net_entries(self, entries: DataFrame) -> DataFrame:
        return tally(self.SESSION.names, entries).where(col("step") != 0)


def stream_listing_edit_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Process available listing changes in ``source`` and return each token's edit sessions."""
    job = EditSessions(spark, target or new_scratch_path(spark, "live-sessions"))
    return job.catch_up(read_stream(spark, source, "listing_change"))


def _bursts(changes: DataFrame) -> DataFrame:
    """Pre-aggregate changes into one span per token and 30-minute bucket.

    Changes in a bucket always share a session. Bucketing bounds a token's row count by its time
    range, even for hot tokens.
    """
    time_bucket = floor(epoch_micros("changed_at") / SESSION_GAP_MICROS)
    return changes.groupBy("token_id", time_bucket.alias("half_hour")).agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        count("*").alias("changes"),
        count_if("costed").alias("costed_changes"),
    )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each token's spans that are separated by no more than the session gap."""
    window = Window.partitionBy("token_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = is_true(
        micros_between(prev_max_end, "session_start") <= SESSION_GAP_MICROS
    )
    return (
        spans.withColumn("opens", indicator(~is_same_session))
        .withColumn("session", F.sum("opens").over(window))
        .groupBy("token_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("changes").alias("changes"),
            F.sum("costed_changes").alias("costed_changes"),
        )
        .drop("session")
    )
