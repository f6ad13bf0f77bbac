"""Shared streaming infrastructure: feed readers, micro-batch execution and state management."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortmill.operators.aggregates import union_by_name
from cohortmill.schemas import SCHEMAS, conform_to_schema
from cohortmill.sinks.versions import VersionedTable, build_pruning_filter
from cohortmill.sources.tables import Source, table_location

StateReducer = Callable[[DataFrame], DataFrame]

BATCH_BYTES_PER_CORE = 512 * 2**20
BATCHES_BETWEEN_COMPACTIONS = 32


def read_stream(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table's existing and future files as a stream with the declared schema.

    A backlog is processed in micro-batches sized in proportion to the cluster's parallelism.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    parent, _, name = table_location(spark, source, table).rpartition("/")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(f"{parent}/{{{name}}}")


class StreamingJob(ABC):
    """Base class for jobs that store their offsets, state and result under a shared ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. A job reads state
    only from earlier batches and writes under the current ID, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark's streaming operators and state store support."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the state and publish the updated result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: StructType, key: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _log(
        self, name: str, schema: StructType, key: str, fold: StateReducer
    ) -> StateLog:
        return StateLog(self._table(name, schema, key), fold)


class StateLog:
    """An append-only state log that keeps write volume proportional to batch size.

    ``fold`` reduces any sequence of entries to its equivalent state. Periodic compaction writes
    the full reduced state, and readers start from the latest compaction. Entries are clustered by
    key, so filtering on a batch's keys keeps read volume proportional to batch size too.
    """

    def __init__(self, table: VersionedTable, fold: StateReducer) -> None:
        self._table = table
        self.fold = fold

    def entries(self, before: int | None = None) -> DataFrame:
        """Return the unreduced entries, optionally limited to batch IDs below ``before``."""
        if before is None:
            before = max(self._table.versions(), default=-1) + 1
        compactions = range(0, before, BATCHES_BETWEEN_COMPACTIONS)
        return self._table.read(*range(max(compactions, default=0), before))

    def near(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Read entries preceding batch ``before``, pruned to pages that may match ``batch_df``."""
        entries = self.entries(before)
        return (
            entries.where(build_pruning_filter(batch_df, self._table.key))
            if before
            else entries
        )

    def append(self, batch_id: int, entries: DataFrame) -> None:
        """Append a batch's entries, compacting when due. No-op if the batch is already written."""
        entries = conform_to_schema(entries, self._table.schema)
        if batch_id and batch_id % BATCHES_BETWEEN_COMPACTIONS == 0:
            entries = self.fold(union_by_name(self.entries(before=batch_id), entries))
        self._table.write(batch_id, entries)
