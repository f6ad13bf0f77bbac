"""Lake mirrors of source tables, kept in sync by merging change data capture (CDC) feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortmill.functions.dates import timestamp_ntz_literal
from cohortmill.operators.aggregates import union_by_name
from cohortmill.operators.calendars import split_time_range
from cohortmill.operators.changes import (
    CHANGE_COLUMNS,
    latest_changes,
    drop_tombstones,
    merge_changes,
)
from cohortmill.operators.differences import find_drifted_keys
from cohortmill.parallel import map_concurrently
from cohortmill.plans.history import listing_merge_outcomes, token_versions
from cohortmill.schemas import SCHEMAS, conform_to_schema
from cohortmill.sinks.datasets import read_dataset
from cohortmill.sinks.versions import VersionedTable
from cohortmill.sources.arrivals import FileIngestionLog
from cohortmill.sources.tables import ParquetFolder, Source, Tables, read_table
from cohortmill.storage import (
    is_complete,
    mark_complete,
    marked_writer,
    materialize,
    new_scratch_path,
)

# Table name -> (change feed, merge key).
CHANGE_FEEDS = {
    "auth_token": ("token_change", "token_id"),
    "listing": ("listing_change", "listing_id"),
}

VERSIONS_PER_FULL_COPY = 32


class Mirror:
    """A merge-on-read table replica, initialized from the extract and versioned per batch.

    Full snapshots are written for the first version and at fixed intervals after it. Other versions
    are deltas holding the batch's latest change per key, merged at read time. A delta batch thus
    reads only new feed files and writes only changed keys. Merges are idempotent and independent
    of delivery order and timing. An interrupted run leaves the previous version readable.
    """

    def __init__(self, tables: Tables, table: str, folder: str) -> None:
        feed, self._key = CHANGE_FEEDS[table]
        self._tables = tables
        self._table = table
        self._progress = f"{folder}/progress"
        schema = StructType(
            [field for field in SCHEMAS[feed] if field.name != "received_at"]
        )
        self._stored = VersionedTable(tables.spark, f"{folder}/rows", schema)
        self._arrivals = FileIngestionLog(
            tables.spark, tables.store, feed, self._progress
        )

    def catch_up(self, batches: int = 1) -> None:
        """Merge new feed files in ``batches`` equal arrival-time intervals, committing each."""
        spark = self._tables.spark
        received_at = col("received_at")
        for load_id, changes in self._arrivals.pending():
            for cutoff in split_time_range(changes, "received_at", batches):
                marker_path = (
                    f"{self._progress}/merged/{load_id}-{cutoff:%Y%m%d%H%M%S%f}"
                )
                if not is_complete(spark, marker_path):
                    self._store(
                        changes.where(received_at <= timestamp_ntz_literal(cutoff))
                    )
                    mark_complete(spark, marker_path)
                changes = changes.where(received_at > timestamp_ntz_literal(cutoff))

    def read(self) -> DataFrame:
        """Return the current rows; ``changed_at`` is null for rows with no applied changes."""
        return drop_tombstones(self._merged()).drop("change_id", "op")

    def drift_from(self, extract: DataFrame) -> DataFrame:
        """Return the IDs of rows that differ from a full extract. Neither side is modified."""
        df = self.read()
        value_columns = [
            name for name in df.columns if name not in (self._key, *CHANGE_COLUMNS)
        ]
        drifted = find_drifted_keys(df, extract, self._key, value_columns)
        with_table_name = drifted.select(lit(self._table).alias("table_name"), "*")
        return with_table_name.withColumnRenamed(self._key, "row_id")

    def _store(self, batch: DataFrame) -> None:
        version = max(self._stored.versions(), default=-1) + 1
        df = latest_changes(batch, self._key)
        if version % VERSIONS_PER_FULL_COPY == 0:
            # Materialize so Spark knows the batch size and avoids a table shuffle if it is small.
            df = self._merged(materialize(df, "batch"))
        self._stored.write(version, df)

    def _merged(self, *new_changes: DataFrame) -> DataFrame:
        latest_version = max(self._stored.versions(), default=-1)
        base_version = (
            max(latest_version, 0) // VERSIONS_PER_FULL_COPY * VERSIONS_PER_FULL_COPY
        )
        if latest_version < 0:
            extract = union_by_name(self._stored.read(), self._tables[self._table])
            snapshot = conform_to_schema(extract, self._stored.schema)
        else:
            snapshot = self._stored.read(base_version)
        if latest_version <= base_version and not new_changes:
            return snapshot
        changes = union_by_name(
            self._stored.read(*range(base_version + 1, latest_version + 1)),
            *new_changes,
        )
        return merge_changes(snapshot, changes, self._key)


def token_upsert(
    spark: SparkSession, source: Source, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the token change feed into its mirror in batches and return the current rows."""
    mirror = Mirror(
        Tables(spark, source), "auth_token", target or new_scratch_path(spark, "tokens")
    )
    mirror.catch_up(batches)
    return mirror.read()


def listing_merge_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the listing change feed into its mirror and report outcomes against the extract."""
    tables = Tables(spark, source)
    Mirror(tables, "listing", target or new_scratch_path(spark, "listings")).catch_up()
    return listing_merge_outcomes(tables["listing"], tables["listing_change"])


def mirror_reconciliation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconcile token and listing mirrors with later extracts to find changes the feeds missed.

    The mirrors in ``<target>/<table>`` are synced first. Mismatched IDs are written to the
    ``mirror_drift`` table, which is overwritten on rerun. It lists the differing columns but not
    their values.
    """
    tables = Tables(spark, source)
    folder = ParquetFolder(target or new_scratch_path(spark, "drift"))

    def reconcile_table(table: str) -> DataFrame:
        mirror = Mirror(tables, table, folder.below(table))
        mirror.catch_up()
        return mirror.drift_from(tables[f"{table}_later"])

    drifted = union_by_name(*map_concurrently(spark, reconcile_table, CHANGE_FEEDS))
    marked_writer(drifted).parquet(
        folder.location("mirror_drift"), compression="snappy"
    )
    return read_dataset(spark, folder.location("mirror_drift"), drifted.schema)


def token_version_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of token owner, region and status to ``token_history``."""
    folder = ParquetFolder(target or new_scratch_path(spark, "history"))
    history = token_versions(read_table(spark, source, "token_change"))
    marked_writer(history).parquet(
        folder.location("token_history"), compression="snappy"
    )
    return read_dataset(spark, folder.location("token_history"), history.schema)
