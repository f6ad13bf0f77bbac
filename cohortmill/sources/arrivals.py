"""Incremental ingestion: track which of a table's files a batch job has processed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from cohortmill.schemas import BIGINT, TEXT, enforce_declared_schema, build_schema
from cohortmill.sinks.versions import VersionedTable
from cohortmill.sources.tables import Source, table_location
from cohortmill.storage import list_complete_subfolders, escape_glob, mark_complete

FILE_METADATA_SCHEMA = build_schema(path=TEXT, length=BIGINT, modified=BIGINT)


class TableRewrittenError(RuntimeError):
    """Raised when previously ingested files have been modified or deleted."""


def list_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modified`` time without opening it."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(location)
    )
    return files.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )


class FileIngestionLog:
    """A log that groups a table's files into numbered loads as they arrive.

    Progress is tracked per file, so late-arriving files are ingested regardless of event time. A
    load's files are logged before it is yielded, so a restart replays it with the same load ID.
    """

    def __init__(
        self, spark: SparkSession, source: Source, table: str, folder: str
    ) -> None:
        self._spark = spark
        self._source = source
        self._table = table
        self._folder = folder
        self._loads = VersionedTable(spark, f"{folder}/loads", FILE_METADATA_SCHEMA)

    def pending(self, *, append_only: bool = False) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and rows of each pending load; advancing the iterator marks it complete.

        A rewritten file is treated as new, or raises an error if ``append_only`` is set.
        """
        load_ids = self._loads.versions()
        current_files = list_files(
            self._spark, table_location(self._spark, self._source, self._table)
        )
        logged_files = self._loads.read(*load_ids)
        if (
            append_only
            and load_ids
            and not logged_files.subtract(current_files).isEmpty()
        ):
            raise TableRewrittenError(
                f"files of {self._table} have changed; start a new target"
            )
        if not load_ids or not current_files.subtract(logged_files).isEmpty():
            load_ids.append(len(load_ids))
            self._loads.write(load_ids[-1], current_files.subtract(logged_files))

        completed_ids = set(
            list_complete_subfolders(self._spark, f"{self._folder}/finished")
        )
        for load_id in load_ids:
            if str(load_id) not in completed_ids:
                if paths := [
                    escape_glob(row.path) for row in self._loads.read(load_id).collect()
                ]:
                    yield load_id, enforce_declared_schema(
                        self._spark.read.parquet(*paths), self._table
                    )
                mark_complete(self._spark, f"{self._folder}/finished/{load_id}")
