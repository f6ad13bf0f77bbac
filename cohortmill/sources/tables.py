"""Input table sources. Every report and job accepts one as its ``source`` argument."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or
from pyspark.sql.types import StructType

from cohortmill.parallel import map_concurrently
from cohortmill.schemas import (
    DATABASE_BY_TABLE,
    SCHEMAS,
    MissingInputError,
    SchemaMismatchError,
    enforce_declared_schema,
    find_type_mismatches,
    is_lossy_cast,
)
from cohortmill.storage import (
    list_complete_subfolders,
    exists,
    get_file_stats,
    is_complete,
)


class TableStore(Protocol):
    """Interface for reading input tables by name."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table with its declared schema."""

    def stored(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table with its physical schema, as stored in the source."""


Source = str | os.PathLike | TableStore


class UnknownSourceError(LookupError):
    """Raised when no source is configured with the requested name."""


class NotFileBackedError(ValueError):
    """Raised when a file path is requested for a database-backed table."""


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet file or dataset, ``<table>.parquet``, per table.

    Ingested tables are stored in numbered delivery folders with the same layout as the root.
    Readers use the latest complete delivery of a table, so a failed ingestion does not affect them.
    """

    path: str | os.PathLike

    def location(self, table: str) -> str:
        return self.below(f"{table}.parquet")

    def below(self, name: str) -> str:
        return f"{os.fspath(self.path).rstrip('/')}/{name}"

    def delivery(self, delivery_id: int) -> ParquetFolder:
        return ParquetFolder(self.below(f"deliveries/{delivery_id}"))

    def current(self, spark: SparkSession, table: str) -> str:
        """Return the table's path in its latest complete delivery, falling back to the root."""
        delivery_ids = map(
            int, list_complete_subfolders(spark, self.below("deliveries"))
        )
        paths = (
            self.delivery(n).location(table) for n in sorted(delivery_ids, reverse=True)
        )
        return next(
            (path for path in paths if is_complete(spark, path)), self.location(table)
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return enforce_declared_schema(self.stored(spark, table), table)

    def stored(self, spark: SparkSession, table: str) -> DataFrame:
        location = self.current(spark, table)
        if not exists(spark, location):
            raise MissingInputError([table])
        if stats := get_file_stats(spark, location):
            return spark.read.schema(_read_file_schema(spark, location, stats)).parquet(
                location
            )
        try:
            return spark.read.parquet(location)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                raise MissingInputError([table]) from None
            raise


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, file: str, stamp: tuple[int, int]
) -> StructType:
    """Read a file's schema. Cached per ``stamp`` (size, mtime), as footer reads run a Spark job."""
    return spark.read.parquet(file).schema


@dataclass(frozen=True)
class NamedSources:
    """Routes each table to its source, such as ``core``, ``sales`` or ``listings``."""

    sources: Mapping[str, Source]

    def named(self, name: str) -> TableStore:
        if name not in self.sources:
            raise UnknownSourceError(
                f"no source is named {name!r}; known are {sorted(self.sources)}"
            )
        return open_source(self.sources[name])

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.owner(table).read(spark, table)

    def stored(self, spark: SparkSession, table: str) -> DataFrame:
        return self.owner(table).stored(spark, table)

    def owner(self, table: str) -> TableStore:
        """Return the table's store; feeds, exports and other non-database tables use ``lake``."""
        return self.named(DATABASE_BY_TABLE.get(table, "lake"))


def open_source(source: Source) -> TableStore:
    """Resolve ``source`` to a table store, treating a path as a folder of Parquet extracts."""
    return ParquetFolder(source) if isinstance(source, (str, os.PathLike)) else source


class Tables:
    """Lazily loaded tables from one source, accessed by name: ``tables["listing"]``."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.store = open_source(source)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self.store.read(self.spark, table)
        return self._opened[table]

    def verify(self, tables: Iterable[str]) -> Tables:
        """Validate tables against their declared schemas, reporting all missing inputs at once."""

        def validate_table(table: str) -> list[str]:
            try:
                raw_df = self.store.stored(self.spark, table)
                enforce_declared_schema(raw_df, table)
            except MissingInputError as error:
                return error.missing
            _validate_lossless_casts(raw_df, table)
            self._opened[table] = self.store.read(self.spark, table)
            return []

        if missing := sum(map_concurrently(self.spark, validate_table, tables), []):
            raise MissingInputError(missing)
        return self


def _validate_lossless_casts(raw_df: DataFrame, table: str) -> None:
    if columns := find_type_mismatches(raw_df, table):
        casts = [
            (c, raw_df.schema[c].dataType, SCHEMAS[table][c].dataType) for c in columns
        ]
        lossy_flags = raw_df.agg(
            *[bool_or(is_lossy_cast(*cast)) for cast in casts]
        ).first()
        if lossy := [
            f"{table}.{c}" for c, is_lossy in zip(columns, lossy_flags) if is_lossy
        ]:
            raise SchemaMismatchError(
                f"the declared types cannot hold all of {', '.join(lossy)}"
            )


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table from ``source`` with its declared schema."""
    return open_source(source).read(spark, table)


def table_location(spark: SparkSession, source: Source, table: str) -> str:
    """Return a table's file path for streams and catalog tables, which cannot read a database."""
    store = open_source(source)
    if isinstance(store, NamedSources):
        return table_location(spark, store.owner(table), table)
    if not isinstance(store, ParquetFolder):
        raise NotFileBackedError(f"{table} is not stored as files; land it first")
    return store.current(spark, table)
