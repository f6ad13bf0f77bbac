"""Data lake of date-partitioned datasets under one root, registered in one catalog database."""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortmill.functions.dates import partition_values
from cohortmill.schemas import SCHEMAS
from cohortmill.sinks.datasets import DATE_PARTITIONS, write_dataset
from cohortmill.sources.tables import Source, table_location
from cohortmill.storage import qualify_path, new_scratch_path

log = logging.getLogger(__name__)


class TableConflictError(RuntimeError):
    """Raised when a table of the same name is already registered at a different location."""


@dataclass(frozen=True)
class Lake:
    """A target for published tables. Tables are external, so dropping one keeps its files."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch storage for trial runs."""
        return cls(spark, new_scratch_path(spark, "lake"), f"scratch_{uuid4().hex}")

    def location(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self._name(table))

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def partition_columns(self, table: str) -> list[str]:
        columns = self.spark.catalog.listColumns(self._name(table))
        return [column.name for column in columns if column.isPartition]

    def publish(
        self,
        df: DataFrame,
        table: str,
        schema: StructType,
        mode: str = "overwrite_partitions",
    ) -> None:
        """Write ``df`` partitioned by its ``date`` column and update the catalog."""
        location = self.location(table)
        self._refuse_other_location(table, location)
        write_dataset(df.withColumns(partition_values("date")), location, schema, mode)
        self.register(table, schema)

    def publish_day(
        self, df: DataFrame, table: str, schema: StructType, day: dt.date
    ) -> None:
        """Overwrite and register one day's snapshot, leaving other partitions unchanged."""
        location = self.location(table)
        self._refuse_other_location(table, location)
        snapshot_df = df.withColumns(partition_values(lit(day)))
        write_dataset(snapshot_df, location, schema, rebalance=False)
        if self.has_table(table):
            self.add_partition(table, day)
        else:
            self.register(table, schema)
        log.info("published %s.%s for %s", self.database, table, day)

    def register(self, table: str, schema: StructType) -> None:
        """Register an existing date-partitioned dataset as a table without rewriting its files."""
        self._create_if_missing(table, schema, self.location(table), DATE_PARTITIONS)
        self.sync_partitions(table)

    def register_extracts(self, source: Source, *tables: str) -> None:
        """Register Parquet extracts of input tables in place as external tables."""
        for table in tables:
            location = table_location(self.spark, source, table)
            if self._is_earlier_delivery(table, location):
                self.spark.sql(
                    f"ALTER TABLE {self._name(table)} SET LOCATION {self._path_literal(location)}"
                )
            self._create_if_missing(table, SCHEMAS[table], location)
            self.spark.catalog.refreshTable(self._name(table))

    def add_partition(self, table: str, day: dt.date) -> None:
        """Register a newly written date partition. This operation is idempotent."""
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} ADD IF NOT EXISTS "
            f"PARTITION (year = {day.year}, month = {day.month}, date = '{day.isoformat()}')"
        )
        self.spark.catalog.refreshTable(self._name(table))

    def sync_partitions(self, table: str) -> None:
        """Sync the catalog's partition metadata with the folders in storage."""
        self.spark.sql(f"REPAIR TABLE {self._name(table)} SYNC PARTITIONS")

    def _refuse_other_location(self, table: str, location: str) -> None:
        if not self.has_table(table):
            return
        if (registered := self._registered(table)) != unquote(
            qualify_path(self.spark, location)
        ):
            raise TableConflictError(
                f"{self.database}.{table} lies at {registered}, not at {location}"
            )

    def _is_earlier_delivery(self, table: str, location: str) -> bool:
        """Check whether the catalog points to the same extract, ignoring the delivery number."""
        if not self.has_table(table):
            return False
        paths = self._registered(table), unquote(qualify_path(self.spark, location))
        return (
            len({re.sub(r"/deliveries/\d+(?=/[^/]+$)", "", path) for path in paths})
            == 1
        )

    def _registered(self, table: str) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._name(table)}")
        location = details.where(col("col_name") == "Location").first()["data_type"]
        return unquote(qualify_path(self.spark, location))

    def _create_if_missing(
        self,
        table: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._refuse_other_location(table, location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        # Dropping a database deletes its folder, so keep it separate from the table data.
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {self._path_literal(self.location('_database'))}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {self._path_literal(location)}"
        )

    def _name(self, table: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def _path_literal(self, path: str) -> str:
        escaped = (
            qualify_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"'{escaped}'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
