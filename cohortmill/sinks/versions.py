"""Versioned tables that store each version in a numbered folder, immutable once complete."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit
from pyspark.sql.types import StructType

from cohortmill.schemas import conform_to_schema, create_empty_df
from cohortmill.storage import list_complete_subfolders, is_complete, marked_writer

_VERSION_PREFIX = "version="

# With smaller pages, page index overhead would outweigh the rows a lookup can skip.
ROWS_PER_PAGE = 4_096
# Above this many keys, most pages in their range are read anyway, so a range filter is used.
MAX_LOOKUP_KEYS = 10_000


@dataclass(frozen=True)
class VersionedTable:
    """A table of versions visible only once complete, so a failed write keeps the previous one.

    With an integer ``key``, rows are sorted by it and stored in small Parquet pages. A filter from
    :func:`build_pruning_filter` then reads only the pages that contain its keys.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str | None = None

    def versions(self) -> list[int]:
        """List the complete versions in ascending order."""
        names = list_complete_subfolders(self.spark, self.folder)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def write(self, version: int, df: DataFrame) -> None:
        """Write a version unless it is already complete, making replays idempotent."""
        if not is_complete(self.spark, self._location(version)):
            self.replace(version, df)

    def replace(self, version: int, df: DataFrame) -> None:
        """Write a version, overwriting any output left by an aborted attempt."""
        df = conform_to_schema(df, self.schema)
        write_options = {}
        if self.key:
            # The hash lets a hot key span several files.
            partitioned_df = df.repartitionByRange(self.key, F.hash(*df.columns))
            df = partitioned_df.sortWithinPartitions(self.key)
            write_options["parquet.page.row.count.limit"] = ROWS_PER_PAGE
            write_options["parquet.enable.dictionary"] = False
        marked_writer(df).options(**write_options).parquet(self._location(version))

    def read(self, *versions: int) -> DataFrame:
        """Read the union of the given versions, or an empty DataFrame if none are given."""
        if not versions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._location, versions)
        )

    def latest(self) -> DataFrame:
        """Read the latest complete version."""
        return self.read(*self.versions()[-1:])

    def before(self, version: int) -> DataFrame:
        """Read the previous version without listing versions. Assumes gapless numbering from 0."""
        return self.read(version - 1) if version else self.read()

    def _location(self, version: int) -> str:
        return f"{self.folder}/{_VERSION_PREFIX}{version}"


def build_pruning_filter(batch: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that matches at least the integer keys in ``batch``.

    Small batches use an IN list. Large batches use a min/max range, which still skips older state
    when keys are monotonically increasing, as change IDs are.
    """
    is_null = col(key).isNull()
    keys = [row[0] for row in batch.select(key).distinct().take(MAX_LOOKUP_KEYS + 1)]
    if len(keys) > MAX_LOOKUP_KEYS:
        min_key, max_key, has_null = batch.agg(
            F.min(key), F.max(key), bool_or(is_null)
        ).first()
        predicate = col(key).between(min_key, max_key)
    else:
        in_list = ", ".join(f"{value}L" for value in keys if value is not None)
        has_null = None in keys
        predicate = expr(f"`{key}` IN ({in_list})") if in_list else lit(False)
    return predicate | is_null if has_null else predicate
