"""The partition date for a run's snapshots.

It is midnight on the run date in the source time zone, converted to the reporting time zone. For a
UTC source this is always the previous day. The date only labels a snapshot; it does not filter rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from cohortmill.functions.dates import (
    REPORT_ZONE,
    SOURCE_ZONE,
    day_of,
    midnight,
    partition_values,
    report_time,
)
from cohortmill.sources.tables import Source, read_table


@dataclass(frozen=True)
class RunContext:
    """A run date and its time zones. The date defaults to today in ``source_tz``."""

    run_date: dt.date | None = None
    source_tz: str = SOURCE_ZONE
    report_tz: str = REPORT_ZONE

    def __post_init__(self) -> None:
        # Resolve once so all tables get the same partition date, even if the run crosses midnight.
        if self.run_date is None:
            object.__setattr__(
                self, "run_date", dt.datetime.now(ZoneInfo(self.source_tz)).date()
            )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the ``year``, ``month`` and ``date`` partition columns."""
        return df.withColumns(partition_values(self._day))

    def snapshot_date(self, spark: SparkSession) -> dt.date:
        """Return the partition date as a Python date."""
        return spark.sql("VALUES (1)").select(self._day).first()[0]

    @property
    def _day(self) -> Column:
        return day_of(
            report_time(midnight(lit(self.run_date)), self.source_tz, self.report_tz)
        )


# Previews and trial runs use the initial extract date so that they are reproducible.
EXTRACT_RUN = RunContext(dt.date(2024, 3, 1))


def snapshot_stamp(spark: SparkSession, source: Source) -> DataFrame:
    """Compute partition values for a run on each sign-up date, for UTC and reporting-zone sources."""
    accounts = read_table(spark, source, "client_account").where(
        col("signed_up_at").isNotNull()
    )
    return (
        accounts.select(day_of("signed_up_at").alias("run_date"))
        .distinct()
        .withColumn("source_tz", explode(lit([SOURCE_ZONE, REPORT_ZONE])))
        .withColumn("report_time", report_time(midnight("run_date"), col("source_tz")))
        .withColumns(partition_values(day_of("report_time")))
    )
