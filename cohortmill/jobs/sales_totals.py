"""Incrementally maintained monthly sales totals per client."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit

from cohortmill.functions.business import is_sale
from cohortmill.functions.dates import timestamp_ntz_literal
from cohortmill.functions.numbers import is_true, sum_money
from cohortmill.operators.calendars import split_time_range
from cohortmill.schemas import BIGINT, BOOLEAN, DATE, MONEY_TOTAL, build_schema
from cohortmill.sinks.datasets import read_dataset, write_dataset
from cohortmill.sources.arrivals import FileIngestionLog
from cohortmill.sources.tables import Source
from cohortmill.storage import (
    list_complete_subfolders,
    mark_complete,
    marked_writer,
    new_scratch_path,
)

# Persisted load IDs depend on this value, so it must not change for an existing target.
SPANS_PER_LOAD = 3

TOTALS_SCHEMA = build_schema(
    purchase_month=DATE,
    client_id=BIGINT,
    row_count=BIGINT,
    net_sales=MONEY_TOTAL,
    seller=BOOLEAN,
)


@dataclass(frozen=True)
class SalesTotals:
    """A plain Parquet table in ``<folder>/totals``, partitioned by month.

    Each load stages new totals for the affected months, overwrites those partitions, and then
    writes a completion marker. The overwrite is idempotent and is retried by the next call if
    interrupted, so each load is applied exactly once regardless of where a failure occurs.
    """

    spark: SparkSession
    folder: str

    def apply(self, load_id: str, sales: DataFrame) -> None:
        """Merge a load of sales rows into the monthly totals, skipping it if already applied."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id):
            raise ValueError(f"load id {load_id!r} cannot serve as a folder name")
        staged_ids = set(list_complete_subfolders(self.spark, f"{self.folder}/staged"))
        committed_ids = set(list_complete_subfolders(self.spark, f"{self.folder}/done"))
        for uncommitted_id in staged_ids - committed_ids:
            self._publish(uncommitted_id)
        if load_id not in staged_ids | committed_ids:
            marked_writer(self._refreshed_months(sales)).parquet(
                f"{self.folder}/staged/{load_id}"
            )
            self._publish(load_id)

    def read(self) -> DataFrame:
        """Return one row per month and client; null client IDs form a single group."""
        return read_dataset(self.spark, f"{self.folder}/totals", TOTALS_SCHEMA)

    def _publish(self, load_id: str) -> None:
        staged_totals = read_dataset(
            self.spark, f"{self.folder}/staged/{load_id}", TOTALS_SCHEMA
        )
        totals_path = f"{self.folder}/totals"
        write_dataset(
            staged_totals, totals_path, TOTALS_SCHEMA, partition_by=["purchase_month"]
        )
        mark_complete(self.spark, f"{self.folder}/done/{load_id}")

    def _refreshed_months(self, sales: DataFrame) -> DataFrame:
        new_sales = sales.where(col("purchase_month").isNotNull()).select(
            "purchase_month",
            "client_id",
            lit(1).alias("row_count"),
            col("gross_sales").alias("net_sales"),
            is_true(is_sale()).alias("seller"),
        )
        # Distinct months are few enough to collect, and literals enable partition pruning.
        months = new_sales.agg(collect_set("purchase_month")).first()[0]
        return (
            new_sales.unionByName(self.read().where(col("purchase_month").isin(months)))
            .groupBy("purchase_month", "client_id")
            .agg(
                F.sum("row_count").alias("row_count"),
                sum_money("net_sales").alias("net_sales"),
                bool_or("seller").alias("seller"),
            )
        )


def sales_incremental_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the sales files added since the last run and return the updated totals.

    Each load is applied in equal arrival-time intervals. Rows with a null ``loaded_at`` go into
    the last interval.
    """
    totals = SalesTotals(spark, target or new_scratch_path(spark, "sales-totals"))
    ingestion_log = FileIngestionLog(
        spark, source, "monthly_sales", f"{totals.folder}/progress"
    )
    for load_id, sales in ingestion_log.pending(append_only=True):
        ts, cutoffs = (
            col("loaded_at"),
            split_time_range(sales, "loaded_at", SPANS_PER_LOAD)[:-1],
        )
        filters = [
            ts.isNotNull() & (ts <= timestamp_ntz_literal(cutoff)) for cutoff in cutoffs
        ]
        for i, (prev_filter, curr_filter) in enumerate(
            pairwise([lit(False), *filters, lit(True)])
        ):
            totals.apply(f"load-{load_id}-{i}", sales.where(curr_filter & ~prev_filter))
    return totals.read()
