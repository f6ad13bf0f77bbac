"""Daily snapshot and backfill jobs. Each job validates its source tables before writing."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from cohortmill.operators.aggregates import create_literal_df, union_by_name
from cohortmill.parallel import map_concurrently
from cohortmill.plans import adoption_snapshot, token_snapshot
from cohortmill.plans.audiences import build_client_properties
from cohortmill.plans.history import daily_token_snapshots
from cohortmill.plans.stamp import EXTRACT_RUN, RunContext
from cohortmill.schemas import BIGINT, BOOLEAN, DATABASE_BY_TABLE, conform_to_schema
from cohortmill.sinks.datasets import DATE_PARTITIONS, date_partitioned_schema
from cohortmill.sinks.lake import Lake
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import exists, materialize

log = logging.getLogger(__name__)

TOKEN_TABLES = {"active": "active_mws_tokens", "inactive": "inactive_mws_tokens"}
ADOPTION_TABLE = "user_property"
DAILY_TABLES = (*TOKEN_TABLES.values(), ADOPTION_TABLE)
HEADLINE_METRICS = {
    "active_mws_tokens": "total_active_mws_tokens",
    "inactive_mws_tokens": "total_inactive_mws_tokens",
    "user_property": "avg_keyword",
}

CLIENT_TABLE = "client_properties"
CLIENT_SCHEMA = date_partitioned_schema(
    client_id=BIGINT,
    paid=BOOLEAN,
    seller=BOOLEAN,
    profits_started=BOOLEAN,
    notification_on=BOOLEAN,
    active_tokens=BIGINT,
    active_listings=BIGINT,
    costed_listings=BIGINT,
    keywords=BIGINT,
)


class EmptyCohortError(RuntimeError):
    """Raised when an adoption rate has an empty cohort, so the snapshot is not published."""

    def __init__(self, measures: Row) -> None:
        null_rates = ", ".join(
            rate for rate in adoption_snapshot.RATES if measures[rate] is None
        )
        super().__init__(
            f"{ADOPTION_TABLE} was not published: no cohort for {null_rates}"
        )
        self.measures = measures


def publish_tokens(
    source: Source,
    lake: Lake,
    run: RunContext | None = None,
    snapshots: Collection[str] = token_snapshot.SNAPSHOTS,
) -> None:
    """Publish the active and inactive token snapshots for a run (default: today's run)."""
    _publish_tokens(
        Tables(lake.spark, source).verify(["auth_token"]), lake, run, snapshots
    )


def _publish_tokens(
    inputs: Tables, lake: Lake, run: RunContext | None, snapshots: Collection[str]
) -> None:
    spark = lake.spark
    snapshot_date = (run or RunContext()).snapshot_date(spark)
    # Collect the two rows once so both tables reflect the same state of a live source.
    count_rows = token_snapshot.compute_token_snapshots(inputs["auth_token"]).collect()
    counts_df = create_literal_df(spark, [row.asDict() for row in count_rows])

    def publish_snapshot(snapshot: str) -> None:
        snapshot_df = token_snapshot.to_published_snapshot(counts_df, snapshot)
        schema = token_snapshot.published_schema(snapshot)
        lake.publish_day(snapshot_df, TOKEN_TABLES[snapshot], schema, snapshot_date)

    map_concurrently(spark, publish_snapshot, snapshots)


def publish_adoption(source: Source, lake: Lake, run: RunContext | None = None) -> None:
    """Publish the adoption snapshot for a run (default: today's run).

    Raises :class:`EmptyCohortError` and leaves the existing snapshot unchanged if any rate is
    null, since that indicates a broken extract rather than valid data.
    """
    _publish_adoption(Tables(lake.spark, source).verify(DATABASE_BY_TABLE), lake, run)


def _publish_adoption(inputs: Tables, lake: Lake, run: RunContext | None) -> None:
    spark = lake.spark
    snapshot_date = (run or RunContext()).snapshot_date(spark)
    (measures,) = adoption_snapshot.compute_adoption_measures(inputs).collect()
    if any(measures[rate] is None for rate in adoption_snapshot.RATES):
        raise EmptyCohortError(measures)
    snapshot_df = create_literal_df(spark, [measures.asDict()])
    lake.publish_day(
        snapshot_df, ADOPTION_TABLE, adoption_snapshot.PUBLISHED_SCHEMA, snapshot_date
    )


def publish_daily(
    source: Source,
    lake: Lake,
    run: RunContext | None = None,
    tables: Collection[str] = DAILY_TABLES,
) -> list[str]:
    """Publish the given snapshot tables (default: all three) and return the published names.

    Each write overwrites a single partition, so an interrupted run can be recovered by rerunning
    the same date, and rerunning an earlier date does not affect later ones.
    """
    if unknown_tables := set(tables) - set(DAILY_TABLES):
        raise ValueError(f"not daily tables: {sorted(unknown_tables)}")
    run = run or RunContext()
    snapshots = [
        snapshot for snapshot, table in TOKEN_TABLES.items() if table in tables
    ]
    jobs = [partial(_publish_tokens, snapshots=snapshots)] if snapshots else []
    if ADOPTION_TABLE in tables:
        jobs.append(_publish_adoption)
    required_tables = DATABASE_BY_TABLE if ADOPTION_TABLE in tables else ["auth_token"]
    inputs = Tables(lake.spark, source).verify(required_tables)
    try:
        map_concurrently(lake.spark, lambda job: job(inputs, lake, run), jobs)
    except EmptyCohortError as exc:
        log.warning("%s", exc)
        return [table for table in tables if table != ADOPTION_TABLE]
    return list(tables)


def register_snapshot_tables(lake: Lake) -> None:
    """Register snapshot tables that exist in storage but are missing from the catalog."""
    schemas = {
        **{
            table: token_snapshot.published_schema(name)
            for name, table in TOKEN_TABLES.items()
        },
        ADOPTION_TABLE: adoption_snapshot.PUBLISHED_SCHEMA,
        CLIENT_TABLE: CLIENT_SCHEMA,
    }
    for table, schema in schemas.items():
        if exists(lake.spark, lake.location(table)) and not lake.has_table(table):
            lake.register(table, schema)


def read_token_snapshots(lake: Lake) -> DataFrame:
    """Union all dates of both token tables, with a ``snapshot`` column and common measure names."""

    def read_snapshot(snapshot: str) -> DataFrame:
        column_names = token_snapshot.published_column_names(snapshot)
        return lake.read(TOKEN_TABLES[snapshot]).select(
            lit(snapshot).alias("snapshot"),
            *[col(column).alias(measure) for measure, column in column_names.items()],
            *DATE_PARTITIONS,
        )

    return union_by_name(*map(read_snapshot, token_snapshot.SNAPSHOTS))


def read_headline_metrics(lake: Lake) -> DataFrame:
    """Return the headline metric for every row stored in the daily tables."""
    return union_by_name(
        *[
            lake.read(table).select(
                lit(table).alias("table_name"),
                *DATE_PARTITIONS,
                col(column).cast("double").alias("headline"),
            )
            for table, column in HEADLINE_METRICS.items()
            if lake.has_table(table)
        ]
    )


def token_job(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Run :func:`publish_tokens` on a scratch lake and read both rows back from the catalog."""
    lake = Lake.scratch(spark)
    publish_tokens(source, lake, run)
    return read_token_snapshots(lake)


def user_property_job(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Run :func:`publish_adoption` on a scratch lake and return the row, even if unpublished."""
    lake = Lake.scratch(spark)
    try:
        publish_adoption(source, lake, run)
    except EmptyCohortError as exc:
        log.warning("%s", exc)
        unpublished_df = run.stamp(create_literal_df(spark, [exc.measures.asDict()]))
        return conform_to_schema(unpublished_df, adoption_snapshot.PUBLISHED_SCHEMA)
    return lake.read(ADOPTION_TABLE)


def daily_kpi_run(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate failure recovery for :func:`publish_daily` and return the stored headline metrics.

    Day one runs normally. Day two stops after its first table and is retried. Day one is then
    rerun. Each table must end up with exactly one row per date.
    """
    lake = Lake.scratch(spark)
    first_run = EXTRACT_RUN
    second_run = RunContext(EXTRACT_RUN.run_date + dt.timedelta(days=1))
    publish_daily(source, lake, first_run)
    publish_daily(source, lake, second_run, tables=DAILY_TABLES[:1])
    publish_daily(source, lake, second_run)
    publish_daily(source, lake, first_run)
    return read_headline_metrics(lake)


def publish_clients(source: Source, lake: Lake, run: RunContext | None = None) -> None:
    """Publish a run's per-client properties, used for dashboard drill-downs."""
    clients_df = build_client_properties(
        Tables(lake.spark, source).verify(DATABASE_BY_TABLE)
    )
    lake.publish_day(
        clients_df,
        CLIENT_TABLE,
        CLIENT_SCHEMA,
        (run or RunContext()).snapshot_date(lake.spark),
    )


def client_properties(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Run :func:`publish_clients` on a scratch lake and read back one row per account."""
    lake = Lake.scratch(spark)
    publish_clients(source, lake, run)
    return lake.read(CLIENT_TABLE).drop(*DATE_PARTITIONS)


def token_snapshot_backfill(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Backfill both token snapshots for every date in the change feed, preserving other dates."""
    lake = lake or Lake.scratch(spark)
    inputs = Tables(spark, source).verify(["auth_token", "token_change"])
    daily_df = materialize(daily_token_snapshots(inputs), "backfill")

    def publish_snapshot(snapshot: str) -> None:
        snapshot_df = token_snapshot.to_published_snapshot(daily_df, snapshot)
        lake.publish(
            snapshot_df,
            TOKEN_TABLES[snapshot],
            token_snapshot.published_schema(snapshot),
        )

    map_concurrently(spark, publish_snapshot, token_snapshot.SNAPSHOTS)
    return read_token_snapshots(lake).select(
        "snapshot", "date", *token_snapshot.MEASURES
    )
