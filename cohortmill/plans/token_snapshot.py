"""Snapshots of active and inactive marketplace API tokens and their holders, by region.

The published measures have quirks that dashboards depend on:

* "Users" are distinct (client, region) pairs, so a client in two regions counts twice.
* Token totals exclude null credentials and user totals exclude null clients; regional counts do not.
* Tokens with a null status are excluded from both snapshots.
* An empty snapshot has null counts, not zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from cohortmill.functions.business import REGIONS, token_state
from cohortmill.functions.numbers import indicator
from cohortmill.operators.aggregates import create_literal_df, tally
from cohortmill.plans.stamp import EXTRACT_RUN, RunContext
from cohortmill.schemas import BIGINT
from cohortmill.sinks.datasets import date_partitioned_schema
from cohortmill.sources.tables import Source, read_table

# The measure columns of each snapshot's published table, in published order.
PUBLISHED_COLUMNS = {
    "active": (
        "total_active_mws_tokens",
        "users_with_active_tokens",
        "active_eu_tokens",
        "users_with_active_eu_tokens",
        "active_fe_tokens",
        "users_with_active_fe_tokens",
        "active_na_tokens",
        "users_with_active_na_tokens",
    ),
    "inactive": (
        "total_inactive_mws_tokens",
        "users_with_inactive_tokens",
        "inactive_eu_tokens",
        "users_with_inactive_eu_tokens",
        "inactive_fe_tokens",
        "users_with_inactive_fe_tokens",
        "inactive_na_tokens",
        "users_with_inactive_na_tokens",
    ),
}
SNAPSHOTS = tuple(PUBLISHED_COLUMNS)

# Internal names for the same measures, shared by both snapshots.
TOKEN_MEASURES = ["total_tokens", "eu_tokens", "fe_tokens", "na_tokens"]
USER_MEASURES = ["total_users", "eu_users", "fe_users", "na_users"]
MEASURES = [name for pair in zip(TOKEN_MEASURES, USER_MEASURES) for name in pair]

HOLDER_KEYS = ("snapshot", "client_id", "region")


def published_column_names(snapshot: str) -> dict[str, str]:
    """Map each measure to its column name in the snapshot's published table."""
    return dict(zip(MEASURES, PUBLISHED_COLUMNS[snapshot], strict=True))


def published_schema(snapshot: str) -> StructType:
    """Return the declared schema of a snapshot's published table."""
    return date_partitioned_schema(**dict.fromkeys(PUBLISHED_COLUMNS[snapshot], BIGINT))


def to_published_snapshot(snapshots: DataFrame, snapshot: str) -> DataFrame:
    """Filter to one snapshot and rename its measures to the published column names."""
    snapshot_df = snapshots.where(col("snapshot") == snapshot).drop("snapshot")
    return snapshot_df.withColumnsRenamed(published_column_names(snapshot))


def holder_counts(tokens: DataFrame, weight: Column, *extra_keys: str) -> DataFrame:
    """Count ``token_rows`` and ``credentials`` per holder, weighting each row by ``weight``."""
    return (
        tokens.where(col("status").isNotNull())
        .withColumn("snapshot", token_state())
        .groupBy(*HOLDER_KEYS, *extra_keys)
        .agg(
            F.sum(weight).alias("token_rows"),
            F.sum(weight * indicator(col("token").isNotNull())).alias("credentials"),
        )
    )


def holder_contributions(
    holders: DataFrame, users: Column, *extra_keys: str
) -> DataFrame:
    """Compute each ``holder_counts`` row's measure contributions, with ``users`` as its user count.

    All contributions are additive, so backfills and streams can pass deltas instead of counts.
    """
    measure_exprs = {
        "total_tokens": col("credentials"),
        "total_users": users * indicator(col("client_id").isNotNull()),
    }
    for region in REGIONS:
        in_region = indicator(col("region") == region)
        measure_exprs[f"{region.lower()}_tokens"] = col("token_rows") * in_region
        measure_exprs[f"{region.lower()}_users"] = users * in_region
    return holders.withColumns(measure_exprs).select(
        "snapshot", *extra_keys, "token_rows", *MEASURES
    )


def nullify_empty_snapshots(totals: DataFrame) -> DataFrame:
    """Set all measures to null for snapshots with no token rows."""
    measure_exprs = {name: when(col("token_rows") > 0, col(name)) for name in MEASURES}
    return totals.withColumns(measure_exprs).drop("token_rows")


def snapshot_names_df(spark: SparkSession) -> DataFrame:
    """Return one row per snapshot name, so empty snapshots still appear in the output."""
    return create_literal_df(spark, [{"snapshot": snapshot} for snapshot in SNAPSHOTS])


def compute_token_snapshots(tokens: DataFrame) -> DataFrame:
    """Compute both snapshots in a single scan: one row per ``snapshot`` with all eight measures."""
    contributions = holder_contributions(holder_counts(tokens, lit(1)), users=lit(1))
    return nullify_empty_snapshots(
        tally("snapshot", contributions, snapshot_names_df(tokens.sparkSession))
    )


def active_token_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count active tokens, in total and per region."""
    return _build_published_snapshot(spark, source, "active", TOKEN_MEASURES)


def active_token_holders(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Count active token holders, in total and per region, with the run's partition columns."""
    return run.stamp(_build_published_snapshot(spark, source, "active", USER_MEASURES))


def active_token_snapshot(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Return the row that the token job would publish for active tokens."""
    return run.stamp(_build_published_snapshot(spark, source, "active", MEASURES))


def inactive_token_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count inactive tokens, in total and per region."""
    return _build_published_snapshot(spark, source, "inactive", TOKEN_MEASURES)


def inactive_token_holders(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Count inactive token holders, in total and per region, with the run's partition columns."""
    return run.stamp(
        _build_published_snapshot(spark, source, "inactive", USER_MEASURES)
    )


def inactive_token_snapshot(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Return the row that the token job would publish for inactive tokens."""
    return run.stamp(_build_published_snapshot(spark, source, "inactive", MEASURES))


def _build_published_snapshot(
    spark: SparkSession, source: Source, snapshot: str, measures: list[str]
) -> DataFrame:
    is_active = snapshot == "active"
    tokens = read_table(spark, source, "auth_token").where(col("status") == is_active)
    return to_published_snapshot(
        compute_token_snapshots(tokens).select("snapshot", *measures), snapshot
    )
