"""Reports on marketplace token ownership, broken connections and linked accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from cohortmill.functions.business import REGIONS, is_delete, region_group
from cohortmill.functions.dates import day_of
from cohortmill.functions.numbers import is_true, indicator, safe_divide
from cohortmill.operators.aggregates import scalar_aggregate, with_group_totals
from cohortmill.operators.calendars import build_daily_calendar
from cohortmill.operators.graphs import connected_components
from cohortmill.operators.joins import skew_join
from cohortmill.plans import cohorts
from cohortmill.plans.cohorts import has
from cohortmill.schemas import MONEY_TOTAL
from cohortmill.sources.tables import Source, Tables, read_table


def token_region_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-null clients by active/inactive region combination, which pair counts omit."""
    tokens = cohorts.drop_null_clients(read_table(spark, source, "auth_token"))
    mix_counts = (
        tokens.where(col("status").isNotNull())
        .groupBy("client_id")
        .agg(
            _region_mix(col("status")).alias("active_regions"),
            _region_mix(~col("status")).alias("inactive_regions"),
        )
        .groupBy("active_regions", "inactive_regions")
        .agg(count("*").alias("clients"))
    )
    return mix_counts.withColumn(
        "client_share",
        safe_divide("clients", scalar_aggregate(mix_counts, F.sum("clients"))),
    )


def disconnected_paid_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Find paid sellers with only inactive tokens in a region and count the affected listings."""
    tables = Tables(spark, source)
    tokens = tables["auth_token"]
    connections = tokens.where("status").select(
        "client_id",
        lit(1).alias("links"),
        *[
            indicator(col("region") == region).alias(f"{region}_links")
            for region in REGIONS
        ],
    )
    inactive_tokens = (
        tokens.where(~col("status") & col("region").isin(*REGIONS))
        .select("client_id", "region", "token_id")
        .distinct()
    )
    is_connected_in_region = coalesce(
        *[when(col("region") == region, has(f"{region}_links")) for region in REGIONS]
    )
    sellers = cohorts.aggregate_paid_seller_facts(tables, connections)
    disconnected_tokens = skew_join(inactive_tokens, sellers, "client_id").where(
        ~is_connected_in_region
    )
    return (
        cohorts.with_listing_counts(disconnected_tokens, tables)
        .groupBy("client_id", "region")
        .agg(
            count("token_id").alias("inactive_tokens"),
            F.sum("active_listings").alias("stranded_listings"),
            F.max(has("links")).alias("connected_elsewhere"),
            F.max("net_sales").cast(MONEY_TOTAL).alias("latest_sales"),
        )
    )


def token_failure_spikes(
    spark: SparkSession, source: Source, baseline_days: int = 14, factor: int = 2
) -> DataFrame:
    """Count tokens reported inactive per region and day, and flag spikes over the trailing mean."""
    changes = read_table(spark, source, "token_change")
    failures = (
        changes.where(~col("status") & ~is_delete() & col("region").isin(*REGIONS))
        .groupBy("region", day_of("changed_at").alias("date"))
        .agg(count_distinct("token_id").alias("failed_tokens"))
    )
    days = build_daily_calendar(changes, day_of("changed_at"))
    baseline_window = (
        Window.partitionBy("region").orderBy("date").rowsBetween(-baseline_days, -1)
    )
    is_full_window = count("*").over(baseline_window) == baseline_days
    return (
        days.withColumn("region", explode(lit(list(REGIONS))))
        .join(failures, ["region", "date"], "left")
        .fillna({"failed_tokens": 0})
        .withColumn(
            "baseline", when(is_full_window, avg("failed_tokens").over(baseline_window))
        )
        .withColumn("spike", is_true(col("failed_tokens") > col("baseline") * factor))
    )


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that share a credential, directly or transitively, into businesses.

    Each account is linked only to the credential's minimum client ID, so an agency credential
    shared by n accounts produces n edges rather than n squared.
    """
    tokens = cohorts.drop_null_clients(read_table(spark, source, "auth_token"))
    token_clients = (
        tokens.where(col("token") != "").select("token", "client_id").distinct()
    )
    shared_tokens = (
        token_clients.groupBy("token")
        .agg(F.min("client_id").alias("least"), F.max("client_id").alias("greatest"))
        .where(col("least") < col("greatest"))
    )
    edges = skew_join(token_clients, shared_tokens, "token")
    groups = connected_components(edges, "client_id", "least").toDF(
        "client_id", "group_id"
    )
    groups_with_size = with_group_totals(groups, "group_id", group_size=count("*"))
    return (
        tokens.select("client_id")
        .distinct()
        .join(groups_with_size, "client_id", "left")
        .withColumn("group_id", coalesce("group_id", "client_id"))
        .fillna({"group_size": 1})
    )


def _region_mix(condition: Column) -> Column:
    """Aggregate the regions of matching rows into a ``+``-separated string, or ``none``."""
    matched_regions = [
        when(bool_or(condition & (region_group() == region)), region)
        for region in (*REGIONS, "other")
    ]
    return when(bool_or(condition), concat_ws("+", *matched_regions)).otherwise("none")
