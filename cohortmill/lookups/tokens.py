"""Lookup queries for marketplace tokens. None of them exposes credentials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cohortmill.functions.business import REGIONS, token_state
from cohortmill.functions.numbers import indicator
from cohortmill.operators.aggregates import union_by_name
from cohortmill.sources.tables import Source, Tables, read_table

DIRECTORY_COLUMNS = ("region", "status", "client_id", "token_id", "created_at")


def token_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all tokens, with the snapshot grouping columns first."""
    return read_table(spark, source, "auth_token").select(*DIRECTORY_COLUMNS)


def inactive_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Return tokens whose status is false, excluding null statuses."""
    return token_directory(spark, source).where(~col("status"))


def tokens_in_region(
    spark: SparkSession, source: Source, region: str = "EU"
) -> DataFrame:
    """Return tokens whose region exactly matches ``region``."""
    return token_directory(spark, source).where(col("region") == region)


def tokens_with_credential(spark: SparkSession, source: Source) -> DataFrame:
    """Return tokens with a non-null credential, as counted in the snapshot totals."""
    return (
        read_table(spark, source, "auth_token")
        .where(col("token").isNotNull())
        .select(*DIRECTORY_COLUMNS)
    )


def token_states(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each token row as active, inactive or unknown."""
    return token_directory(spark, source).select(
        "token_id", token_state().alias("token_state")
    )


def credential_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count token rows with a credential; an empty table yields null, as in the snapshots."""
    tokens = read_table(spark, source, "auth_token")
    return tokens.agg(F.sum(indicator(col("token").isNotNull())).alias("credentials"))


def tokens_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count token rows of any status, with one column per marketplace region."""
    return token_directory(spark, source).agg(*_region_count_columns("tokens"))


def holder_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct (client, region) pairs, which the snapshots count as users."""
    return token_directory(spark, source).select("client_id", "region").distinct()


def holders_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count clients with a token of any status, with one column per marketplace region."""
    return holder_regions(spark, source).agg(*_region_count_columns("users"))


def regions_per_holder(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct regions per client; each counts as one user in the snapshots."""
    return (
        holder_regions(spark, source)
        .groupBy("client_id")
        .agg(count("*").alias("regions"))
    )


def token_version_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return all token versions: the extract unioned by column name with its change feed."""
    tables = Tables(spark, source)
    extract = tables["auth_token"].withColumnRenamed("created_at", "changed_at")
    return union_by_name(extract, tables["token_change"]).drop("token", "received_at")


def _region_count_columns(suffix: str) -> list[Column]:
    return [
        F.sum(indicator(col("region") == region)).alias(f"{region.lower()}_{suffix}")
        for region in REGIONS
    ]
