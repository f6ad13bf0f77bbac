"""Lookup queries for listings and their costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cohortmill.functions.business import cogs, is_costed
from cohortmill.functions.numbers import safe_divide, share_of_rows
from cohortmill.operators.aggregates import cross_join_single_rows
from cohortmill.operators.joins import salted_join
from cohortmill.plans import cohorts
from cohortmill.sources.tables import Source, Tables, read_table


def listing_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count listing rows, including those with a null id."""
    return read_table(spark, source, "listing").agg(count("*").alias("listings"))


def active_listing_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of listing rows that are active."""
    listings = read_table(spark, source, "listing")
    return listings.agg(share_of_rows("is_active").alias("active_share"))


def listing_and_token_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return row counts for the listing and token tables, which are in different databases."""
    token_count = read_table(spark, source, "auth_token").agg(
        count("*").alias("tokens")
    )
    return cross_join_single_rows(listing_count(spark, source), token_count)


def listing_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing's raw costs and their sum, which is null if either cost is null."""
    return read_table(spark, source, "listing").select(
        "listing_id",
        col("product_cost").alias("goods"),
        col("shipping_cost").alias("freight"),
        (col("product_cost") + col("shipping_cost")).alias("landed"),
    )


def listing_cogs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing's COGS as used in the adoption rate: 0 if either cost is null."""
    return read_table(spark, source, "listing").select(
        "listing_id", cogs().alias("cogs")
    )


def costed_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings with positive COGS, whether active or not."""
    return listing_cogs(spark, source).where(col("cogs") > 0)


def listings_without_product_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings with a null product cost."""
    listings = read_table(spark, source, "listing").where(col("product_cost").isNull())
    return listings.select("listing_id", "token_id", "shipping_cost")


def costed_active_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return active listings with a token and a cost, before cost adoption's paid-seller filter."""
    listings = read_table(spark, source, "listing")
    eligible_listings = listings.where(
        col("is_active") & col("token_id").isNotNull() & is_costed()
    )
    return eligible_listings.select("listing_id", "token_id")


def paid_seller_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listing rows in the denominator of the cost adoption rate."""
    tables = Tables(spark, source)
    listings = cohorts.active_listings(tables)
    cohort_listings = salted_join(
        listings, cohorts.cohort_tokens(tables), "token_id", "left_semi"
    )
    return cohort_listings.select("token_id", "listing_id", cogs().alias("cogs"))


def cost_adoption_per_token(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of each token's active listings that have a cost."""
    counts = cohorts.listings_per_token(Tables(spark, source))
    return counts.withColumn(
        "cogs_adoption", safe_divide("costed_listings", "active_listings")
    )
