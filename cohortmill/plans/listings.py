"""Listing analytics by product: missing costs, cost outliers and tracking coverage."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim, when

from cohortmill.functions.business import (
    normalize_asin,
    cogs,
    is_costed,
    has_partial_costs,
)
from cohortmill.functions.numbers import indicator
from cohortmill.operators.aggregates import tally
from cohortmill.operators.joins import salted_join, skew_join
from cohortmill.operators.ordered import exact_quantiles
from cohortmill.operators.pooled import build_owned_items
from cohortmill.plans import cohorts
from cohortmill.plans.cohorts import has
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import materialize


def with_clean_asin(df: DataFrame) -> DataFrame:
    """Drop rows with a null or blank ASIN and normalize the remaining ASINs."""
    return df.where(trim("asin") != "").withColumn("asin", normalize_asin())


def missing_cost_worklist(
    spark: SparkSession, source: Source, products: int = 10
) -> DataFrame:
    """Return each paid seller's top products by number of listings without a valid cost."""
    tables = Tables(spark, source)
    uncosted = with_clean_asin(
        cohorts.active_listings(tables).where(~is_costed())
    ).select(
        "token_id",
        "asin",
        lit(1).alias("missing_listings"),
        indicator(has_partial_costs()).alias("half_entered"),
    )
    sellers = cohorts.aggregate_paid_seller_facts(tables)
    client_tokens = materialize(
        skew_join(cohorts.holdings(tables), sellers, "client_id", "left_semi")
    )
    top_products = build_owned_items(client_tokens, uncosted).top_items(
        "missing_listings", products
    )
    return top_products.select(
        "client_id", "place", "asin", "missing_listings", "half_entered"
    )


def listing_cost_outliers(
    spark: SparkSession, source: Source, factor: int = 10, min_peers: int = 5
) -> DataFrame:
    """Find active listings costing over ``factor`` times above or below the exact ASIN median."""
    listings = with_clean_asin(
        cohorts.active_listings(Tables(spark, source)).where(is_costed())
    )
    costed = listings.select("listing_id", "token_id", "asin", cogs().alias("cogs"))
    # An ASIN can only have outliers if max cost > min cost * factor, so sort only those ASINs.
    candidate_asins = (
        costed.groupBy("asin")
        .agg(
            count("*").alias("peers"),
            (F.max("cogs") > F.min("cogs") * factor).alias("spans"),
        )
        .where(col("spans") & (col("peers") >= min_peers))
    )
    candidates = materialize(
        salted_join(costed, candidate_asins, "asin", "left_semi"), "suspects"
    )
    medians = exact_quantiles(candidates, "asin", "cogs", median_cogs=Fraction(1, 2))
    cost, median = col("cogs"), col("median_cogs")
    direction = when(cost > median * factor, "high").when(cost * factor < median, "low")
    return (
        salted_join(candidates, medians, "asin")
        .select(
            *costed.columns,
            median,
            col("size").alias("peers"),
            direction.alias("direction"),
        )
        .where(col("direction").isNotNull())
    )


def own_vs_competitor_tracking(spark: SparkSession, source: Source) -> DataFrame:
    """Count each client's tracked ASINs by category: own, competitor and unlisted."""
    tables = Tables(spark, source)
    listings = with_clean_asin(cohorts.active_listings(tables)).select(
        "token_id", "asin"
    )
    tracked = with_clean_asin(cohorts.drop_null_clients(tables["tracked_product"]))
    tracked = tracked.select("client_id", "asin", lit(1).alias("tracked")).distinct()
    listed_asins = listings.select("asin", lit(1).alias("listed")).distinct()
    tracking_clients = tracked.select("client_id").distinct()
    client_tokens = skew_join(
        cohorts.holdings(tables), tracking_clients, "client_id", "left_semi"
    )
    owned = build_owned_items(client_tokens, listings.withColumn("own", lit(1)))
    products = owned.pairs(skew_join(tracked, listed_asins, "asin", "left"))
    category_flags = products.select(
        "client_id",
        indicator(has("tracked")).alias("tracked_asins"),
        indicator(has("tracked") & has("own")).alias("own_asins"),
        indicator(has("listed") & ~has("own")).alias("competitor_asins"),
        indicator(has("tracked") & ~has("listed")).alias("unlisted_asins"),
        indicator(~has("tracked")).alias("untracked_own_asins"),
    )
    return tally(
        "client_id", category_flags, *owned.left_out(products, "untracked_own_asins")
    )
