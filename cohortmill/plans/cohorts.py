"""Client and token cohorts shared by the reports.

Each fact builder (``sales_facts``, ``plan_facts``, etc.) returns ``client_id`` and a few additive
measures. ``tally`` sums any combination of them per client in one shuffle, which avoids
many-to-many joins between tables with duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cohortmill.functions.business import is_costed, is_paid, is_sale, notification_on
from cohortmill.functions.dates import month_start
from cohortmill.functions.numbers import sum_money, indicator, zero_if_null, safe_divide
from cohortmill.operators.aggregates import scalar_aggregate, tally
from cohortmill.operators.joins import skew_join
from cohortmill.operators.pooled import build_owned_items
from cohortmill.sources.tables import Tables


def latest_month(tables: Tables) -> Column:
    """Return the latest month in the whole sales table, even if it has no positive sales."""
    return scalar_aggregate(tables["monthly_sales"], F.max("purchase_month"))


def latest_month_rows(tables: Tables) -> DataFrame:
    """Return all sales rows for the latest month."""
    return tables["monthly_sales"].where(col("purchase_month") == latest_month(tables))


def sales_facts(tables: Tables) -> DataFrame:
    """Return the latest month's ``positive_rows``, ``positive_sales`` and ``net_sales`` facts."""
    return latest_month_rows(tables).select(
        "client_id",
        indicator(is_sale()).alias("positive_rows"),
        when(is_sale(), col("gross_sales")).alias("positive_sales"),
        col("gross_sales").alias("net_sales"),
    )


def plan_facts(tables: Tables) -> DataFrame:
    """Return ``paid_subscriptions`` facts, regardless of subscription dates."""
    paid_subscriptions = tables["plan_subscription"].where(is_paid())
    return paid_subscriptions.select("client_id", lit(1).alias("paid_subscriptions"))


def account_facts(tables: Tables) -> DataFrame:
    """Return ``account_rows`` and ``started_rows`` (profits feature started) facts."""
    return drop_null_clients(tables["client_account"]).select(
        "client_id",
        lit(1).alias("account_rows"),
        indicator("profits_started").alias("started_rows"),
    )


def settings_facts(tables: Tables) -> DataFrame:
    """Return ``settings_rows`` and ``notified_rows`` (e-mails enabled) facts."""
    return drop_null_clients(tables["report_settings"]).select(
        "client_id",
        lit(1).alias("settings_rows"),
        indicator(notification_on()).alias("notified_rows"),
    )


def listing_facts(tables: Tables) -> DataFrame:
    """Return ``active_listings`` and ``costed_listings`` facts for each client's tokens."""
    return skew_join(holdings(tables), listings_per_token(tables), "token_id").drop(
        "token_id"
    )


def keyword_facts(tables: Tables) -> DataFrame:
    """Count the distinct phrases across each client's tracked products as ``keywords``."""
    keywords = linked_keywords(tables["tracked_keyword"])
    phrases = keywords.select("product_id", "phrase_id", lit(1).alias("uses"))
    return build_owned_items(product_owners(tables), phrases).item_counts("keywords")


def has(count_col: str) -> Column:
    """Return a predicate that is true when the count column is positive."""
    return col(count_col) > 0


def drop_null_clients(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``client_id``."""
    return df.where(col("client_id").isNotNull())


def aggregate_seller_facts(tables: Tables, *facts: DataFrame) -> DataFrame:
    """Aggregate sales and ``facts`` per latest-month seller; null client IDs form one group."""
    return tally("client_id", sales_facts(tables), *facts).where(has("positive_rows"))


def aggregate_paid_seller_facts(tables: Tables, *facts: DataFrame) -> DataFrame:
    """Aggregate facts for sellers with a paid subscription; ``client_id`` matching is null-safe."""
    return aggregate_seller_facts(tables, plan_facts(tables), *facts).where(
        has("paid_subscriptions")
    )


def with_profits_started(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``profits_started``, true if any of the client's account rows has the flag set."""
    started_accounts = tables["client_account"].where("profits_started")
    flags = started_accounts.select("client_id", "profits_started").distinct()
    return skew_join(df, flags, "client_id", "left").fillna({"profits_started": False})


def holdings(tables: Tables) -> DataFrame:
    """Return distinct non-null (client, token) pairs, regardless of token status."""
    tokens = drop_null_clients(tables["auth_token"]).where(col("token_id").isNotNull())
    return tokens.select("client_id", "token_id").distinct()


def cohort_tokens(tables: Tables, sellers: DataFrame | None = None) -> DataFrame:
    """Return the distinct token IDs held by ``sellers``, which defaults to the paid sellers."""
    sellers = sellers or aggregate_paid_seller_facts(tables)
    seller_tokens = skew_join(holdings(tables), sellers, "client_id", "left_semi")
    return seller_tokens.select("token_id").distinct()


def active_listings(tables: Tables) -> DataFrame:
    """Return active listing rows, treating a null ``is_active`` as inactive."""
    return tables["listing"].where("is_active")


def listings_per_token(tables: Tables) -> DataFrame:
    """Pre-aggregate active and costed listing counts per token to avoid joining listing rows."""
    listings = active_listings(tables).where(col("token_id").isNotNull())
    return listings.groupBy("token_id").agg(
        count("*").alias("active_listings"),
        count_if(is_costed()).alias("costed_listings"),
    )


def cohort_listing_counts(
    tables: Tables, sellers: DataFrame | None = None
) -> DataFrame:
    """Return active and costed listing counts for paid sellers' tokens with active listings."""
    return listings_per_token(tables).join(
        cohort_tokens(tables, sellers), "token_id", "left_semi"
    )


def with_listing_counts(tokens: DataFrame, tables: Tables) -> DataFrame:
    """Add ``active_listings`` and ``costed_listings`` by ``token_id``, defaulting to 0."""
    joined = skew_join(tokens, listings_per_token(tables), "token_id", "left")
    return joined.fillna(0, ["active_listings", "costed_listings"])


def cost_adoption_totals() -> list[Column]:
    """Return aggregates for active and costed listing totals and their ratio, ``cogs_adoption``."""
    active_total = F.sum("active_listings")
    costed_total = F.sum("costed_listings")
    return [
        zero_if_null(active_total).alias("active_listings"),
        zero_if_null(costed_total).alias("costed_listings"),
        safe_divide(costed_total, active_total).alias("cogs_adoption"),
    ]


def product_owners(tables: Tables) -> DataFrame:
    """Return distinct (tracked product, client) pairs; either ID may be null."""
    return tables["tracked_product"].select("product_id", "client_id").distinct()


def linked_keywords(keywords: DataFrame) -> DataFrame:
    """Drop keyword rows with a null ``product_id`` or ``phrase_id``."""
    return keywords.where(col("product_id").isNotNull() & col("phrase_id").isNotNull())


def product_phrases(tables: Tables) -> DataFrame:
    """Return distinct (product, tracked phrase) pairs."""
    return (
        linked_keywords(tables["tracked_keyword"])
        .select("product_id", "phrase_id")
        .distinct()
    )


def valid_monthly_sales(tables: Tables) -> DataFrame:
    """Drop sales rows with a null client or month, and truncate dates to the start of the month."""
    sales = drop_null_clients(tables["monthly_sales"]).where(
        col("purchase_month").isNotNull()
    )
    return sales.withColumn("purchase_month", month_start("purchase_month"))


def client_monthly_sales(tables: Tables) -> DataFrame:
    """Aggregate ``net_sales`` and ``positive_sales`` per client and month.

    Each client has at most one row per month, so windows partitioned by client are safe from skew,
    even for an aggregator client.
    """
    return (
        valid_monthly_sales(tables)
        .groupBy("client_id", "purchase_month")
        .agg(
            sum_money("gross_sales").alias("net_sales"),
            sum_money(when(is_sale(), col("gross_sales"))).alias("positive_sales"),
        )
    )


def selling_months(tables: Tables) -> DataFrame:
    """Return distinct (client, month) pairs with at least one positive sales row."""
    return (
        valid_monthly_sales(tables)
        .where(is_sale())
        .select("client_id", "purchase_month")
        .distinct()
    )
