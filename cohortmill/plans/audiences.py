"""Row-level views of the sellers, subscriptions, tokens and listings used in the adoption rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, xxhash64

from cohortmill.functions.business import (
    cogs,
    is_paid,
    is_sale,
    notification_on,
    report_flag_total,
)
from cohortmill.functions.numbers import ceil_div, indicator, safe_divide
from cohortmill.operators.aggregates import explode_range, scalar_aggregate, tally
from cohortmill.operators.joins import salted_join, skew_join
from cohortmill.operators.multisets import multiset_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.plans import cohorts
from cohortmill.plans.cohorts import has
from cohortmill.sources.tables import Source, Tables, read_table


def paid_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all subscriptions to a paid plan, active or ended."""
    subscriptions = read_table(spark, source, "plan_subscription")
    return subscriptions.where(is_paid()).select("client_id", "plan_id")


def latest_month_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return clients with a positive sales row in the latest month, including a null client ID."""
    sales = cohorts.latest_month_rows(Tables(spark, source))
    return sales.where(is_sale()).select("client_id", "purchase_month").distinct()


def seller_preview(spark: SparkSession, source: Source, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary sellers from the latest month."""
    return latest_month_sellers(spark, source).limit(num_rows)


def feature_enabled_paid_users(spark: SparkSession, source: Source) -> DataFrame:
    """Join each paid subscription to every ``profits_started`` account row of its client."""
    started_accounts = read_table(spark, source, "client_account").where(
        "profits_started"
    )
    subscriptions = paid_subscriptions(spark, source)
    return multiset_join(
        "client_id",
        started_accounts.select("client_id", "profits_started"),
        subscriptions,
    )


def paid_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per paid subscription of a latest-month seller, using a null-safe join."""
    sellers = latest_month_sellers(spark, source)
    subscriptions = paid_subscriptions(spark, source)
    return multiset_join("client_id", sellers, subscriptions, nulls_match=True)


def paid_sellers_not_started(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid subscriptions of sellers who have not started profits, with the total count."""
    tables = Tables(spark, source)
    sellers = cohorts.aggregate_paid_seller_facts(tables, cohorts.account_facts(tables))
    not_started = sellers.where(~has("started_rows"))
    subscriptions = paid_subscriptions(spark, source)
    return salted_join(
        subscriptions, not_started, "client_id", "left_semi", nulls_match=True
    ).select(
        "client_id",
        cohorts.latest_month(tables).alias("purchase_month"),
        "plan_id",
        scalar_aggregate(not_started, F.sum("paid_subscriptions")).alias("total_rows"),
    )


def notification_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each settings row counts as having summary e-mails enabled."""
    settings = read_table(spark, source, "report_settings")
    return settings.select("client_id", notification_on().alias("notification_on"))


def summary_email_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Return the e-mail status of paid sellers who have started profits.

    ``on_by_null`` flags sellers whose e-mails count as enabled only because a setting is null.
    """
    tables = Tables(spark, source)
    settings = cohorts.drop_null_clients(tables["report_settings"])
    opt_in_facts = settings.select(
        "client_id", indicator(report_flag_total() != 0).alias("chosen_rows")
    )
    sellers = cohorts.aggregate_paid_seller_facts(
        tables,
        cohorts.account_facts(tables),
        cohorts.settings_facts(tables),
        opt_in_facts,
    )
    return sellers.where(has("started_rows")).select(
        "client_id",
        "settings_rows",
        has("notified_rows").alias("notification_on"),
        (has("notified_rows") & ~has("chosen_rows")).alias("on_by_null"),
    )


def active_listing_cogs(spark: SparkSession, source: Source) -> DataFrame:
    """Return every active listing with its cost of goods.

    A ``Database`` source is read in parallel batches, with predicate pushdown and column
    pruning.
    """
    listings = cohorts.active_listings(Tables(spark, source))
    return listings.select("token_id", "asin", cogs().alias("cogs"))


def paid_client_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per combination of a client's paid subscription, token and account (if any).

    Computes the row count of each (client, token) pair first, then explodes it in chunks across
    many tasks.
    """
    tables = Tables(spark, source)
    clients = tally(
        "client_id", cohorts.plan_facts(tables), cohorts.account_facts(tables)
    )
    tokens = tables["auth_token"].where(col("token_id").isNotNull())
    client_tokens = tokens.groupBy("client_id", "token_id").agg(
        count("*").alias("token_rows")
    )
    account_count = greatest("account_rows", lit(1))
    repeat_count = col("token_rows") * col("paid_subscriptions") * account_count
    pair_counts = skew_join(
        client_tokens, clients.where(has("paid_subscriptions")), "client_id"
    ).select("client_id", "token_id", repeat_count.alias("repeats"))
    return explode_range(pair_counts, "copy", "repeats").select("client_id", "token_id")


def paid_seller_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Return the token cohort of the cost adoption rate, with each token's listing counts."""
    tables = Tables(spark, source)
    seller_tokens = skew_join(
        cohorts.holdings(tables),
        cohorts.aggregate_paid_seller_facts(tables),
        "client_id",
    )
    return cohorts.with_listing_counts(seller_tokens, tables).select(
        "client_id",
        "token_id",
        cohorts.latest_month(tables).alias("purchase_month"),
        "paid_subscriptions",
        "active_listings",
        "costed_listings",
    )


def build_client_properties(tables: Tables) -> DataFrame:
    """Build one row per account with plan, sales, feature, token, cost and keyword properties."""
    active_tokens = (
        tables["auth_token"]
        .where(col("status") & col("token_id").isNotNull())
        .select("client_id", "token_id")
        .distinct()
        .select("client_id", lit(1).alias("active_tokens"))
    )
    clients = tally(
        "client_id",
        cohorts.account_facts(tables),
        cohorts.plan_facts(tables),
        cohorts.sales_facts(tables),
        cohorts.settings_facts(tables),
        cohorts.listing_facts(tables),
        cohorts.keyword_facts(tables),
        active_tokens,
    )
    return clients.where(has("account_rows")).select(
        "client_id",
        has("paid_subscriptions").alias("paid"),
        has("positive_rows").alias("seller"),
        has("started_rows").alias("profits_started"),
        has("notified_rows").alias("notification_on"),
        "active_tokens",
        "active_listings",
        "costed_listings",
        "keywords",
    )


def paid_seller_sample(
    spark: SparkSession, source: Source, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a deterministic stratified sample of paid sellers for surveys or campaign holdouts.

    From each stratum of n sellers, selects the ceil(n / one_in) with the lowest seeded hash, so the
    sample does not depend on row order or partitioning. Each row includes its sampling weight.
    """
    tables = Tables(spark, source)
    strata_cols = ["profits_started", "notification_on"]
    facts = (cohorts.account_facts(tables), cohorts.settings_facts(tables))
    sellers = cohorts.drop_null_clients(
        cohorts.aggregate_paid_seller_facts(tables, *facts)
    ).select(
        "client_id",
        has("started_rows").alias("profits_started"),
        has("notified_rows").alias("notification_on"),
        xxhash64(lit(seed), "client_id").alias("ticket"),
    )
    ordered_by_hash = partition_by_order(sellers, strata_cols, ["ticket", "client_id"])
    # Safe to broadcast: two boolean flags give at most four strata.
    stratum_sizes = ordered_by_hash.rows.groupBy(*strata_cols).agg(
        count("*").alias("stratum_size")
    )
    sample_size = ceil_div("stratum_size", one_in)
    return (
        ordered_by_hash.position("turn")
        .rows.join(broadcast(stratum_sizes), strata_cols)
        .where(col("turn") <= sample_size)
        .select(
            "client_id",
            *strata_cols,
            "stratum_size",
            safe_divide("stratum_size", sample_size).alias("weight"),
        )
    )
