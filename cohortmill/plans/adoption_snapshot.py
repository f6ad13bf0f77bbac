"""The adoption snapshot: three adoption rates among paid sellers, and average tracked keywords.

The profits-started and e-mail rates are defined over joined rows, not clients: a seller with k
paid subscriptions and s started account rows fans out to k * k * s rows, or to k rows if it has
not started. To avoid that fan-out, each seller is aggregated to one row and weighted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cohortmill.functions.numbers import indicator, zero_if_null, safe_divide
from cohortmill.operators.aggregates import (
    scalar_aggregate,
    cross_join_single_rows,
    tally,
)
from cohortmill.operators.joins import skew_join
from cohortmill.plans import cohorts
from cohortmill.plans.cohorts import has
from cohortmill.plans.stamp import EXTRACT_RUN, RunContext
from cohortmill.schemas import DOUBLE
from cohortmill.sinks.datasets import date_partitioned_schema
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import materialize

RATES = ("profit_started_rate", "cogs_adoption", "summary_email_subscriptions")
MEASURES = (*RATES, "avg_keyword")
PUBLISHED_SCHEMA = date_partitioned_schema(**dict.fromkeys(MEASURES, DOUBLE))


def weighted_rate(name: str) -> Column:
    """Aggregate seller facts into the named rate: ``profit_started_rate`` or the e-mail rate."""
    numerator, denominator = _rate_contributions()[name]
    return safe_divide(F.sum(numerator), F.sum(denominator)).alias(name)


def compute_adoption_measures(tables: Tables) -> DataFrame:
    """Compute the four published measures as one row; a rate with an empty cohort is null.

    Paid sellers are materialized so all three rates use the same cohort, even on a live source.
    """
    sellers = materialize(_weighted_sellers(tables), "sellers")
    measure_dfs = (
        _seller_rates(sellers),
        _cost_rate(tables, sellers),
        _keyword_average(tables),
    )
    return cross_join_single_rows(*measure_dfs).select(*MEASURES)


def user_property_snapshot(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Return the row that the adoption job would publish."""
    return run.stamp(compute_adoption_measures(Tables(spark, source)))


def profit_started_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weighted share of paid sellers who have started the profits feature."""
    tables = Tables(spark, source)
    sellers = cohorts.aggregate_paid_seller_facts(tables, cohorts.account_facts(tables))
    return sellers.agg(weighted_rate("profit_started_rate"))


def summary_email_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weighted summary e-mail subscription rate of paid sellers who started profits."""
    sellers = _weighted_sellers(Tables(spark, source))
    return _seller_rates(sellers).select("summary_email_subscriptions")


def cogs_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of paid sellers' active listing rows with a positive cost of goods."""
    return _cost_rate(Tables(spark, source))


def avg_keyword(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Average the distinct phrase count over all clients that track a product, paid or not."""
    return run.stamp(_keyword_average(Tables(spark, source)))


def keywords_per_client(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct tracked products and phrases per client; null client IDs form one group."""
    tables = Tables(spark, source)
    products = cohorts.product_owners(tables).select(
        "client_id", indicator(col("product_id").isNotNull()).alias("products")
    )
    return tally("client_id", products, cohorts.keyword_facts(tables))


def adoption_weighting_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each published rate with an unweighted rate that counts each non-null client once."""
    tables = Tables(spark, source)
    sellers = _weighted_sellers(tables, cohorts.listing_facts(tables))
    started_count = count_if(has("started_rows"))
    seller_rates = sellers.agg(
        weighted_rate("profit_started_rate"),
        safe_divide(started_count, count("client_id")).alias(
            "profit_started_rate_per_client"
        ),
        weighted_rate("summary_email_subscriptions"),
        safe_divide(
            count_if(has("started_rows") & has("notified_rows")), started_count
        ).alias("summary_email_subscriptions_per_client"),
        avg(safe_divide("costed_listings", "active_listings")).alias(
            "cogs_adoption_per_client"
        ),
    )
    comparisons = [
        struct(
            lit(rate).alias("metric"),
            col(rate).alias("published"),
            col(f"{rate}_per_client").alias("per_client"),
        )
        for rate in RATES
    ]
    return cross_join_single_rows(seller_rates, _cost_rate(tables)).select(
        inline(array(*comparisons))
    )


def seller_rate_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each paid seller's leave-one-out lift: each rate minus the rate without that seller.

    The rates are row-weighted, so a single aggregator client can move them more than a product
    change does. A token shared by several paid sellers stays in the cohort when one is left out.
    """
    tables = Tables(spark, source)
    sellers = materialize(_weighted_sellers(tables), "sellers")
    sole_holder = when(count("*") == 1, F.max("client_id"))
    tokens = (
        skew_join(cohorts.holdings(tables), sellers, "client_id", "left_semi")
        .groupBy("token_id")
        .agg(sole_holder.alias("client_id"))
        .join(cohorts.listings_per_token(tables), "token_id")
    )
    listings = materialize(tally("client_id", tokens.drop("token_id")), "listings")
    rate_inputs = {
        rate: (sellers, *terms) for rate, terms in _rate_contributions().items()
    }
    rate_inputs["cogs_adoption"] = (
        listings,
        zero_if_null("costed_listings"),
        zero_if_null("active_listings"),
    )

    def compute_lift(rate: str) -> Column:
        cohort_df, numerator, denominator = rate_inputs[rate]
        totals = scalar_aggregate(
            cohort_df, array(F.sum(numerator), F.sum(denominator))
        )
        leave_one_out_rate = safe_divide(totals[0] - numerator, totals[1] - denominator)
        return (safe_divide(totals[0], totals[1]) - leave_one_out_rate).alias(
            f"{rate}_lift"
        )

    return sellers.join(listings, "client_id", "left").select(
        "client_id", *map(compute_lift, RATES)
    )


def _rate_contributions() -> dict[str, tuple[Column, Column]]:
    """Return the per-seller numerator and denominator expressions for each weighted rate."""
    # Cast to double because the cube of a hot key's row count can overflow a bigint.
    subscriptions = col("paid_subscriptions").cast("double")
    started_weight = subscriptions * subscriptions * col("started_rows")
    # A seller without settings counts as unsubscribed and stays in the denominator.
    settings_count = greatest("settings_rows", lit(1))
    return {
        "profit_started_rate": (
            started_weight,
            greatest(started_weight, subscriptions),
        ),
        "summary_email_subscriptions": (
            started_weight * col("notified_rows"),
            started_weight * settings_count,
        ),
    }


def _weighted_sellers(tables: Tables, *extra_facts: DataFrame) -> DataFrame:
    facts = (
        cohorts.account_facts(tables),
        cohorts.settings_facts(tables),
        *extra_facts,
    )
    return cohorts.aggregate_paid_seller_facts(tables, *facts)


def _seller_rates(sellers: DataFrame) -> DataFrame:
    return sellers.agg(*map(weighted_rate, _rate_contributions()))


def _cost_rate(tables: Tables, sellers: DataFrame | None = None) -> DataFrame:
    totals = cohorts.cohort_listing_counts(tables, sellers).agg(
        *cohorts.cost_adoption_totals()
    )
    return totals.select("cogs_adoption")


def _keyword_average(tables: Tables) -> DataFrame:
    tracking_clients = tables["tracked_product"].select("client_id")
    keyword_counts = tally("client_id", tracking_clients, cohorts.keyword_facts(tables))
    return keyword_counts.agg(avg("keywords").alias("avg_keyword"))
