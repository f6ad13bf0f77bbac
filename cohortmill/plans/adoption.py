"""Feature adoption broken down by plan, month, seller size, region and onboarding stage."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from cohortmill.functions.business import is_paid, is_sale, region_group, token_state
from cohortmill.functions.dates import MICROS_PER_SECOND, micros_between, month_start
from cohortmill.functions.numbers import floor_div, safe_divide, share_of_rows
from cohortmill.operators.aggregates import scalar_aggregate, union_by_name, tally
from cohortmill.operators.joins import skew_join
from cohortmill.operators.ordered import exact_quantiles, partition_by_order
from cohortmill.plans import cohorts
from cohortmill.plans.adoption_snapshot import weighted_rate
from cohortmill.plans.cohorts import has
from cohortmill.schemas import MONEY_TOTAL
from cohortmill.sources.tables import Source, Tables

MILESTONE_TABLES = {"token": "auth_token", "product": "tracked_product"}


def adoption_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Report sellers, feature starts and summary e-mails by plan, counting clients once per plan."""
    tables = Tables(spark, source)
    subscriptions = tables["plan_subscription"].where(col("plan_id").isNotNull())
    plan_clients = subscriptions.select("plan_id", "client_id").distinct()
    facts = (cohorts.account_facts(tables), cohorts.settings_facts(tables))
    return (
        skew_join(
            plan_clients,
            cohorts.aggregate_seller_facts(tables, *facts),
            "client_id",
            "left",
        )
        .groupBy("plan_id", is_paid().alias("paid"))
        .agg(
            count("client_id").alias("clients"),
            count_if(has("positive_rows")).alias("sellers"),
            count_if(has("started_rows")).alias("started"),
            count_if(has("started_rows") & has("notified_rows")).alias("notified"),
        )
        .withColumn("started_rate", safe_divide("started", "sellers"))
        .withColumn("email_rate", safe_divide("notified", "started"))
    )


def adoption_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the published feature start and COGS adoption rates for each month's sellers.

    Only sales are historical; all other tables reflect their current state.
    """
    tables = Tables(spark, source)
    sales = tables["monthly_sales"].where(col("purchase_month").isNotNull())
    sellers = sales.where(is_sale()).select("purchase_month", "client_id").distinct()
    clients = tally(
        "client_id", cohorts.plan_facts(tables), cohorts.account_facts(tables)
    )
    paid_clients = clients.where(has("paid_subscriptions"))
    start_rates = (
        skew_join(sellers, paid_clients, "client_id", "left", nulls_match=True)
        .groupBy("purchase_month")
        .agg(
            count("*").alias("sellers"),
            count("paid_subscriptions").alias("paid_sellers"),
            weighted_rate("profit_started_rate"),
        )
    )
    # Collect months so tokens join to one row per client. The date range bounds the array size.
    paid_client_months = (
        sales.where(is_sale())
        .groupBy("client_id")
        .agg(collect_set("purchase_month").alias("months"))
        .join(paid_clients, "client_id", "left_semi")
    )
    token_months = (
        skew_join(cohorts.holdings(tables), paid_client_months, "client_id")
        .select("token_id", explode("months").alias("purchase_month"))
        .groupBy("token_id")
        .agg(collect_set("purchase_month").alias("months"))
    )
    cost_rates = (
        token_months.join(cohorts.listings_per_token(tables), "token_id")
        .withColumn("purchase_month", explode("months"))
        .groupBy("purchase_month")
        .agg(*cohorts.cost_adoption_totals())
        .select("purchase_month", "cogs_adoption")
    )
    return (
        sales.select("purchase_month")
        .distinct()
        .join(start_rates, "purchase_month", "left")
        .join(cost_rates, "purchase_month", "left")
        .fillna(0, ["sellers", "paid_sellers"])
    )


def adoption_by_sales_decile(spark: SparkSession, source: Source) -> DataFrame:
    """Report sales concentration and feature adoption by sales decile (1 = largest sellers)."""
    tables = Tables(spark, source)
    seller_facts = cohorts.drop_null_clients(
        cohorts.aggregate_seller_facts(tables, cohorts.account_facts(tables))
    )
    sellers = seller_facts.select(
        "client_id",
        "started_rows",
        col("positive_sales").cast(MONEY_TOTAL).alias("amount"),
    ).withColumn("largest_first", -col("amount"))
    ranked = partition_by_order(sellers, [], ["largest_first", "client_id"])
    decile = (
        floor_div((col("number") - 1) * 10, scalar_aggregate(ranked.rows, count("*")))
        + 1
    )
    deciles = (
        ranked.position("number")
        .rows.withColumn("decile", decile.cast("int"))
        .groupBy("decile")
        .agg(
            count("*").alias("sellers"),
            F.min("amount").alias("min_sales"),
            F.max("amount").alias("max_sales"),
            F.sum("amount").alias("total_sales"),
            share_of_rows(has("started_rows")).alias("started_rate"),
        )
    )
    sales_share = safe_divide(
        "total_sales", scalar_aggregate(ranked.rows, F.sum("amount"))
    ).alias("sales_share")
    return deciles.select(
        "decile",
        "sellers",
        "min_sales",
        "max_sales",
        "total_sales",
        sales_share,
        "started_rate",
    )


def cogs_adoption_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute COGS adoption for all active listings by token region and state, with all subtotals.

    A token with conflicting rows counts once in each of its cube cells, so a subtotal may be less
    than the sum of its parts. Cells are therefore deduplicated per token (at most 20) before summing.
    """
    tables = Tables(spark, source)
    token_cells = (
        tables["auth_token"]
        .where(col("token_id").isNotNull())
        .withColumn("region", explode(array(region_group(), lit("all"))))
        .withColumn("token_state", explode(array(token_state(), lit("all"))))
        .groupBy("token_id")
        .agg(collect_set(struct("region", "token_state")).alias("cells"))
    )
    return (
        token_cells.join(cohorts.listings_per_token(tables), "token_id", "left")
        .select(inline("cells"), "active_listings", "costed_listings")
        .groupBy("region", "token_state")
        .agg(count("*").alias("tokens"), *cohorts.cost_adoption_totals())
    )


def adoption_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the clients that reached each onboarding stage and all preceding stages."""
    tables = Tables(spark, source)
    connections = (
        tables["auth_token"].where("status").select("client_id", lit(1).alias("links"))
    )
    clients = tally(
        "client_id",
        cohorts.account_facts(tables),
        cohorts.plan_facts(tables),
        cohorts.sales_facts(tables),
        cohorts.listing_facts(tables),
        cohorts.settings_facts(tables),
        connections,
    )
    stages = {
        "account": has("account_rows"),
        "paid": has("paid_subscriptions"),
        "connected": has("links"),
        "selling": has("positive_rows"),
        "started": has("started_rows"),
        "costed": has("costed_listings"),
        "notified": has("notified_rows"),
    }
    cumulative_conditions = zip(stages, accumulate(stages.values(), and_))
    counts = clients.agg(
        *[
            count_if(condition).alias(stage)
            for stage, condition in cumulative_conditions
        ]
    )
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(stage).alias("clients"),
            safe_divide(stage, previous).alias("share_of_previous"),
        )
        for stage_no, (previous, stage) in enumerate(
            zip([lit(None), *stages], stages), start=1
        )
    ]
    return counts.select(inline(array(*stage_structs)))


def time_to_activation(spark: SparkSession, source: Source) -> DataFrame:
    """Report activated client counts and time to first token or tracked product by sign-up month.

    The median and 90th percentile of the time to activation are exact, in whole seconds.
    """
    tables = Tables(spark, source)
    cohort_keys = ["signup_month", "milestone"]
    signups = (
        cohorts.drop_null_clients(tables["client_account"])
        .where(col("signed_up_at").isNotNull())
        .groupBy("client_id")
        .agg(F.min("signed_up_at").alias("signed_up_at"))
        .withColumn("signup_month", month_start("signed_up_at"))
    )
    events = union_by_name(
        *[
            tables[table].select(
                "client_id", lit(milestone).alias("milestone"), "created_at"
            )
            for milestone, table in MILESTONE_TABLES.items()
        ]
    )
    elapsed_seconds = floor_div(
        micros_between("signed_up_at", "created_at"), MICROS_PER_SECOND
    )
    activation_times = (
        skew_join(events.distinct(), signups, "client_id")
        .where(col("created_at") >= col("signed_up_at"))
        .groupBy("client_id", *cohort_keys)
        .agg(F.min(elapsed_seconds).alias("wait"))
    )
    quantiles = exact_quantiles(
        activation_times,
        cohort_keys,
        "wait",
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
    )
    return (
        signups.groupBy("signup_month")
        .agg(count("*").alias("clients"))
        .withColumn("milestone", explode(lit(list(MILESTONE_TABLES))))
        .join(quantiles.withColumnRenamed("size", "reached"), cohort_keys, "left")
        .fillna({"reached": 0})
    )
