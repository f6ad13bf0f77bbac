"""Lookup queries for monthly sales and the latest month's sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cohortmill.operators.multisets import multiset_join
from cohortmill.plans import cohorts
from cohortmill.plans.audiences import latest_month_sellers, paid_subscriptions
from cohortmill.schemas import BIGINT, DATE, DOUBLE, conform_to_schema, build_schema
from cohortmill.sources.tables import Source, Tables, read_table

CHART_SCHEMA = build_schema(purchase_month=DATE, net_sales=DOUBLE, row_count=BIGINT)


def latest_sales_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest sales month, which determines the sellers in the adoption snapshot."""
    sales = read_table(spark, source, "monthly_sales")
    return sales.agg(F.max("purchase_month").alias("purchase_month"))


def latest_month_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sales rows for the latest month, including refunds."""
    return cohorts.latest_month_rows(Tables(spark, source))


def largest_sales(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` rows by gross sales, to sanity-check a data load."""
    sales = read_table(spark, source, "monthly_sales")
    return sales.orderBy(desc("gross_sales"), *sales.columns).limit(limit)


def sales_as_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Cast sales amounts to doubles and integer cents, for tools without a decimal type."""
    return read_table(spark, source, "monthly_sales").select(
        "client_id",
        "purchase_month",
        col("gross_sales").cast("double").alias("amount"),
        (col("gross_sales") * 100).cast("bigint").alias("cents"),
    )


def sales_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly totals conformed to the sales chart schema."""
    sales_by_month = read_table(spark, source, "monthly_sales").groupBy(
        "purchase_month"
    )
    totals = sales_by_month.agg(
        count("*").alias("row_count"), F.sum("gross_sales").alias("net_sales")
    )
    return conform_to_schema(totals, CHART_SCHEMA)


def seller_paid_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Left join sellers to their paid plans, using null-safe equality on ``client_id``."""
    sellers = latest_month_sellers(spark, source)
    plans = paid_subscriptions(spark, source)
    return multiset_join("client_id", sellers, plans, how="left", nulls_match=True)


def seller_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all subscriptions, free or paid, of sellers with a non-null ``client_id``."""
    subscriptions = read_table(spark, source, "plan_subscription")
    return multiset_join(
        "client_id", latest_month_sellers(spark, source), subscriptions
    )


def sellers_without_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return sellers missing from the account table; they count as not having started profits."""
    accounts = (
        read_table(spark, source, "client_account").select("client_id").distinct()
    )
    return latest_month_sellers(spark, source).join(accounts, "client_id", "left_anti")
