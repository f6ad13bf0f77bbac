"""Lookup queries for accounts, subscriptions and email settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cohortmill.functions.business import is_paid, report_flag_total
from cohortmill.functions.dates import day_of, midnight, partition_values, report_time
from cohortmill.functions.numbers import is_true
from cohortmill.operators.aggregates import create_literal_df, scalar_aggregate
from cohortmill.operators.multisets import multiset_join
from cohortmill.plans.stamp import EXTRACT_RUN, RunContext
from cohortmill.schemas import DATABASE_BY_TABLE
from cohortmill.sources.tables import Source, Tables, read_table


def source_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the row count of each source table."""
    tables = Tables(spark, source)
    row_counts = {
        name: scalar_aggregate(tables[name], count("*")) for name in DATABASE_BY_TABLE
    }
    return create_literal_df(spark, [row_counts])


def account_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts with the column names used by the dashboards."""
    accounts = read_table(spark, source, "client_account")
    return accounts.toDF("account_id", "uses_profits", "member_since")


def started_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return account rows that have started the profits feature; a null flag counts as false."""
    accounts = read_table(spark, source, "client_account")
    return accounts.where(is_true("profits_started")).select(
        "client_id", "signed_up_at"
    )


def signup_local_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sign-up timestamp with its equivalent in the reporting time zone."""
    accounts = read_table(spark, source, "client_account").select(
        "client_id", "signed_up_at"
    )
    return accounts.withColumn("local_at", report_time("signed_up_at"))


def signups_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count account rows by sign-up date."""
    accounts = read_table(spark, source, "client_account")
    return accounts.groupBy(day_of("signed_up_at").alias("date")).agg(
        count("*").alias("signups")
    )


def signups_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count account rows by sign-up year and month."""
    daily_signups = signups_per_day(spark, source).withColumns(partition_values("date"))
    return daily_signups.groupBy("year", "month").agg(F.sum("signups").alias("signups"))


def paid_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscriptions for each paid plan."""
    paid_subscriptions = read_table(spark, source, "plan_subscription").where(is_paid())
    return paid_subscriptions.groupBy("plan_id").agg(count("*").alias("subscriptions"))


def running_subscriptions(
    spark: SparkSession, source: Source, run: RunContext = EXTRACT_RUN
) -> DataFrame:
    """Return subscriptions active at the start of the run date; pass ``RunContext()`` for today."""
    as_of = midnight(lit(run.run_date))
    is_active = (col("started_at") <= as_of) & ~is_true(col("ended_at") <= as_of)
    return read_table(spark, source, "plan_subscription").where(is_active)


def paid_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each account's earliest sign-up to its paid subscriptions."""
    tables = Tables(spark, source)
    accounts_by_client = tables["client_account"].groupBy("client_id")
    first_signups = accounts_by_client.agg(F.min("signed_up_at").alias("signed_up_at"))
    paid_subscriptions = tables["plan_subscription"].where(is_paid()).drop("ended_at")
    return multiset_join("client_id", first_signups, paid_subscriptions)


def subscription_context(spark: SparkSession, source: Source) -> DataFrame:
    """Left join subscriptions to token and account rows on ``client_id``."""
    tables = Tables(spark, source)
    return multiset_join(
        "client_id",
        tables["plan_subscription"].select("client_id", "plan_id"),
        tables["auth_token"].select("client_id", "token_id"),
        tables["client_account"].select("client_id", "profits_started"),
        how="left",
    )


def report_flag_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each settings row with the flag total that determines whether emails are enabled."""
    return read_table(spark, source, "report_settings").withColumn(
        "total", report_flag_total()
    )
