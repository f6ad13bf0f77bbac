"""Monthly seller analytics: acquisition, growth, retention and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    last_day,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from cohortmill.functions.business import is_sale
from cohortmill.functions.dates import (
    epoch_micros,
    ceil_to_date,
    midnight,
    month_index,
    month_start,
)
from cohortmill.functions.numbers import (
    is_true,
    sum_money,
    indicator,
    zero_if_null,
    safe_divide,
)
from cohortmill.operators.aggregates import scalar_aggregate, tally, top_k
from cohortmill.operators.calendars import build_monthly_calendar, so_far
from cohortmill.operators.joins import salted_join, skew_join
from cohortmill.plans import cohorts
from cohortmill.sources.tables import Source, Tables, read_table


def seller_retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly seller retention, with cohorts by first sale month and ``profits_started``."""
    tables = Tables(spark, source)
    cohort_keys = ["cohort_month", "profits_started"]
    first_month = F.min("purchase_month").over(Window.partitionBy("client_id"))
    seller_months = cohorts.selling_months(tables).withColumn(
        "cohort_month", first_month
    )
    cohort_age = month_index("purchase_month") - month_index("cohort_month")
    retained = (
        cohorts.with_profits_started(seller_months, tables)
        .groupBy(*cohort_keys, cohort_age.alias("age"))
        .count()
        .groupBy(*cohort_keys)
        .agg(map_from_entries(collect_list(struct("age", "count"))).alias("by_age"))
    )
    last_month = scalar_aggregate(
        cohorts.valid_monthly_sales(tables), month_index(F.max("purchase_month"))
    )
    return (
        retained.withColumn("last_age", last_month - month_index("cohort_month"))
        .withColumn("months_since", explode(sequence(lit(0), "last_age")))
        .select(
            *cohort_keys,
            "months_since",
            col("by_age")[0].alias("cohort_size"),
            zero_if_null(try_element_at("by_age", "months_since")).alias("retained"),
        )
        .withColumn("retention", safe_divide("retained", "cohort_size"))
    )


def seller_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, reactivated and churned sellers for each month."""
    tables = Tables(spark, source)
    month = month_index("purchase_month")
    months_since_sale = month - lag(month).over(
        Window.partitionBy("client_id").orderBy("purchase_month")
    )
    status_flags = cohorts.selling_months(tables).select(
        "purchase_month",
        lit(1).alias("sellers"),
        indicator(months_since_sale.isNull()).alias("new_sellers"),
        indicator(months_since_sale == 1).alias("retained"),
        indicator(months_since_sale > 1).alias("returned"),
    )
    calendar = build_monthly_calendar(
        cohorts.valid_monthly_sales(tables), "purchase_month"
    )
    # The unpartitioned window is safe because its input has only one row per month.
    previous_sellers = lag("sellers", default=0).over(Window.orderBy("purchase_month"))
    monthly_counts = tally("purchase_month", status_flags, calendar)
    return monthly_counts.withColumn("lost", previous_sellers - col("retained"))


def seller_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled monthly sales per client, with growth, trailing 3-month sum and streak."""
    client_window = Window.partitionBy("client_id").orderBy("purchase_month")
    month = month_index("purchase_month")
    gap = coalesce(lead(month).over(client_window) - month - 1, lit(0))
    gap_filled = (
        cohorts.client_monthly_sales(Tables(spark, source))
        .withColumn("gap", gap)
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .select(
            "client_id",
            add_months("purchase_month", "step").alias("purchase_month"),
            zero_if_null(when(col("step") == 0, col("net_sales"))).alias("net_sales"),
        )
    )
    sales = col("net_sales")
    previous_sales = lag("net_sales").over(client_window)
    cumulative_window = so_far("purchase_month", by="client_id")
    last_inactive_month = coalesce(
        F.max(when(sales <= 0, month)).over(cumulative_window),
        F.min(month).over(cumulative_window) - 1,
    )
    return gap_filled.withColumns(
        {
            "growth": when(
                previous_sales > 0, safe_divide(sales - previous_sales, previous_sales)
            ),
            "trailing_sales": F.sum(sales).over(client_window.rowsBetween(-2, 0)),
            "streak": month - last_inactive_month,
        }
    )


def top_upgrade_candidates(
    spark: SparkSession, source: Source, leads: int = 20
) -> DataFrame:
    """Return upgrade leads: each month's top sellers that have never had a paid plan."""
    tables = Tables(spark, source)
    monthly_sales = (
        cohorts.drop_null_clients(tables["monthly_sales"])
        .where(col("purchase_month").isNotNull())
        .groupBy("purchase_month", "client_id")
        .agg(F.sum("gross_sales").alias("net_sales"))
    )
    paid_clients = cohorts.plan_facts(tables).distinct()
    candidates = skew_join(
        monthly_sales.where(col("net_sales") > 0),
        paid_clients,
        "client_id",
        "left_anti",
    )
    totals = candidates.groupBy("purchase_month").agg(
        F.sum("net_sales").alias("month_sales")
    )
    share = safe_divide("net_sales", "month_sales").alias("sales_share")
    return (
        top_k(candidates, "purchase_month", [desc("net_sales"), "client_id"], leads)
        .join(totals, "purchase_month")
        .select("purchase_month", "place", "client_id", "net_sales", share)
    )


def sales_by_plan_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute monthly sales to each client's active plan as of the start of the month.

    If several are active, use the latest start, then the lowest ID. If none is, the plan is null.
    """
    tables = Tables(spark, source)
    sales = (
        tables["monthly_sales"]
        .where(col("purchase_month").isNotNull())
        .groupBy("client_id", "purchase_month")
        .agg(
            count("*").alias("row_count"),
            bool_or(is_sale()).alias("sells"),
            F.sum("gross_sales").alias("net_sales"),
        )
    )
    precedence = struct((-epoch_micros("started_at")).alias("latest_first"), "plan_id")
    plan_intervals = (
        tables["plan_subscription"]
        .where(col("plan_id").isNotNull() & col("started_at").isNotNull())
        .select(
            "client_id",
            ceil_to_date("started_at").alias("first_day"),
            ceil_to_date("ended_at").alias("stop_day"),
            precedence.alias("plan"),
        )
    )
    # Each subscription matches one row per sales month, so the month count bounds join fan-out.
    as_of_date = col("purchase_month")
    active_plans = (
        salted_join(
            plan_intervals, sales.select("client_id", "purchase_month"), "client_id"
        )
        .where(
            (col("first_day") <= as_of_date) & ~is_true(col("stop_day") <= as_of_date)
        )
        .groupBy("client_id", "purchase_month")
        .agg(F.min("plan")["plan_id"].alias("plan_id"))
    )
    return (
        sales.join(active_plans, ["client_id", "purchase_month"], "left")
        .groupBy("purchase_month", "plan_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_if(col("sells") & col("client_id").isNotNull()).alias("sellers"),
            sum_money("net_sales").alias("net_sales"),
        )
    )


def late_sales_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly seller counts and sales with and without late-arriving rows.

    A row is late if loaded at or after 00:00 on the second day of the following month.
    """
    sales = read_table(spark, source, "monthly_sales").where(
        col("purchase_month").isNotNull()
    )
    cutoff = midnight(date_add(last_day("purchase_month"), 2))
    is_late = is_true(col("loaded_at") >= cutoff)
    is_client_sale = is_sale() & col("client_id").isNotNull()
    return (
        sales.groupBy(month_start("purchase_month").alias("month"), "client_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_late).alias("late_rows"),
            bool_or(is_client_sale & ~is_late).alias("sells_on_time"),
            bool_or(is_client_sale).alias("sells"),
            F.sum(when(~is_late, col("gross_sales"))).alias("sales_on_time"),
            F.sum("gross_sales").alias("sales_final"),
        )
        .groupBy(col("month").alias("purchase_month"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("late_rows").alias("late_rows"),
            count_if("sells_on_time").alias("sellers_on_time"),
            count_if("sells").alias("sellers_final"),
            sum_money("sales_on_time").alias("sales_on_time"),
            sum_money("sales_final").alias("sales_final"),
        )
    )
