"""Next-month seller predictions, with the latest month held out for evaluation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    when,
)

from cohortmill.functions.dates import month_index
from cohortmill.functions.numbers import zero_if_null
from cohortmill.models.linear import fit_linear_regression, fit_logistic_regression
from cohortmill.operators.aggregates import scalar_aggregate
from cohortmill.plans import cohorts
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import materialize

FEATURES = (
    "level",
    "recent_level",
    "usual_level",
    "recent_months",
    "experience",
    "regularity",
)

# Cap forecasts so they cannot overflow the money total type.
MAX_LOG_SALES = math.log(1e26)


def seller_churn_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return predicted and actual churn in the latest month for the previous month's sellers."""
    train_df, test_df = _build_train_and_forecast_sets(Tables(spark, source))
    churned = col("next_sales") == 0
    risk = fit_logistic_regression(train_df, FEATURES, churned)
    return test_df.select("client_id", churned.alias("churned"), risk.alias("risk"))


def seller_sales_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual sales in the latest month for the previous month's sellers.

    The model is fitted on ``log1p`` sales, so it targets relative error and handles zero sales.
    """
    train_df, test_df = _build_train_and_forecast_sets(Tables(spark, source))
    log_sales = fit_linear_regression(train_df, FEATURES, log1p("next_sales"))
    return test_df.select(
        "client_id",
        col("positive_sales").alias("previous_sales"),
        col("next_sales").alias("actual_sales"),
        expm1(least(greatest(log_sales, lit(0.0)), lit(MAX_LOG_SALES))).alias(
            "forecast"
        ),
    )


def _build_train_and_forecast_sets(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Build historical features and a next-month sales label for each client-month with sales.

    Returns the training set (labels before the latest month) and the test set (labels in it).
    """
    client_window = Window.partitionBy("client_id").orderBy("month")
    history_window = client_window.rangeBetween(Window.unboundedPreceding, 0)
    recent_window = client_window.rangeBetween(-2, 0)
    sells_next_month = lead("month").over(client_window) == col("month") + 1
    next_sales = zero_if_null(
        when(sells_next_month, lead("positive_sales").over(client_window))
    )
    latest_month = scalar_aggregate(
        cohorts.valid_monthly_sales(tables), month_index(F.max("purchase_month"))
    )
    tenure = col("month") - F.min("month").over(history_window) + 1
    examples = materialize(
        cohorts.client_monthly_sales(tables)
        .where(col("positive_sales") > 0)
        .withColumns(
            {"month": month_index("purchase_month"), "level": log1p("positive_sales")}
        )
        .select(
            "client_id",
            "positive_sales",
            "level",
            avg("level").over(recent_window).alias("recent_level"),
            avg("level").over(history_window).alias("usual_level"),
            count("*").over(recent_window).alias("recent_months"),
            log(count("*").over(history_window)).alias("experience"),
            (count("*").over(history_window) / tenure).alias("regularity"),
            next_sales.alias("next_sales"),
            (latest_month - col("month")).alias("months_ago"),
        ),
        "seller-months",
    )
    return examples.where(col("months_ago") > 1), examples.where(col("months_ago") == 1)
