"""Analyst-style SQL reports over the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortmill.functions.business import FREE_PLAN_MARKER
from cohortmill.sinks.lake import Lake
from cohortmill.sources.lake_sql import run_sql, stage_query
from cohortmill.sources.tables import Source

# Each visit counts its user as active for seven days or until their next visit, whichever is first.
# Summing these intervals gives exact 7-day active users without a distinct count over 7x the rows.
DAILY_USAGE_SQL = """
WITH visits AS (
    SELECT CAST(ts AS DATE) AS event_date, event_type, user_id, count(*) AS event_rows
    FROM events
    WHERE ts IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, least(7, datediff(lead(event_date) OVER by_day, event_date)) AS days
    FROM visits
    WINDOW by_day AS (PARTITION BY event_type, user_id ORDER BY event_date)
), cohorts AS (
    SELECT event_date, event_type, days, sum(event_rows) AS event_rows, count(user_id) AS users
    FROM spans
    GROUP BY ALL
), daily AS (
    SELECT date_add(event_date, later) AS event_date, event_type,
           sum(event_rows) FILTER (WHERE later = 0) AS event_rows,
           sum(users) FILTER (WHERE later = 0) AS users,
           sum(users) AS users_7d
    FROM cohorts LATERAL VIEW explode(sequence(0, days - 1)) AS later
    GROUP BY ALL
)
SELECT *, try_divide(users, users_7d) AS stickiness FROM daily WHERE event_rows > 0
"""

TOKEN_LISTINGS_SQL = """
WITH tokens AS (
    SELECT DISTINCT token_id, region
    FROM auth_token
    WHERE status AND token_id IS NOT NULL AND region IN ('EU', 'FE', 'NA')
), counts AS (
    SELECT token_id, count(*) AS total, count_if(is_active) AS active
    FROM listing
    GROUP BY token_id
)
SELECT token_id, region, coalesce(total, 0) AS listings, active / total AS active_share,
       total IS NOT NULL AS has_listings
FROM tokens LEFT JOIN counts USING (token_id)
"""

# Analyst-facing report with array columns, a struct column and a duplicate column name.
KEYWORD_SHEET_SQL = """
WITH products AS (
    SELECT product_id, min(asin) AS asin, count(*) AS row_count
    FROM tracked_product WHERE product_id IS NOT NULL GROUP BY product_id
), pairs AS (
    SELECT product_id, phrase_id, count(*) AS row_count,
           min(added_at) AS first, max(added_at) AS last
    FROM tracked_keyword WHERE product_id IS NOT NULL GROUP BY ALL
), keywords AS (
    SELECT product_id, sort_array(collect_list(phrase_id)) AS phrase_ids,
           sum(row_count) AS row_count, struct(min(first) AS first, max(last) AS last) AS added
    FROM pairs GROUP BY product_id
), texts AS (
    SELECT product_id, sort_array(collect_set(phrase)) AS phrases
    FROM pairs JOIN (SELECT DISTINCT phrase_id, phrase FROM search_phrase) USING (phrase_id)
    GROUP BY product_id
)
SELECT product_id, asin, coalesce(phrase_ids, array()) AS phrase_ids,
       coalesce(phrases, array()) AS phrases, added, products.row_count,
       coalesce(keywords.row_count, 0) AS row_count
FROM products LEFT JOIN keywords USING (product_id) LEFT JOIN texts USING (product_id)
"""

PLAN_SIZES_SQL = """
SELECT plan_id, NOT contains(plan_id, :free_mark) AS paid, count(*) AS subscriptions,
       count_if(ended_at IS NULL) AS running
FROM plan_subscription
GROUP BY plan_id
"""


def lake_sql_daily_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily and rolling 7-day active users per event type in the lake's event log."""
    return run_sql(
        spark,
        DAILY_USAGE_SQL,
        _build_lake_from_source(spark, source, "events").database,
    )


def lake_query_job(spark: SparkSession, source: Source) -> DataFrame:
    """Stage listing counts per active token as CSV and return them as a typed DataFrame."""
    lake = _build_lake_from_source(spark, source, "auth_token", "listing")
    return stage_query(
        spark, TOKEN_LISTINGS_SQL, lake.database, lake.location("staging")
    )


def lake_result_staging(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the product keyword report as CSV and read it back losslessly, including arrays."""
    lake = _build_lake_from_source(
        spark, source, "tracked_product", "tracked_keyword", "search_phrase"
    )
    staging_path = lake.location("staging")
    report = stage_query(
        spark, KEYWORD_SHEET_SQL, lake.database, staging_path, infer_types=False
    )
    return report.select(
        "product_id",
        "asin",
        "phrase_ids",
        "phrases",
        col("added.first").alias("first_added_at"),
        col("added.last").alias("last_added_at"),
        col("row_count").alias("product_rows"),
        col("row_count_2").alias("keyword_rows"),
    )


def plan_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and active subscriptions per plan."""
    lake = _build_lake_from_source(spark, source, "plan_subscription")
    return run_sql(
        spark, PLAN_SIZES_SQL, lake.database, {"free_mark": FREE_PLAN_MARKER}
    )


def _build_lake_from_source(spark: SparkSession, source: Source, *tables: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.register_extracts(source, *tables)
    return lake
