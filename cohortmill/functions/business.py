"""Shared business rules, defined as expressions over the declared schema columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_replace, trim, upper, when

from cohortmill.functions.numbers import zero_if_null

# Marketplace regions, in output order.
REGIONS = ("EU", "FE", "NA")

# A plan is free if its ID contains this substring (case-sensitive).
FREE_PLAN_MARKER = "Free"


def is_paid() -> Column:
    """Check whether the plan is paid; null if ``plan_id`` is null.

    Uses a case-sensitive substring match: ``free_trial`` is paid and ``Freedom_Annual`` is free.
    """
    return ~col("plan_id").contains(FREE_PLAN_MARKER)


def is_sale() -> Column:
    """Check whether the row has positive gross sales.

    One such row qualifies the client as a seller, regardless of refunds on other rows.
    """
    return col("gross_sales") > 0


def cogs() -> Column:
    """Return the cost of goods sold: product plus shipping cost, or 0 if either is null."""
    return zero_if_null(col("product_cost") + col("shipping_cost"))


def is_costed() -> Column:
    """Check whether the listing has a positive cost of goods sold."""
    return cogs() > 0


def has_partial_costs() -> Column:
    """Check whether exactly one of ``product_cost`` and ``shipping_cost`` is null."""
    return col("product_cost").isNull() != col("shipping_cost").isNull()


def report_flag_total() -> Column:
    """Sum the three summary email flags; null if any flag is null."""
    return col("daily").cast("bigint") + col("weekly") + col("monthly")


def notification_on() -> Column:
    """Return true unless the email flags sum to 0, so a null flag counts as enabled."""
    return ~report_flag_total().eqNullSafe(0)


def region_group() -> Column:
    """Return the region if it exactly matches one of ``REGIONS``, otherwise ``other``."""
    return when(col("region").isin(*REGIONS), col("region")).otherwise("other")


def token_state() -> Column:
    """Map a true, false or null status to ``active``, ``inactive`` or ``unknown``."""
    return (
        when(col("status"), "active")
        .when(~col("status"), "inactive")
        .otherwise("unknown")
    )


def is_delete() -> Column:
    """Check whether the change record is a delete."""
    return col("op") == "delete"


def normalize_asin() -> Column:
    """Trim and uppercase the ASIN."""
    return upper(trim("asin"))


def normalize_phrase() -> Column:
    """Lowercase the search phrase, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower("phrase"), r"[ \t\r\n\xa0]+", " "))
