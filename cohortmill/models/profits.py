"""Propensity to start the profits feature, and its effect on paid subscription retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log1p,
    sequence,
    sqrt,
    var_pop,
    when,
)

from cohortmill.functions.business import is_paid, is_sale
from cohortmill.functions.dates import day_of
from cohortmill.functions.numbers import indicator, zero_if_null, safe_divide
from cohortmill.models.linear import fit_logistic_regression, assign_fold
from cohortmill.operators.aggregates import scalar_aggregate, tally
from cohortmill.operators.joins import skew_join
from cohortmill.parallel import map_concurrently
from cohortmill.plans import cohorts
from cohortmill.plans.cohorts import has
from cohortmill.plans.subscriptions import paid_spells, survival_curves
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import materialize

# Features describing a client's business. Unlike the plan features, they do not depend on paid
# tenure (the outcome), so they can be used as covariates to adjust for confounding.
BUSINESS_FEATURES = ("typical_sale", "tokens", "active_tokens", "products")
PLAN_FEATURES = (
    "subscriptions",
    "paid_subscriptions",
    "running_subscriptions",
    "paid_days",
)
PROPENSITY_FEATURES = (*BUSINESS_FEATURES, *PLAN_FEATURES, "sales_rows")

PROPENSITY_STRATA = 20
JACKKNIFE_GROUPS = 20
# The 97.5th percentile of Student's t with JACKKNIFE_GROUPS - 1 degrees of freedom.
JACKKNIFE_T_CRITICAL = 2.093
_ADJUSTED, _UNADJUSTED = -1, -2


def profits_start_propensity(
    spark: SparkSession, source: Source, folds: int = 4
) -> DataFrame:
    """Return each client's out-of-fold propensity score for starting the profits feature."""
    clients = _client_features(Tables(spark, source))
    fold = assign_fold("client_id", folds)

    def score_fold(fold_index: int) -> Column:
        train_df = clients.where(fold != fold_index)
        prediction = fit_logistic_regression(
            train_df, PROPENSITY_FEATURES, col("started")
        )
        return when(fold == fold_index, prediction)

    score = coalesce(*map_concurrently(spark, score_fold, range(folds)))
    return clients.select("client_id", "started", score.alias("score"))


def feature_retention_effect(
    spark: SparkSession, source: Source, horizons: Sequence[int] = (90, 180, 365, 730)
) -> DataFrame:
    """Estimate how many days the profits feature adds to a paid subscription, per horizon.

    Sellers are stratified by propensity score. Within each stratum, adopters are weighted by the
    share of non-adopters and vice versa to balance the two groups (overlap weights; Li, Morgan and
    Zaslavsky, 2018). The survival curves treat active subscriptions as right-censored. ``low`` and
    ``high`` bound a 95% jackknife confidence interval over groups of clients, and
    ``unadjusted_days`` is the unweighted difference. The data has no adoption date, so the estimate
    is biased by any tendency of long-tenured clients to try the feature.
    """
    tables = Tables(spark, source)
    sellers = _client_features(tables).where(
        has("sales_rows") & has("paid_subscriptions")
    )
    propensity = fit_logistic_regression(sellers, BUSINESS_FEATURES, col("started"))
    strata = sellers.select(
        "client_id",
        "started",
        floor(propensity * PROPENSITY_STRATA).alias("stratum"),
        assign_fold("client_id", JACKKNIFE_GROUPS).alias("group"),
    )
    # After this aggregation, the row count is bounded by the number of strata, groups and days.
    spells = materialize(
        skew_join(paid_spells(tables), strata, "client_id")
        .groupBy("started", "stratum", "group", "days", "has_ended")
        .agg(count("*").alias("spells")),
        "spells",
    )
    variant = col("variant")
    effect = col("started_days") - col("other_days")
    adjusted_effect = F.max(when(variant == _ADJUSTED, effect))
    margin = JACKKNIFE_T_CRITICAL * sqrt(
        var_pop(when(variant >= 0, effect)) * (JACKKNIFE_GROUPS - 1)
    )
    return (
        _restricted_mean_survival_days(_build_weighting_variants(spells), horizons)
        .groupBy("horizon_days")
        .agg(
            F.max(when(variant == _ADJUSTED, col("started_days"))).alias(
                "started_days"
            ),
            F.max(when(variant == _ADJUSTED, col("other_days"))).alias("other_days"),
            adjusted_effect.alias("effect_days"),
            (adjusted_effect - margin).alias("low"),
            (adjusted_effect + margin).alias("high"),
            F.max(when(variant == _UNADJUSTED, effect)).alias("unadjusted_days"),
        )
    )


def _client_features(tables: Tables) -> DataFrame:
    """Return one row per account with the ``started`` label and log-transformed features."""
    subscriptions = tables["plan_subscription"]
    as_of = scalar_aggregate(subscriptions, F.max("started_at"))
    duration_days = datediff(day_of(coalesce("ended_at", as_of)), day_of("started_at"))
    clients = tally(
        "client_id",
        cohorts.account_facts(tables),
        subscriptions.select(
            "client_id",
            lit(1).alias("subscriptions"),
            indicator(is_paid()).alias("paid_subscriptions"),
            indicator(is_paid() & col("ended_at").isNull()).alias(
                "running_subscriptions"
            ),
            when(is_paid() & (duration_days > 0), duration_days).alias("paid_days"),
        ),
        tables["auth_token"].select(
            "client_id",
            lit(1).alias("tokens"),
            indicator("status").alias("active_tokens"),
        ),
        tables["monthly_sales"]
        .where(is_sale())
        .select("client_id", lit(1).alias("sales_rows"), "gross_sales"),
        tables["tracked_product"].select("client_id", lit(1).alias("products")),
    )
    features = (
        clients.where(has("account_rows"))
        .withColumn(
            "typical_sale", zero_if_null(safe_divide("gross_sales", "sales_rows"))
        )
        .select(
            "client_id",
            has("started_rows").alias("started"),
            *[log1p(name).alias(name) for name in PROPENSITY_FEATURES],
        )
    )
    return materialize(features, "client-features")


def _build_weighting_variants(spells: DataFrame) -> DataFrame:
    """Expand spells into unweighted, overlap-weighted and reweighted jackknife variants."""
    variant_ids = explode(sequence(lit(_UNADJUSTED), lit(JACKKNIFE_GROUPS - 1)))
    stratum_window = Window.partitionBy("variant", "stratum")
    adopter_spells = F.sum(col("spells") * indicator("started")).over(stratum_window)
    adopter_share = safe_divide(adopter_spells, F.sum("spells").over(stratum_window))
    factor = when(col("variant") == _UNADJUSTED, 1).when(
        col("started"), 1 - adopter_share
    )
    return (
        spells.withColumn("variant", variant_ids)
        .where(col("variant") != col("group"))
        .withColumn("weight", col("spells") * factor.otherwise(adopter_share))
        .where(col("weight") > 0)
    )


def _restricted_mean_survival_days(
    variants: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute the area under the adopter and non-adopter survival curves up to each horizon."""
    curves = survival_curves(variants, ["variant", "started"], col("weight"))
    window = Window.partitionBy("variant", "started").orderBy("days")
    lost_days = col("drop") * greatest(col("horizon_days") - col("days"), lit(0))
    return (
        curves.withColumn(
            "drop", lag("survival", default=1.0).over(window) - col("survival")
        )
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy("variant", "horizon_days")
        .agg(
            (col("horizon_days") - F.sum(when(col("started"), lost_days))).alias(
                "started_days"
            ),
            (col("horizon_days") - F.sum(when(~col("started"), lost_days))).alias(
                "other_days"
            ),
        )
    )
