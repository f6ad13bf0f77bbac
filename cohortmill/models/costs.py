"""Product cost estimates for listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, get, log, when

from cohortmill.functions.business import normalize_asin
from cohortmill.functions.numbers import indicator, zero_if_null, safe_divide
from cohortmill.models.linear import assign_fold
from cohortmill.operators.aggregates import scalar_aggregate, tally
from cohortmill.operators.joins import salted_join
from cohortmill.sources.tables import Source, read_table

NUM_FOLDS = 16
# Weight of the global mean, as a pseudo-count added to a product's observed costs.
PRIOR_WEIGHT = 0.3


def product_cost_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each active listing's product cost from other listings of the same product.

    The estimate is the geometric mean of the product's known costs, shrunk towards the global mean
    for small samples. Listings are hashed into folds by id and estimated out of fold, so the
    estimate can be compared with a listing's own cost without leakage.
    """
    has_cost = col("product_cost") > 0
    listings = read_table(spark, source, "listing").withColumns(
        {
            "product": when(normalize_asin() != "", normalize_asin()),
            "fold": assign_fold("listing_id", NUM_FOLDS),
            "known": indicator(has_cost),
            # Decimal sums are exact, so subtracting a fold leaves no rounding error.
            "log_cost": when(has_cost, log("product_cost")).cast("decimal(8,6)"),
        }
    )
    global_means = scalar_aggregate(
        listings.where(has_cost), array(*map(_out_of_fold_mean, range(NUM_FOLDS)))
    )
    # A product has at most NUM_FOLDS rows here, so its window partition is small.
    fold_totals = tally(
        ["product", "fold"], listings.select("product", "fold", "known", "log_cost")
    )
    product_window = Window.partitionBy("product")
    out_of_fold_totals = fold_totals.select(
        "product",
        "fold",
        (F.sum("known").over(product_window) - col("known")).alias("peers"),
        (F.sum("log_cost").over(product_window) - col("log_cost"))
        .cast("double")
        .alias("peer_logs"),
    )
    prior = get(global_means, col("fold").cast("int"))
    log_estimate = (zero_if_null("peer_logs") + PRIOR_WEIGHT * prior) / (
        zero_if_null("peers") + PRIOR_WEIGHT
    )
    totals_with_peers = out_of_fold_totals.where(col("peers") > 0)
    return salted_join(
        listings.where("is_active"), totals_with_peers, ["product", "fold"], "left"
    ).select(
        "listing_id",
        "token_id",
        "asin",
        "product_cost",
        exp(log_estimate).alias("estimate"),
    )


def _out_of_fold_mean(fold: int) -> Column:
    log_cost = when(col("fold") != fold, col("log_cost"))
    return zero_if_null(safe_divide(F.sum(log_cost), count(log_cost)))
