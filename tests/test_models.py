"""Test the models for holdout accuracy, recovery of synthetic patterns and target leakage."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortmill.models.costs import product_cost_estimates
from cohortmill.models.keywords import keyword_niches, keyword_recommendations
from cohortmill.models.linear import fit_linear_regression, fit_logistic_regression
from cohortmill.models.profits import feature_retention_effect, profits_start_propensity
from cohortmill.models.sales import seller_churn_risk, seller_sales_forecast
from cohortmill.models.segments import SEGMENT_FEATURES, seller_segments
from cohortmill.operators import communities
from cohortmill.parallel import map_concurrently
from cohortmill.plans.cohorts import product_phrases
from cohortmill.schemas import DATABASE_BY_TABLE
from cohortmill.sources.tables import Tables
from cohortmill.storage import materialize
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.tables import write_tables

LATEST_TWO_MONTHS_SQL = """
SELECT client_id, sum(gross_sales) FILTER (purchase_month = '2024-01-01') AS previous,
       coalesce(sum(gross_sales) FILTER (purchase_month = '2024-02-01'), 0)
FROM monthly_sales
WHERE client_id IS NOT NULL AND gross_sales > 0
GROUP BY client_id
HAVING previous > 0
"""

PHRASES_OLDEST_FIRST_SQL = """
SELECT client_id, phrase_id
FROM tracked_product JOIN tracked_keyword USING (product_id)
WHERE client_id IS NOT NULL AND phrase_id IS NOT NULL
GROUP BY ALL
ORDER BY min(added_at) NULLS FIRST, phrase_id
"""


@pytest.fixture(scope="module")
def sample(sample_data):
    return sample_data / "sf0.01"


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_propensity_ranks_adopters_higher_without_label_leakage(
    spark, sample, tmp_path
):
    scores = profits_start_propensity(spark, sample).toPandas().set_index("client_id")
    assert scores.index.is_unique and scores.score.between(0, 1).all()
    assert compute_roc_auc(scores.started, scores.score) >= 0.64
    assert scores.score.mean() == pytest.approx(scores.started.mean(), abs=0.05)

    client_id = int(scores.index[~scores.started][0])
    input_tables = DATABASE_BY_TABLE.keys() - {"listing", "tracked_keyword"}
    tables = {table: fetch_sql_rows(sample, f"FROM {table}") for table in input_tables}
    tables["client_account"].append((client_id, True))
    rescored_df = profits_start_propensity(spark, write_tables(tmp_path, **tables))
    client_df = rescored_df.where(f"client_id = {client_id}")
    assert_same_rows(client_df, [(client_id, True, scores.score[client_id])])


def test_churn_risk_ranks_churned_sellers_higher(spark, sample_data):
    risks = seller_churn_risk(spark, sample_data / "sf0.1").toPandas()
    assert risks.risk.between(0, 1).all()
    assert compute_roc_auc(risks.churned, risks.risk) >= 0.62
    assert risks.risk.mean() == pytest.approx(risks.churned.mean(), abs=0.05)


def test_forecast_beats_previous_month_baseline(spark, sample):
    forecast_df = seller_sales_forecast(spark, sample)
    assert_same_rows(
        forecast_df.drop("forecast"), fetch_sql_rows(sample, LATEST_TWO_MONTHS_SQL)
    )
    log_sales = np.log1p(forecast_df.toPandas().astype(float))
    errors = log_sales[["forecast", "previous_sales"]].sub(
        log_sales.actual_sales, axis=0
    )
    rmsle = np.sqrt((errors**2).mean())
    assert rmsle.forecast <= 0.97 * rmsle.previous_sales


@pytest.mark.parametrize("model", [seller_churn_risk, seller_sales_forecast])
def test_latest_month_does_not_leak_into_predictions(spark, sample, tmp_path, model):
    zeroed = "if(purchase_month = '2024-02-01', 0, gross_sales)"
    sales = fetch_sql_rows(
        sample, f"SELECT client_id, purchase_month, {zeroed} FROM monthly_sales"
    )
    predictions = [
        {row.client_id: row[-1] for row in model(spark, source).collect()}
        for source in (sample, write_tables(tmp_path, monthly_sales=sales))
    ]
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-9)


def test_segments_have_low_within_cluster_variance(spark, sample):
    sellers = seller_segments(spark, sample).toPandas()
    log_features = np.log1p(sellers[list(SEGMENT_FEATURES)].astype(float))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(sellers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == sellers.segment).mean() >= 0.95
    assert (
        distances[sellers.index, sellers.segment].sum()
        <= 0.45 * (points**2).to_numpy().sum()
    )


def test_cost_estimates_beat_median_baseline(spark, sample):
    listings = product_cost_estimates(spark, sample).toPandas()
    assert [(len(listings),)] == fetch_sql_rows(
        sample, "SELECT count(*) FROM listing WHERE is_active"
    )
    assert (listings.estimate > 0).all() and np.isfinite(listings.estimate).all()
    known = listings.astype({"product_cost": float}).query("product_cost > 0")
    error = np.abs(np.log(known.estimate / known.product_cost)).mean()
    assert (
        error
        <= 0.75
        * np.abs(np.log(known.product_cost.median() / known.product_cost)).mean()
    )


def test_listing_cost_does_not_leak_into_its_own_estimate(spark, tmp_path):
    other_rows = [
        (listing_id, 1, " b1", 10, 0, listing_id % 2 == 0)
        for listing_id in range(2, 40)
    ]

    def get_estimates(cost):
        target_rows = [(1, None, asin, cost, 0, True) for asin in ("B1", "B2", None)]
        source = write_tables(tmp_path / str(cost), listing=target_rows + other_rows)
        rows = product_cost_estimates(spark, source).where("listing_id = 1").collect()
        return sorted(row.estimate for row in rows)

    assert (
        get_estimates(1)
        == get_estimates(5_000)
        == pytest.approx([10, 10, 10], rel=1e-5)
    )


def test_recommendations_beat_popularity_baseline(spark, sample):
    phrases_by_client = defaultdict(list)
    for client_id, phrase in fetch_sql_rows(sample, PHRASES_OLDEST_FIRST_SQL):
        phrases_by_client[client_id].append(phrase)
    holdout = {
        client: seen.pop()
        for client, seen in phrases_by_client.items()
        if len(seen) >= 5
    }
    counts = Counter(phrase for seen in phrases_by_client.values() for phrase in seen)
    popular = sorted(counts, key=lambda phrase: (-counts[phrase], phrase))

    rows = keyword_recommendations(spark, sample).collect()

    assert_same_rows([row[:2] for row in rows], holdout.items())
    hits = baseline_hits = 0
    for client_id, held_out, recommended in rows:
        seen = set(phrases_by_client[client_id])
        assert len(recommended) == len(set(recommended) & (counts.keys() - seen)) == 10
        hits += held_out in recommended
        baseline_hits += (
            held_out in [phrase for phrase in popular if phrase not in seen][:10]
        )
    assert hits >= 1.25 * baseline_hits


def test_returns_fewer_recommendations_when_candidates_are_exhausted(spark, tmp_path):
    source = write_tables(
        tmp_path,
        tracked_product=[(1, 1), (2, 2), (3, None)],
        tracked_keyword=[
            (1, 1, "2024-01-01"),
            (1, 2),
            (1, 3),
            (1, 4),
            (1, 5),
            (2, 8),
            (3, 9),
        ],
    )
    assert_same_rows(keyword_recommendations(spark, source), [(1, 1, [8])])


def test_detects_synthetic_niches_despite_phrase_shared_by_all_products(
    spark, tmp_path
):
    rng = random.Random(0)
    sizes = {0: 40, 1: 50, 2: 60}
    products = [
        (niche, 100 * niche + n) for niche, size in sizes.items() for n in range(size)
    ]
    source = write_tables(
        tmp_path,
        client_account=[(product, niche == 1) for niche, product in products],
        tracked_product=[(product, product) for _, product in products]
        + [(0, None), (None, 0)],
        tracked_keyword=[
            (product, phrase)
            for niche, product in products
            for phrase in [
                999,
                None,
                *rng.sample(range(20 * niche, 20 * niche + 12), 6),
            ]
        ],
    )
    niches_df = keyword_niches(spark, source).select(
        "products", "clients", "started_rate"
    )
    assert_same_rows(niches_df, [(40, 40, 0.0), (50, 50, 1.0), (60, 60, 0.0)])


def test_retention_effect_adjusts_for_seller_size_confounding(spark, tmp_path):
    rng = random.Random(0)
    start = dt.datetime(2021, 1, 1)
    tables = defaultdict(list)
    for client_id in range(3_000):
        is_large = rng.random() < 0.5
        has_started = rng.random() < (0.8 if is_large else 0.2)
        first_day = rng.randrange(600)
        last_day = (
            first_day + rng.randrange(50, 150) + 200 * is_large + 30 * has_started
        )
        ended_at = start + dt.timedelta(last_day) if last_day <= 600 else None
        started_at = start + dt.timedelta(first_day)
        tables["client_account"].append((client_id, has_started))
        tables["monthly_sales"].append(
            (client_id, "2022-01-01", 10_000 if is_large else 100)
        )
        tables["plan_subscription"].append((client_id, "Gold", started_at, ended_at))

    (row,) = feature_retention_effect(
        spark, write_tables(tmp_path, **tables), [500]
    ).collect()

    assert row.unadjusted_days == pytest.approx(150, abs=15)
    assert row.low < 30 < row.high and row.high - row.low < 25


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_models_score_every_row_with_insufficient_training_data(spark, request, data):
    source = request.getfixturevalue(data)
    models = [
        profits_start_propensity,
        seller_churn_risk,
        seller_sales_forecast,
        seller_segments,
        product_cost_estimates,
    ]
    for rows in map_concurrently(
        spark, lambda model: model(spark, source).collect(), models
    ):
        scores = pd.Series([row[-1] for row in rows], dtype=float)
        assert (data == "empty") == scores.empty
        assert np.isfinite(scores).all() and (scores >= 0).all()


def test_regressions_fit_small_training_sets(spark):
    df = spark.range(30).select(col("id").alias("x"), (col("id") % 4).alias("noise"))
    features = ["x", "noise"]
    rare_label = col("x") >= 27
    target = col("x") * 2
    predictions = fit_logistic_regression(
        df, features, rare_label
    ), fit_linear_regression(df.limit(6), features, target)
    for x, probability, mean in df.select("x", *predictions).collect():
        assert (probability > 0.5) == (x >= 27) and mean == pytest.approx(
            2 * x, abs=0.1
        )


def test_community_labels_converge(spark, sample):
    edge_cols = "product_id", "phrase_id"
    edges_df = materialize(product_phrases(Tables(spark, sample)))
    labels_df, _ = communities.bipartite_communities(edges_df, *edge_cols)
    votes_df = communities._compute_item_votes(edges_df, labels_df, *edge_cols)
    items_df = communities._merge_small_communities(votes_df, "phrase_id")
    assert_same_rows(
        communities._assign_member_labels(edges_df, items_df, *edge_cols), labels_df
    )
