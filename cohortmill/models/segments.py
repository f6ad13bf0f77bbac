"""Seller segmentation by size and service usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, log1p, stddev_pop, struct

from cohortmill.parallel import map_concurrently
from cohortmill.plans import cohorts
from cohortmill.schemas import MONEY_TOTAL
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import materialize

SEGMENT_FEATURES = ("positive_sales", "active_listings", "costed_listings", "keywords")


def seller_segments(
    spark: SparkSession, source: Source, segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Cluster the latest month's sellers with k-means on standardised, log-transformed features.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeds is used.
    """
    tables = Tables(spark, source)
    facts = (cohorts.listing_facts(tables), cohorts.keyword_facts(tables))
    sellers = materialize(
        cohorts.drop_null_clients(cohorts.aggregate_seller_facts(tables, *facts))
        .withColumn("positive_sales", col("positive_sales").cast(MONEY_TOTAL))
        .select("client_id", *SEGMENT_FEATURES)
        .sortWithinPartitions("client_id"),
        "sellers",
    )
    stat_exprs = [
        struct(avg(log1p(name)), stddev_pop(log1p(name))) for name in SEGMENT_FEATURES
    ]
    feature_stats = dict(zip(SEGMENT_FEATURES, sellers.agg(*stat_exprs).first()))
    scaled_columns = {
        f"scaled_{name}": (log1p(name) - mean) / stddev
        for name, (mean, stddev) in feature_stats.items()
        if stddev
    }
    if not scaled_columns:
        return sellers.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    features_df = assembler.transform(sellers.withColumns(scaled_columns))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=30, tol=1e-2, predictionCol="segment"
        )
        return kmeans.fit(features_df)

    models = map_concurrently(spark, fit_kmeans, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*sellers.columns, "segment")
