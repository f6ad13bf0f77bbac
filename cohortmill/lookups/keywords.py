"""Lookup queries for tracked products and their phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count_distinct

from cohortmill.operators.multisets import multiset_join
from cohortmill.sources.tables import Source, Tables, read_table


def product_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Left join tracked products to their keywords; unmatched products get a null phrase."""
    tables = Tables(spark, source)
    products = tables["tracked_product"].select("product_id", "client_id")
    keywords = tables["tracked_keyword"].select("product_id", "phrase_id")
    return multiset_join("product_id", products, keywords, how="left")


def phrases_per_product(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct phrases per product."""
    keywords_by_product = read_table(spark, source, "tracked_keyword").groupBy(
        "product_id"
    )
    return keywords_by_product.agg(count_distinct("phrase_id").alias("phrases"))


def mean_phrases_per_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean distinct phrase count across products that have keywords."""
    return phrases_per_product(spark, source).agg(avg("phrases").alias("mean_phrases"))
