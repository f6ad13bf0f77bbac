"""Search phrase analytics: popularity, co-occurrence, keyword gaps, similarity and centrality."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    lit,
    monotonically_increasing_id,
)

from cohortmill.functions.business import normalize_phrase
from cohortmill.functions.numbers import safe_divide
from cohortmill.operators.aggregates import scalar_aggregate, union_by_name, tally
from cohortmill.operators.graphs import bipartite_pagerank
from cohortmill.operators.joins import blocked_join, salted_join, skew_join
from cohortmill.operators.pooled import Pools, crowded_sets, build_owned_items
from cohortmill.operators.sets import frequent_pairs, find_identical_sets, similar_sets
from cohortmill.operators.suggestions import SharedItems, recommend_popular_items
from cohortmill.plans import cohorts
from cohortmill.plans.listings import with_clean_asin
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import materialize


def phrase_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all tracked phrases by distinct client count, grouping by normalized text."""
    tables = Tables(spark, source)
    normalized = tables["search_phrase"].select(
        "phrase_id", normalize_phrase().alias("phrase")
    )
    is_valid = col("phrase_id").isNotNull() & (col("phrase") != "")
    texts = materialize(normalized.where(is_valid).distinct(), "texts")
    # Texts with identical ID sets have the same usage, so join only the canonical one to keywords.
    text_groups = find_identical_sets(texts, "phrase", "phrase_id")
    # Keyword rows use a surrogate key for the text. Materialize it so it is stable across steps.
    text_groups = materialize(
        text_groups.withColumn("text_no", monotonically_increasing_id()), "twins"
    )
    is_canonical = col("phrase") == col("original")
    canonical = text_groups.where(is_canonical).drop("original")
    counts = _products_and_clients(tables, skew_join(texts, canonical, "phrase"))
    usage = materialize(
        skew_join(canonical, counts, "text_no").drop("text_no"), "reach"
    )
    duplicate_usage = usage.where(col("copies") > 1).withColumnRenamed(
        "phrase", "original"
    )
    duplicates = text_groups.where(~is_canonical).select("phrase", "original")
    phrases = union_by_name(
        usage, skew_join(duplicates, duplicate_usage, "original")
    ).select("phrase", col("size").alias("phrase_ids"), "products", "clients")
    # Rank and broadcast only the distinct client counts. With n (client, phrase) pairs, these
    # counts sum to at most n, so there are no more than sqrt(2n) + 1 of them.
    rank_offset = F.sum("count").over(Window.orderBy(desc("clients"))) - col("count")
    histogram = usage.groupBy("clients").agg(F.sum("copies").alias("count"))
    ranks = histogram.select("clients", (rank_offset + 1).alias("place"))
    return phrases.join(broadcast(ranks), "clients").select(*phrases.columns, "place")


def co_tracked_phrases(
    spark: SparkSession, source: Source, min_products: int = 3
) -> DataFrame:
    """Return phrase pairs that frequently co-occur on products, with confidence and lift."""
    product_phrases = materialize(
        cohorts.product_phrases(Tables(spark, source)), "lists"
    )
    pairs = frequent_pairs(
        product_phrases, "product_id", "phrase_id", min_products
    ).toDF("phrase_a", "phrase_b", "together", "products_a", "products_b")
    base_rate = safe_divide(
        "products_b", scalar_aggregate(product_phrases, count_distinct("product_id"))
    )
    return pairs.withColumn(
        "confidence", safe_divide("together", "products_a")
    ).withColumn("lift", safe_divide("confidence", base_rate))


def keyword_gap(spark: SparkSession, source: Source, suggestions: int = 5) -> DataFrame:
    """Recommend missing phrases per client and ASIN, ranked by how many others track them."""
    tables = Tables(spark, source)
    products = with_clean_asin(cohorts.drop_null_clients(tables["tracked_product"]))
    products = products.select("product_id", "client_id", "asin").distinct()
    # Most products have a single client and cannot yield recommendations, so filter them early.
    multi_client_flags = products.groupBy("asin").agg(
        (F.min("client_id") < F.max("client_id")).alias("any")
    )
    products = materialize(
        skew_join(products, multi_client_flags.where(col("any")), "asin", "left_semi")
    )
    product_phrases = cohorts.product_phrases(tables)
    unpooled = products
    shared = None
    if high_fanout_products := crowded_sets("product_id", products, product_phrases):
        shared, unpooled = _shared_phrases(
            products, product_phrases, high_fanout_products
        )
    client_phrases = (
        skew_join(product_phrases, unpooled, "product_id").drop("product_id").distinct()
    )
    gaps = recommend_popular_items(
        holdings=materialize(
            shared.beyond(client_phrases, "phrase_id") if shared else client_phrases,
            "held",
        ),
        shared=shared,
        members=products.select("client_id", "asin").distinct(),
        group="asin",
        item="phrase_id",
        k=suggestions,
    )
    return gaps.withColumnRenamed("holders", "other_clients")


def similar_keyword_lists(
    spark: SparkSession,
    source: Source,
    threshold: Fraction = Fraction(4, 5),
    min_phrases: int = 5,
) -> DataFrame:
    """Find all product pairs with near-duplicate keyword lists (copied or tracked twice)."""
    product_phrases = materialize(
        cohorts.product_phrases(Tables(spark, source)), "lists"
    )
    pairs = similar_sets(
        product_phrases, "product_id", "phrase_id", threshold, min_phrases
    )
    return pairs.toDF("product_a", "product_b", "shared", "similarity")


def phrase_centrality(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Compute each phrase's PageRank in the bipartite graph of tracked products and phrases."""
    edges = materialize(cohorts.product_phrases(Tables(spark, source)), "edges")
    scores = bipartite_pagerank(edges, "phrase_id", "product_id", iterations)
    return scores.withColumnRenamed("degree", "products")


def _shared_phrases(
    products: DataFrame, product_phrases: DataFrame, high_fanout_products: DataFrame
) -> tuple[SharedItems, DataFrame]:
    """Return high-fan-out products' phrases per client pool and ASIN, plus the unpooled rows."""
    pools = Pools.of(
        products.withColumn("of", col("asin")),
        ["client_id", "asin"],
        high_fanout_products,
    )
    phrases = blocked_join(pools.sets, product_phrases, "product_id")
    phrases = phrases.select("_pool", col("of").alias("asin"), "phrase_id").distinct()
    return SharedItems(pools.members, materialize(phrases, "shared")), pools.rest.drop(
        "of"
    )


def _products_and_clients(tables: Tables, texts: DataFrame) -> DataFrame:
    """Count the distinct known products and clients tracking any phrase ID of each ``text_no``."""
    owners = cohorts.product_owners(tables)
    product_texts = salted_join(
        cohorts.linked_keywords(tables["tracked_keyword"]), texts, "phrase_id"
    )
    product_texts = product_texts.select("product_id", "text_no").distinct()
    known_products = owners.select("product_id").distinct()
    tracked = materialize(
        skew_join(product_texts, known_products, "product_id", "left_semi"), "tracked"
    )
    product_clients = cohorts.drop_null_clients(owners).withColumn("uses", lit(1))
    return tally(
        "text_no",
        tracked.select("text_no", lit(1).alias("products")),
        build_owned_items(tracked, product_clients).item_counts("clients"),
    )
