"""Market niches and phrase recommendations based on community detection in the keyword graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    struct,
    when,
)

from cohortmill.functions.numbers import indicator, safe_divide
from cohortmill.operators.aggregates import explode_range, union_by_name, tally
from cohortmill.operators.communities import bipartite_communities
from cohortmill.operators.joins import blocked_join, skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.operators.pooled import Pools, crowded_sets
from cohortmill.operators.suggestions import SharedItems, recommend_popular_items
from cohortmill.plans import cohorts
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import materialize


def keyword_niches(spark: SparkSession, source: Source) -> DataFrame:
    """Detect market niches as product-phrase communities and compute their profits adoption.

    Every product with a phrase is in exactly one niche, identified by one of its seed phrases.
    ``cohesion`` is the fraction of its products' edges that lead to phrases in the same niche.
    A client counts once in each niche in which it tracks a product.
    """
    tables = Tables(spark, source)
    edges = materialize(cohorts.product_phrases(tables), "edges")
    products, phrases = bipartite_communities(edges, "product_id", "phrase_id")
    owners = cohorts.drop_null_clients(cohorts.product_owners(tables))
    members = (
        skew_join(owners, products, "product_id")
        .select("community", "client_id")
        .distinct()
    )
    niches = tally(
        "community",
        products.select("community", lit(1).alias("products"), "degree"),
        phrases.select("community", lit(1).alias("phrases"), "inner_edges"),
        cohorts.with_profits_started(members, tables).select(
            "community",
            lit(1).alias("clients"),
            indicator("profits_started").alias("started"),
        ),
    )
    return niches.select(
        col("community").alias("niche_id"),
        "products",
        "phrases",
        safe_divide("inner_edges", "degree").alias("cohesion"),
        "clients",
        "started",
        safe_divide("started", "clients").alias("started_rate"),
    )


def recommend_phrases(
    client_phrases: DataFrame,
    clients: DataFrame,
    k: int = 10,
    shared: SharedItems | None = None,
) -> DataFrame:
    """Add each client's top ``k`` untracked phrases to ``clients`` as ``recommended``, best first.

    ``client_phrases`` holds the distinct (``client_id``, ``phrase_id``) pairs not in ``shared``.
    Clients are grouped into communities by all their phrases, shared or not. Phrases are ranked by
    popularity in the client's community, and short lists are filled with globally popular ones.
    """
    communities, community_shared = _detect_client_communities(client_phrases, shared)
    community_recs = recommend_popular_items(
        holdings=materialize(
            skew_join(client_phrases, communities, "client_id"), "holdings"
        ),
        members=communities.join(clients, "client_id", "left_semi"),
        group="community",
        item="phrase_id",
        k=k,
        shared=community_shared,
    )
    community_recs = materialize(
        community_recs.drop("community", "holders"), "suggestions"
    )
    fallback_clients = clients.join(
        community_recs.where(col("place") == k), "client_id", "left_anti"
    )
    fallback_clients = materialize(fallback_clients.select("client_id"), "short")
    candidates = community_recs.withColumn("everyone", lit(False))
    if not fallback_clients.isEmpty():
        global_recs = recommend_popular_items(
            client_phrases, fallback_clients, [], "phrase_id", k, shared
        )
        candidates = union_by_name(
            candidates, global_recs.withColumn("everyone", lit(True))
        )
    # A client has at most 2 * k candidates.
    ranked_candidates = array_sort(
        collect_list(struct("everyone", "place", "phrase_id"))
    )
    recommendations = candidates.groupBy("client_id").agg(
        F.slice(array_distinct(ranked_candidates["phrase_id"]), 1, k).alias(
            "recommended"
        )
    )
    return clients.join(recommendations, "client_id", "left").withColumn(
        "recommended", coalesce("recommended", array())
    )


def keyword_recommendations(
    spark: SparkSession, source: Source, min_phrases: int = 5
) -> DataFrame:
    """Recommend phrases to clients with at least ``min_phrases``, holding out their latest phrase.

    That phrase is returned as ``held_out``, so the hit rate can be computed from the result.
    """
    tables = Tables(spark, source)
    owners = cohorts.drop_null_clients(cohorts.product_owners(tables))
    product_phrases = _earliest_phrase_additions(
        cohorts.linked_keywords(tables["tracked_keyword"]), "product_id"
    )
    if hot_products := crowded_sets("product_id", owners, product_phrases):
        return _pooled_recommendations(
            Pools.of(owners, "client_id", hot_products), product_phrases, min_phrases
        )
    client_phrases = materialize(
        _earliest_phrase_additions(
            skew_join(product_phrases, owners, "product_id"), "client_id"
        ),
        "dated",
    )
    held_out = materialize(
        _latest_phrase_per_client(client_phrases, count("*") >= min_phrases), "hidden"
    )
    train_pairs = client_phrases.drop("added_at").join(
        held_out, ["client_id", "phrase_id"], "left_anti"
    )
    return recommend_phrases(
        materialize(train_pairs, "visible"), held_out.toDF("client_id", "held_out")
    )


def _earliest_phrase_additions(keywords: DataFrame, key_col: str) -> DataFrame:
    return keywords.groupBy(key_col, "phrase_id").agg(
        F.min("added_at").alias("added_at")
    )


def _latest_phrase_per_client(
    client_phrases: DataFrame, has_min_phrases: Column
) -> DataFrame:
    latest_phrase = F.max(struct("added_at", "phrase_id"))["phrase_id"]
    return (
        client_phrases.groupBy("client_id")
        .agg(when(has_min_phrases, latest_phrase).alias("phrase_id"))
        .dropna()
    )


def _pooled_recommendations(
    pools: Pools, product_phrases: DataFrame, min_phrases: int
) -> DataFrame:
    """Compute :func:`keyword_recommendations` without expanding hot products' phrases per client."""
    pair_cols = ["client_id", "phrase_id"]
    members = pools.members
    unpooled = materialize(
        _earliest_phrase_additions(
            skew_join(product_phrases, pools.rest, "product_id"), "client_id"
        ),
        "own",
    )
    pooled = _earliest_phrase_additions(
        blocked_join(pools.sets, product_phrases, "product_id"), "_pool"
    )
    pooled = materialize(
        partition_by_order(pooled, "_pool", ["added_at", "phrase_id"])
        .position("age")
        .rows
    )

    # A client's n unpooled phrases can each backdate a pooled one, so check the pool's latest n + 1.
    pool_sizes = pooled.groupBy("_pool").agg(count("*").alias("phrases"))
    unit_depth = lit(1).alias("depth")
    search_depths = tally(
        "client_id",
        unpooled.select("client_id", unit_depth),
        members.select("client_id", unit_depth),
    )
    member_pool_sizes = skew_join(members, pool_sizes, "_pool")
    candidate_positions = explode_range(
        member_pool_sizes.join(search_depths, "client_id"), "nth", "depth"
    ).select("client_id", "_pool", (col("phrases") - col("nth") + 1).alias("age"))
    candidates = union_by_name(
        unpooled,
        skew_join(candidate_positions, pooled, ["_pool", "age"]).select(*pair_cols),
    )
    candidates = skew_join(
        _earliest_phrase_additions(candidates, "client_id"),
        members,
        "client_id",
        "left",
    )
    pool_dates = pooled.withColumnRenamed("added_at", "pooled_at")
    dated_candidates = skew_join(
        candidates, pool_dates, ["_pool", "phrase_id"], "left"
    ).select(
        *pair_cols,
        least("added_at", "pooled_at").alias("added_at"),
        indicator(col("age").isNull()).alias("phrases"),
    )
    held_out = materialize(
        _latest_phrase_per_client(
            union_by_name(dated_candidates, member_pool_sizes),
            F.sum("phrases") >= min_phrases,
        ),
        "hidden",
    )

    # Remove a phrase from its pool if any member holds it out; other members keep it as explicit pairs.
    pool_items = pooled.select("_pool", "phrase_id")
    held_out_items = pool_items.join(
        held_out.join(members, "client_id"), pool_items.columns, "left_semi"
    )
    shared = SharedItems(
        members, materialize(pool_items.subtract(held_out_items), "shared")
    )
    explicit_pairs = (
        union_by_name(unpooled, skew_join(members, held_out_items, "_pool"))
        .select(*pair_cols)
        .subtract(held_out)
    )
    train_pairs = materialize(shared.beyond(explicit_pairs, "phrase_id"), "visible")
    return recommend_phrases(
        train_pairs, held_out.toDF("client_id", "held_out"), shared=shared
    )


def _detect_client_communities(
    client_phrases: DataFrame, shared: SharedItems | None
) -> tuple[DataFrame, SharedItems | None]:
    """Return each client's ``community`` and the pools split by their members' communities."""
    communities = bipartite_communities(
        client_phrases, "client_id", "phrase_id", shared
    )[0].drop("degree")
    if not shared:
        return communities, None
    members = skew_join(shared.members, communities, "client_id")
    items = blocked_join(
        members.select("_pool", "community").distinct(), shared.items, "_pool"
    )
    pool_key = struct("_pool", "community")
    members, items = (
        materialize(df.withColumn("_pool", pool_key)) for df in (members, items)
    )
    return communities, SharedItems(members, items)
