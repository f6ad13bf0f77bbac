"""Bounded-memory estimates using sketches for distinct counts, quantiles and frequent products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from cohortmill.functions.business import (
    REGIONS,
    cogs,
    is_costed,
    region_group,
    token_state,
)
from cohortmill.functions.numbers import ceil_div
from cohortmill.operators.aggregates import cross_join_single_rows
from cohortmill.operators.joins import salted_join, skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.plans import cohorts
from cohortmill.plans.listings import with_clean_asin
from cohortmill.sources.tables import Source, Tables, read_table
from cohortmill.storage import materialize

# 2^15 HyperLogLog registers: at most 32 KiB per sketch, with a standard error of about 0.6%.
SKETCH_BITS = 15

COST_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000

TOKENS_PER_BOOTSTRAP_BLOCK = 1_024


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's distinct values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(col_name, SKETCH_BITS)


def approx_token_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct token holders by status and region, merging group sketches for totals."""
    tokens = cohorts.drop_null_clients(read_table(spark, source, "auth_token"))
    return (
        tokens.where(col("status").isNotNull())
        .groupBy(token_state().alias("snapshot"), region_group().alias("region"))
        .agg(
            count("*").alias("token_rows"),
            distinct_sketch("client_id").alias("clients"),
        )
        .cube("snapshot", "region")
        .agg(
            F.sum("token_rows").alias("token_rows"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("holders"),
        )
        .fillna("all", ["snapshot", "region"])
    )


def approx_avg_keyword(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the mean and maximum distinct phrase count per client from per-product sketches."""
    tables = Tables(spark, source)
    sketches = (
        cohorts.linked_keywords(tables["tracked_keyword"])
        .groupBy("product_id")
        .agg(distinct_sketch("phrase_id").alias("phrases"))
    )
    return (
        skew_join(cohorts.product_owners(tables), sketches, "product_id", "left")
        .groupBy("client_id")
        .agg(hll_sketch_estimate(hll_union_agg("phrases")).alias("keywords"))
        .agg(
            count("*").alias("clients"),
            avg("keywords").alias("avg_keyword"),
            F.max("keywords").alias("max_keywords"),
        )
    )


def approx_cogs_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate cost of goods percentiles of active costed listings, by token region and overall."""
    tables = Tables(spark, source)
    costed_listings = cohorts.active_listings(tables).where(is_costed())
    token_regions = (
        tables["auth_token"]
        .where(col("region").isin(*REGIONS))
        .groupBy("token_id")
        .agg(collect_set("region").alias("regions"))
    )
    region_keys = array_append(coalesce("regions", array()), "all")
    probabilities = [percentile / 100 for percentile in COST_PERCENTILES]
    percentile_map = map_from_arrays(lit(list(COST_PERCENTILES)), "values")
    return (
        salted_join(
            costed_listings.select("token_id", cogs().alias("cogs")),
            token_regions,
            "token_id",
            "left",
        )
        .withColumn("region", explode(region_keys))
        .groupBy("region")
        .agg(
            count("*").alias("listings"),
            percentile_approx("cogs", probabilities, QUANTILE_ACCURACY).alias("values"),
        )
        .select("region", "listings", explode(percentile_map).alias("pct", "cogs"))
        .select("region", "pct", "listings", "cogs")
    )


def approx_frequent_asins(
    spark: SparkSession, source: Source, one_in: int = 1_000
) -> DataFrame:
    """Find products on at least 1 / ``one_in`` of active listings using a frequent-items sketch.

    With 16 * ``one_in`` counters, the estimation error is under 25% of the threshold. Filtering at
    75% of the threshold therefore gives no false negatives, and no false positives below 50% of it.
    """
    listings = with_clean_asin(cohorts.active_listings(Tables(spark, source)))
    top_asins = call_function(
        "approx_top_k", col("asin"), lit(2 * one_in), lit(16 * one_in)
    )
    return (
        listings.agg(top_asins.alias("heaviest"), count("*").alias("total_listings"))
        .select(inline("heaviest").alias("asin", "listings"), "total_listings")
        .where(col("listings") * (4 * one_in) >= col("total_listings") * 3)
    )


def cogs_adoption_interval(
    spark: SparkSession, source: Source, resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Compute the cost adoption rate with a 95% confidence interval from a token-level bootstrap.

    Tokens are grouped into blocks of about a thousand. Each resample draws per-block sample sizes
    from a multinomial distribution, then samples locally within each block. This is equivalent to
    the standard bootstrap at any scale and avoids shuffling individual draws.
    """
    tokens = materialize(cohorts.cohort_listing_counts(Tables(spark, source)), "tokens")
    token_count = tokens.count()
    block_members = array_sort(
        collect_list(struct("active_listings", "costed_listings"))
    )
    numbered_tokens = partition_by_order(tokens, [], "token_id").position("number").rows
    block_id = ceil_div("number", TOKENS_PER_BOOTSTRAP_BLOCK).alias("block")
    blocks = numbered_tokens.groupBy(block_id).agg(block_members.alias("members"))
    draw_counts = (
        spark.range(token_count * resamples)
        .withColumn(
            "number", pmod(xxhash64(lit(seed), "id"), lit(token_count or 1)) + 1
        )
        .groupBy(block_id, (col("id") % resamples).alias("resample"))
        .count()
    )
    sample_index = pmod(
        xxhash64(lit(seed), "block", "resample", "draw"), size("members")
    )
    bootstrap_rates = (
        blocks.join(
            draw_counts.repartition(spark.sparkContext.defaultParallelism, "block"),
            "block",
        )
        .withColumn("draw", explode(sequence(lit(1), "count")))
        .select("resample", get("members", sample_index.cast("int")).alias("token"))
        .select("resample", "token.*")
        .groupBy("resample")
        .agg(*cohorts.cost_adoption_totals())
    )
    bounds = percentile_approx("cogs_adoption", [0.025, 0.975], 100 * resamples)
    interval = bootstrap_rates.agg(bounds[0].alias("low"), bounds[1].alias("high"))
    point_estimate = tokens.agg(
        count("*").alias("tokens"), *cohorts.cost_adoption_totals()
    )
    return cross_join_single_rows(
        point_estimate.select("tokens", "cogs_adoption"), interval
    )
