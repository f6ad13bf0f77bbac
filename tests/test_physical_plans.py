"""Test that Spark chooses physical plans that scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from cohortmill.models.keywords import keyword_recommendations
from cohortmill.operators.aggregates import top_k
from cohortmill.operators.joins import salted_join, skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.plans.adoption_snapshot import user_property_snapshot
from cohortmill.plans.history import cogs_adoption_bridge
from cohortmill.plans.keywords import phrase_popularity
from cohortmill.plans.token_snapshot import compute_token_snapshots
from cohortmill.sources.tables import read_table
from cohortmill.storage import materialize
from tests.support.tables import write_tables

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def scaled_spark(spark):
    """Return a session with Spark defaults and lower size thresholds to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionFactor")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


@pytest.fixture
def lopsided(scaled_spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return scaled_spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("how", "nulls_match"), [("inner", True), ("left", False)])
def test_skew_join_between_aggregations_splits_hot_key(lopsided, how, nulls_match):
    sizes_df = lopsided.groupBy("key").agg(count("*").alias("size"))
    joined_df = skew_join(lopsided, sizes_df, "key", how, nulls_match=nulls_match)
    counts = joined_df.groupBy("key", "size", spark_partition_id()).agg(
        count("*"), F.max("id")
    )
    assert max(row[3] for row in counts.collect()) < NUM_ROWS / 12


@pytest.mark.parametrize("copied_key", [0, None])
def test_salted_join_spreads_duplicates_across_partitions(
    scaled_spark, lopsided, copied_key
):
    df = lopsided.drop("id").replace(0, copied_key)
    joined_df = salted_join(df, scaled_spark.range(5_000).toDF("key"), "key", "left")
    counts = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(counts) == NUM_ROWS and max(counts) < NUM_ROWS / 12


def test_partition_by_order_splits_hot_key_across_slices(lopsided):
    slice_counts_df = (
        partition_by_order(lopsided, "key", "id").sliced.groupBy("_slice").count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < NUM_ROWS / 12


def test_top_k_applies_partial_limit_before_shuffle(lopsided, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(top_k(lopsided, "key", ["id"], 3))
    )


def test_token_snapshots_use_one_scan_and_no_join(spark, handmade, plan_of):
    plan = plan_of(compute_token_snapshots(read_table(spark, handmade, "auth_token")))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_adoption_snapshot_prunes_scans_without_forcing_broadcast(
    scaled_spark, handmade, plan_of
):
    plan = plan_of(user_property_snapshot(scaled_spark, handmade), "formatted")
    assert not re.search("Broadcast|Cartesian|Python|Window", plan)
    assert "EqualTo(is_active,true)" in plan
    assert "asin" not in plan and "added_at" not in plan


def test_adoption_rates_reuse_one_materialized_cohort(scaled_spark, handmade, plan_of):
    plan = plan_of(user_property_snapshot(scaled_spark, handmade), "formatted")
    assert "monthly_sales" not in plan and "plan_subscription" not in plan
    assert len(set(re.findall(r"sellers-[0-9a-f]{32}", plan))) == 1


def test_recommendations_do_not_recompute_latest_phrases(spark, tmp_path, plan_of):
    keywords = [(1, phrase) for phrase in range(5)]
    source = write_tables(tmp_path, tracked_product=[(1, 1)], tracked_keyword=keywords)
    assert "added_at" not in plan_of(
        keyword_recommendations(spark, source), "formatted"
    )


def test_popularity_excludes_text_from_product_and_client_shuffles(
    scaled_spark, awkward, plan_of, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df, label):
        plans.append(plan_of(df, "formatted"))
        return materialize(df, label)

    monkeypatch.setattr(
        "cohortmill.plans.keywords.materialize", record_plan_and_materialize
    )
    ranking_plan = plan_of(phrase_popularity(scaled_spark, awkward))
    shuffles = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    usage_shuffles = [
        columns for columns in shuffles if re.search("product_id|client_id", columns)
    ]
    assert usage_shuffles and not re.search(
        "phrase#|original#", "".join(usage_shuffles)
    )
    assert ranking_plan.count("SortMergeJoin") == 1


def test_adoption_bridge_sizes_partitions_by_listing_rows(
    spark, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr(
        "cohortmill.operators.aggregates.ROWS_PER_TASK", 10, raising=False
    )
    num_tasks = 6 * spark.sparkContext.defaultParallelism
    # A fifth of the rows have a null listing ID and are grouped as a single listing.
    ids = [*range(4 * num_tasks), *[None] * num_tasks]
    source = write_tables(
        tmp_path,
        monthly_sales=[(1, "2024-02-01", 10)],
        plan_subscription=[(1, "Gold")],
        auth_token=[(1, 1)],
        auth_token_later=[(1, 1)],
        listing=[(listing_id, 1, "A", 0, 0, True) for listing_id in ids],
        listing_later=[
            (listing_id, 1, "A", int(listing_id is None), 0, True) for listing_id in ids
        ],
    )
    bridge_df = cogs_adoption_bridge(spark, source)
    assert re.search(
        rf"\(listing_id#\d+L, {num_tasks}\), REPARTITION_BY_NUM", plan_of(bridge_df)
    )
    assert sorted(bridge_df.collect()) == [
        ("costs", num_tasks, 0, num_tasks, num_tasks, 0.2),
        ("steady", 4 * num_tasks, 0, 4 * num_tasks, 0, 0.0),
    ]
