"""Incremental label propagation recomputes only changed votes and matches a full recompute."""

import random

import pytest

from cohortmill.operators import communities
from cohortmill.operators.suggestions import SharedItems
from cohortmill.storage import materialize
from tests.support.compare import assert_same_rows

MEMBERS, NICHES, ITEMS_PER_NICHE = 400, 16, 20
POOLS = {member: member % 2 for member in range(0, MEMBERS, 7)}
POOL_ITEMS = {0: [-1, -2], 1: [-2, -3, -4]}


def stored(spark, rows, *columns):
    schema = ", ".join(f"{name} long" for name in columns)
    return materialize(spark.createDataFrame(sorted(rows), schema).coalesce(1))


def generate_member_edges():
    """Link each member to five items from its niche and one random item from any niche."""
    rng = random.Random(0)
    items = range(NICHES * ITEMS_PER_NICHE)
    return {
        (member, item)
        for member in range(MEMBERS)
        for item in [
            *rng.sample(items[member % NICHES :: NICHES], 5),
            rng.choice(items),
        ]
    }


@pytest.fixture(scope="module")
def edges(spark):
    pooled_edges = {
        (member, item) for member, pool in POOLS.items() for item in POOL_ITEMS[pool]
    }
    return stored(spark, generate_member_edges() | pooled_edges, "member", "item")


@pytest.fixture(scope="module")
def by_full_turns(edges):
    return communities.bipartite_communities(edges, "member", "item")


@pytest.fixture
def votes_written(by_full_turns, monkeypatch):
    """Enable incremental updates on a small graph and record each vote table's row count."""
    row_counts = []

    def materialize_and_count(df, label="step"):
        df = materialize(df, label)
        if label == "votes":
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(communities, "materialize", materialize_and_count)
    monkeypatch.setattr(communities, "MIN_EDGES_TO_AMEND", 0, raising=False)
    return row_counts


def test_later_iterations_recompute_only_changed_votes(
    edges, by_full_turns, votes_written
):
    result = communities.bipartite_communities(edges, "member", "item")
    for actual_df, expected_df in zip(result, by_full_turns):
        assert_same_rows(actual_df, expected_df)
    assert max(votes_written[-2:]) < votes_written[0] / 5


def test_incremental_pooled_votes_match_full_recompute(
    spark, by_full_turns, votes_written, monkeypatch
):
    monkeypatch.setattr(communities, "MAX_AMENDMENTS", 2)
    pool_items = [(pool, item) for pool, items in POOL_ITEMS.items() for item in items]
    shared_items = SharedItems(
        stored(spark, POOLS.items(), "member", "_pool"),
        stored(spark, pool_items, "_pool", "item"),
    )
    direct_edges_df = stored(spark, generate_member_edges(), "member", "item")
    result = communities.bipartite_communities(
        direct_edges_df, "member", "item", shared_items
    )
    for actual_df, expected_df in zip(result, by_full_turns):
        assert_same_rows(actual_df, expected_df)
