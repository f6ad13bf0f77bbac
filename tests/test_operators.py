"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortmill.operators.aggregates import explode_range, cross_join_single_rows, tally
from cohortmill.operators.graphs import bipartite_pagerank, connected_components
from cohortmill.operators.joins import blocked_join, salted_join, skew_join
from cohortmill.operators.multisets import multiset_join
from cohortmill.operators.ordered import exact_quantiles, partition_by_order
from cohortmill.operators.pooled import build_owned_items
from cohortmill.operators.sets import frequent_pairs, similar_sets
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

LEFT_ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (4, "d")]
RIGHT_ROWS = [*[(1, number) for number in range(9)], (None, 10), (3, 11), (4, None)]
EXPECTED_JOIN_ROWS = [
    (key, x, y) for key, x in LEFT_ROWS for other, y in RIGHT_ROWS if key == other
]


def generate_random_sets(seed):
    """Generate sets with a hot item, skewed sizes, and exact and near duplicates."""
    rng = random.Random(seed)
    sets = [{0, *rng.sample(range(30), rng.randrange(1, 9))} for _ in range(40)]
    sets += [set(rng.sample(range(45), 40)) for _ in range(4)]
    sets += [set(original) for original in rng.choices(sets[:4], k=12)]
    sets += [original ^ {rng.randrange(30)} for original in rng.choices(sets, k=30)]
    return dict(enumerate(sets))


def create_membership_df(spark, sets):
    rows = [(name, item) for name, items in sets.items() for item in items]
    return create_df(spark, "name long, item long", rows)


@pytest.fixture
def sides(spark):
    return create_df(spark, "key long, x string", LEFT_ROWS), create_df(
        spark, "key long, y long", RIGHT_ROWS
    )


def test_joins_are_null_safe_only_when_requested(sides):
    non_null_key_rows = [row for row in EXPECTED_JOIN_ROWS if row[0] is not None]
    assert_same_rows(skew_join(*sides, "key"), non_null_key_rows)
    assert_same_rows(salted_join(*sides, "key"), non_null_key_rows)
    assert_same_rows(salted_join(*sides, "key", nulls_match=True), EXPECTED_JOIN_ROWS)
    assert_same_rows(salted_join(*sides, "key", "left_anti"), [(2, "b"), (None, "c")])
    assert_same_rows(blocked_join(*sides, "key", block_size=2), non_null_key_rows)
    assert_same_rows(skew_join(*sides, "key", nulls_match=True), EXPECTED_JOIN_ROWS)
    assert_same_rows(skew_join(*sides, "key", "left_anti"), [(2, "b"), (None, "c")])
    assert_same_rows(multiset_join("key", *sides), non_null_key_rows)
    assert_same_rows(
        multiset_join("key", *sides, how="left", nulls_match=True),
        [*EXPECTED_JOIN_ROWS, (2, "b", None)],
    )


def test_rejects_mismatched_join_key_types(sides):
    left_df, right_df = sides
    with pytest.raises(TypeError, match="key"):
        skew_join(left_df, right_df.withColumn("key", col("key").cast("int")), "key")


def test_tally_is_a_full_outer_join_of_sums(sides):
    left_df, right_df = sides
    totals_df = tally("key", left_df.select("key", lit(1).alias("rows")), right_df)
    assert_same_rows(
        totals_df, [(1, 2, 36), (2, 1, 0), (3, 0, 11), (4, 1, 0), (None, 1, 10)]
    )


def test_cross_join_single_rows_preserves_nulls(spark):
    dfs = create_df(spark, "a int, b string", [(None, "x")]), create_df(
        spark, "c double", [(0.5,)]
    )
    assert_same_rows(cross_join_single_rows(*dfs), [(None, "x", 0.5)])


def test_explode_range_emits_each_value_once_across_chunks(spark):
    df = explode_range(
        create_df(spark, "last long", [(0,), (1,), (3,), (7,), (None,)]), "n", "last", 3
    )
    assert_same_rows(df, [(last, n + 1) for last in (1, 3, 7) for n in range(last)])


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 5, 5, 5, 9]), st.none() | st.integers(-5, 5)
        ),
        min_size=25,
    )
)
def test_window_calculations_span_slice_boundaries(sliced_spark, entries):
    rows = [(key, time, value) for time, (key, value) in enumerate(entries)]
    ordered = partition_by_order(
        create_df(sliced_spark, "key int, time int, value int", rows), "key", "time"
    )
    assert ordered.has_many_slices
    expected_running, expected_lag_lead = [], []
    for key, time, value in rows:
        preceding = [row[2] for row in rows[:time] if row[0] == key]
        following = [row[2] for row in rows[time + 1 :] if row[0] == key]
        non_null = [number for number in preceding if number is not None]
        expected_running.append(
            (time, sum(non_null) + (value or 0), max(non_null, default=None))
        )
        expected_lag_lead.append((time, [None, *preceding][-1], [*following, None][0]))

    running = ordered.running_sum("sum", "value").running_max(
        "peak", "value", inclusive=False
    )
    assert_same_rows(running.rows.select("time", "sum", "peak"), expected_running)
    lag_lead = ordered.previous("before", "value").following("after", "value")
    assert_same_rows(lag_lead.rows.select("time", "before", "after"), expected_lag_lead)


def test_quantiles_are_exact(sliced_spark):
    rng = random.Random(0)
    groups = {
        key: rng.choices(range(60), k=size)
        for key, size in [(1, 300), (2, 1), (None, 10)]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    levels = {"half": Fraction(1, 2), "most": Fraction(9, 10)}
    expected = [
        (
            key,
            len(group),
            *[sorted(group)[math.ceil(q * len(group)) - 1] for q in levels.values()],
        )
        for key, group in groups.items()
    ]
    df = create_df(sliced_spark, "key int, value int", rows)
    assert_same_rows(exact_quantiles(df, "key", "value", **levels), expected)


@pytest.mark.parametrize("crowd", [2, 1_000])
def test_item_counts_and_top_items_match_with_and_without_pooling(spark, crowd):
    sets = generate_random_sets(1)
    rng = random.Random(1)
    owned = {
        owner: {
            *rng.sample([0, 40, 41], rng.randrange(3)),
            *rng.sample(range(len(sets)), 2),
        }
        for owner in [None, *range(40)]
    }
    owner_rows = [
        (name, owner) for owner, names in owned.items() for name in [*names, None]
    ]
    members_df = create_membership_df(spark, sets).withColumn("uses", lit(1))
    uses = {
        owner: Counter(item for name in owned[owner] for item in sets[name])
        for owner in owned
    }
    expected_top_items = [
        (owner, item, counts[item], rank)
        for owner, counts in uses.items()
        for rank, (_, item) in enumerate(
            sorted((-n, x) for x, n in counts.items())[:9], start=1
        )
    ]

    owned_items = build_owned_items(
        create_df(spark, "name long, owner long", owner_rows), members_df, crowd
    )

    expected_counts = [(owner, len(counts)) for owner, counts in uses.items()]
    assert_same_rows(tally("owner", owned_items.item_counts("items")), expected_counts)
    assert_same_rows(owned_items.top_items("uses", 9), expected_top_items)


def test_item_counts_avoid_join_explosion_when_both_sides_are_skewed(spark):
    df = spark.range(200_000)
    owners_df = df.select(lit(0).alias("name"), col("id").alias("owner"))
    items_df = df.select(
        lit(0).alias("name"), col("id").alias("item"), lit(1).alias("uses")
    )
    counts_df = build_owned_items(owners_df, items_df).item_counts("items")
    assert counts_df.agg(F.sum("items")).first()[0] == 200_000**2


@pytest.mark.parametrize("min_sets", [1, 3])
def test_frequent_pair_counts_include_blocked_and_unexpanded_sets(spark, min_sets):
    sets = generate_random_sets(2)
    support = Counter(item for members in sets.values() for item in members)
    pairs = Counter(
        pair for members in sets.values() for pair in combinations(sorted(members), 2)
    )
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in pairs.items()
        if n >= min_sets
    ]
    actual_df = frequent_pairs(
        create_membership_df(spark, sets), "name", "item", min_sets, block_size=6
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    sets = generate_random_sets(3)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= 3 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert_same_rows(
        similar_sets(create_membership_df(spark, sets), "name", "item", threshold, 3),
        expected,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(-50, 150), 200)
    star = range(1_000, 1_300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1_200, leaf) for leaf in star],
        (7_000, 7_000),
        (1, None),
    ]
    expected = [*[(node, -50) for node in chain], *[(node, 1_000) for node in star]]
    components_df = connected_components(
        create_df(spark, "x long, y long", edges), "x", "y"
    )
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize("iterations", [3, 6])
def test_bipartite_pagerank_matches_full_graph_pagerank(spark, iterations):
    sets = generate_random_sets(4)
    graph = defaultdict(list)
    for name, items in sets.items():
        for item in items:
            graph["name", name].append(("item", item))
            graph["item", item].append(("name", name))
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[v] / len(graph[v]) for v in neighbours)
            for node, neighbours in graph.items()
        }
    expected = [
        (node[1], len(graph[node]), scores[node])
        for node in scores
        if node[0] == "item"
    ]
    ranks_df = bipartite_pagerank(
        create_membership_df(spark, sets), "item", "name", iterations
    )
    assert_same_rows(ranks_df, expected)
