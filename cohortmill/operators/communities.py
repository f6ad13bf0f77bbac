"""Community detection in a bipartite member-item graph using label propagation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    log,
    max_by,
    struct,
    when,
    xxhash64,
)

from cohortmill.functions.numbers import zero_if_null, safe_divide
from cohortmill.operators.aggregates import (
    scalar_aggregate,
    aggregate_by_key,
    union_by_name,
    tally,
)
from cohortmill.operators.joins import blocked_join, has_hot_key, skew_join
from cohortmill.operators.sets import set_fingerprint
from cohortmill.operators.suggestions import SharedItems
from cohortmill.storage import materialize

# An item's seed weight peaks around this multiple of the mean degree.
SEED_DEGREE_PEAK = 5
# Merge a community into a larger one if its share of edges to it exceeds chance by this much.
MERGE_EXCESS = 0.1
# Update votes incrementally when at most one in this many members changed community.
INCREMENTAL_UPDATE_ONE_IN = 5
# Incremental updates give the same labels in more, smaller steps, which only helps on large graphs.
MIN_EDGES_TO_AMEND = 200_000
# Maximum number of vote count DataFrames to union before compacting them into one table.
MAX_AMENDMENTS = 16
# Broadcast affected rows up to this count to avoid shuffling the large tables.
MAX_BROADCAST_ROWS = 500_000
# Sum weights as decimals so that vote results do not depend on summation order.
WEIGHT_TYPE = "decimal(18,6)"


@dataclass(frozen=True)
class _ItemVotes:
    """Item vote state derived from the current member labels.

    Summing all DataFrames in ``counts`` gives each item's ``degree`` per community. ``links`` holds
    the edge count (``degree``) from each community to the items assigned to a ``target`` community.
    """

    counts: list[DataFrame]
    winners: DataFrame
    links: DataFrame
    merges: DataFrame


def bipartite_communities(
    edges: DataFrame, member: str, item: str, shared: SharedItems | None = None
) -> tuple[DataFrame, DataFrame]:
    """Detect communities in deduplicated ``edges``, labelling each with its seed item.

    Returns the members with their ``community`` and ``degree``, and the items with their
    ``community`` and intra-community edge count (``inner_edges``). Members and items are updated
    alternately, each node taking the label with the most weight among its neighbours. Items are
    weighted by agreement among their members, so ubiquitous items cannot merge unrelated communities.

    Iteration stops when a label assignment repeats. Usually it matches the previous iteration,
    meaning the labels have converged. Larger graphs need more iterations, but later ones relabel
    few members and run incrementally: only the items of relabelled members are recounted, and a
    member is re-evaluated only once its items' cumulative shifts reach its winning margin.

    ``shared`` provides additional edges, stored once per pool, that must not overlap ``edges``.
    The result is the same as expanding them for every member.
    """
    is_hot_member = has_hot_key(edges, member)
    is_hot_item = has_hot_key(edges, item)
    is_large = edges.count() >= MIN_EDGES_TO_AMEND

    def assign_labels(
        direct_edges: DataFrame, pooled: SharedItems | None, items: DataFrame
    ) -> DataFrame:
        return _assign_member_labels(
            direct_edges, items, member, item, pooled, is_hot_member, with_lead=True
        )

    members = assign_labels(
        edges, shared, _seed_communities(edges, member, item, shared)
    )
    votes = _compute_item_votes(edges, members, member, item, shared, is_hot_item)
    shifts = None
    fingerprint_expr = set_fingerprint(member, "community")
    has_moved = expr("community != was")
    seen_fingerprints = {members.agg(fingerprint_expr).first()[0]}
    while True:
        items = _merge_small_communities(votes, item)
        if shifts:
            members = _reduce_margins(members, shifts, edges, member, item, shared)
            affected_edges, pooled = _get_member_edges(
                members.where("in_doubt"), edges, member, shared
            )
            labels = _broadcast_if_small(assign_labels(affected_edges, pooled, items))
        else:
            labels = assign_labels(edges, shared, items)
        members = _update_member_labels(members, labels, member)
        summary = members.agg(fingerprint_expr, count_if(has_moved), count("*"))
        fingerprint, moved_count, member_count = summary.first()
        if is_large and 0 < moved_count * INCREMENTAL_UPDATE_ONE_IN <= member_count:
            label_deltas = members.where(has_moved).select(
                member, _label_degree_deltas("community", 1, 1)
            )
            contributions = _build_vote_contributions(
                edges, _broadcast_if_small(label_deltas), member, item, shared
            )
            votes, shifts = _update_item_votes(votes, contributions, item)
        elif moved_count:
            votes = _compute_item_votes(
                edges, members, member, item, shared, is_hot_item
            )
            shifts = None
        if fingerprint in seen_fingerprints:
            items = votes.winners.select(
                item, "community", col("votes").alias("inner_edges")
            )
            return members.select(member, "community", "degree"), items
        seen_fingerprints.add(fingerprint)


def _assign_member_labels(
    edges: DataFrame,
    items: DataFrame,
    member: str,
    item: str,
    shared: SharedItems | None = None,
    is_hot: Column | None = None,
    *,
    with_lead: bool = False,
) -> DataFrame:
    """Compute each member's ``community`` and ``degree``.

    The optional ``lead`` column is a lower bound on the community's winning margin.
    """
    items = items.withColumn("weight", col("weight").cast(WEIGHT_TYPE))
    if shared:
        items = materialize(items, "items")
        pool_votes = materialize(
            _aggregate_votes(skew_join(shared.items, items, item), "_pool"), "votes"
        )
        direct_votes = _aggregate_votes(skew_join(edges, items, item), member)
        # These votes omit each pool's runner-up, so no positive margin can be guaranteed.
        votes = _with_pool_votes(direct_votes, pool_votes, shared.members, member)
        winners = _select_winning_communities(votes, member, _clamp_margin(lit(0)))
    else:
        margin = _clamp_margin(2 * F.max("votes") - F.sum("votes"))
        contributions = skew_join(edges, items, item)
        winners = aggregate_by_key(
            contributions,
            member,
            lambda rows: _select_winning_communities(
                _aggregate_votes(rows, member), member, margin
            ),
            is_hot,
        )
    labels = materialize(winners.drop("votes"), "labels")
    return labels if with_lead else labels.drop("lead")


def _clamp_margin(margin: Column) -> Column:
    return greatest(margin.try_cast(WEIGHT_TYPE), lit(0).cast(WEIGHT_TYPE)).alias(
        "lead"
    )


def _reduce_margins(
    members: DataFrame,
    shifts: DataFrame,
    edges: DataFrame,
    member: str,
    item: str,
    shared: SharedItems | None,
) -> DataFrame:
    """Subtract item ``shifts`` from each member's margin and set ``in_doubt`` if it reaches 0."""
    member_shifts = [skew_join(edges, shifts, item).select(member, "shift")]
    if shared:
        pool_shifts = tally(
            "_pool", skew_join(shared.items, shifts, item).select("_pool", "shift")
        )
        member_shifts.append(
            skew_join(shared.members, pool_shifts, "_pool").select(member, "shift")
        )
    total_shifts = _broadcast_if_small(
        materialize(tally(member, *member_shifts), "losses")
    )
    new_margin = col("lead") - col("shift")
    return skew_join(members, total_shifts, member, "left").select(
        member,
        "community",
        "degree",
        _clamp_margin(new_margin),
        (new_margin <= 0).alias("in_doubt"),
    )


def _get_member_edges(
    members: DataFrame, edges: DataFrame, member: str, shared: SharedItems | None
) -> tuple[DataFrame, SharedItems | None]:
    """Return the direct and shared edges of the given members."""
    members = _broadcast_if_small(materialize(members.select(member), "voters"))
    if shared:
        shared = SharedItems(
            skew_join(shared.members, members, member, "left_semi"), shared.items
        )
    direct_edges = materialize(skew_join(edges, members, member, "left_semi"), "edges")
    return _broadcast_if_small(direct_edges), shared


def _update_member_labels(
    members: DataFrame, labels: DataFrame, member: str
) -> DataFrame:
    """Apply new ``labels`` where present, keeping each member's previous community in ``was``."""
    before = members.select(member, "community", "degree", "lead")
    before = before.withColumnsRenamed({"community": "was", "lead": "old_lead"})
    after = skew_join(before, labels.drop("degree"), member, "left").select(
        member,
        coalesce("community", "was").alias("community"),
        "degree",
        coalesce("lead", "old_lead").alias("lead"),
        "was",
    )
    return materialize(after, "members")


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _with_pool_votes(
    member_votes: DataFrame, pool_votes: DataFrame, pool_members: DataFrame, member: str
) -> DataFrame:
    """Combine direct and pool votes for each member's candidate communities, preserving its degree.

    Weights are non-negative, so a community with no direct votes can only win if it leads the pool.
    """
    pooled = pool_votes.select("_pool", "community", col("votes").alias("pooled"))
    member_votes = skew_join(
        skew_join(member_votes, pool_members, member, "left"),
        pooled,
        ["_pool", "community"],
        "left",
    )
    member_votes = member_votes.withColumn(
        "votes", col("votes") + zero_if_null("pooled")
    )
    pool_winners = skew_join(
        pool_members, _select_winning_communities(pool_votes, "_pool"), "_pool"
    )
    return union_by_name(member_votes, pool_winners).drop("_pool", "pooled")


def _compute_item_votes(
    edges: DataFrame,
    members: DataFrame,
    member: str,
    item: str,
    shared: SharedItems | None = None,
    is_hot: Column | None = None,
) -> _ItemVotes:
    contributions = _build_vote_contributions(
        edges, members.withColumn("degree", lit(1)), member, item, shared
    )
    # Hot keys were detected on ``edges`` only, so treat every item as hot when pools are present.
    is_hot = None if shared else is_hot
    counts = aggregate_by_key(
        contributions, item, lambda df: tally([item, "community"], df), is_hot
    )
    counts = materialize(counts, "votes")
    winners = materialize(
        _select_winning_communities(counts.withColumn("votes", col("degree")), item),
        "winners",
    )
    targets = skew_join(
        counts, winners.select(item, col("community").alias("target")), item
    )
    links = _links(targets.drop(item))
    return _ItemVotes([counts], winners, links, _find_merge_targets(links))


def _build_vote_contributions(
    edges: DataFrame,
    members: DataFrame,
    member: str,
    item: str,
    shared: SharedItems | None,
) -> DataFrame:
    """Propagate each member's ``degree`` to its items as votes for its ``community``."""
    contributions = skew_join(edges, members, member).select(
        item, "community", "degree"
    )
    if not shared:
        return contributions
    pool_labels = skew_join(shared.members, members, member).select(
        "_pool", "community", "degree"
    )
    pool_votes = tally(["_pool", "community"], pool_labels)
    return union_by_name(
        contributions, blocked_join(pool_votes, shared.items, "_pool").drop("_pool")
    )


def _update_item_votes(
    votes: _ItemVotes, contributions: DataFrame, item: str
) -> tuple[_ItemVotes, DataFrame]:
    """Apply ``contributions`` incrementally and return the updated votes and per-item shifts."""
    keys = [item, "community"]
    vote_deltas = materialize(tally(keys, contributions), "votes")
    affected_items = _broadcast_if_small(
        materialize(vote_deltas.select(item).distinct(), "touched")
    )
    old_counts = skew_join(
        union_by_name(*votes.counts), affected_items, item, "left_semi"
    )
    new_counts = materialize(
        tally(keys, old_counts.withColumn("before", col("degree")), vote_deltas)
    )
    new_winners = new_counts.groupBy(item).agg(
        _top_community("degree").alias("community"),
        F.max("degree").alias("votes"),
        F.sum("degree").alias("degree"),
        _top_community("before").alias("was"),
        F.max("before").alias("before"),
    )
    new_winners = materialize(new_winners, "results")
    unaffected_winners = skew_join(votes.winners, affected_items, item, "left_anti")
    winners = materialize(
        union_by_name(unaffected_winners, new_winners.drop("was", "before")), "winners"
    )

    targets = new_winners.select(item, col("community").alias("target"), "was")
    changed_links = skew_join(new_counts, targets, item).where(
        "target != was OR degree != before"
    )
    links = _links(
        votes.links,
        changed_links.select(
            "community", _label_degree_deltas("target", col("before"), col("degree"))
        ),
    )
    merges = _find_merge_targets(links)

    merge_counts = (
        union_by_name(merges, votes.merges).groupBy("community", "target").count()
    )
    changed_merges = (
        merge_counts.where(col("count") == 1).select("community").distinct()
    )
    changed_items = union_by_name(
        new_winners.where("community != was OR votes != before").select(item),
        skew_join(winners, changed_merges, "community", "left_semi").select(item),
    )
    changed_items = _broadcast_if_small(materialize(changed_items, "changed"))
    counts = [*votes.counts, vote_deltas]
    if len(counts) > MAX_AMENDMENTS:
        counts = [materialize(union_by_name(*counts), "votes")]
    updated_votes = _ItemVotes(counts, winners, links, merges)
    return updated_votes, _compute_margin_shift_bounds(
        votes, updated_votes, changed_items, item
    )


def _compute_margin_shift_bounds(
    before: _ItemVotes, after: _ItemVotes, changed_items: DataFrame, item: str
) -> DataFrame:
    """Return each changed item's maximum ``shift`` of the vote margin between two communities."""
    weighted_label = struct(
        "community", col("weight").cast(WEIGHT_TYPE).alias("weight")
    )

    def get_item_labels(votes: _ItemVotes, output_col: str) -> DataFrame:
        items = skew_join(
            _merge_small_communities(votes, item), changed_items, item, "left_semi"
        )
        return items.select(item, weighted_label.alias(output_col))

    label_changes = (
        get_item_labels(before, "old")
        .join(get_item_labels(after, "new"), item)
        .where("old != new")
    )
    old = col("old.weight")
    new = col("new.weight")
    shift = when(expr("old.community = new.community"), F.abs(new - old)).otherwise(
        old + new
    )
    return _broadcast_if_small(
        materialize(label_changes.select(item, shift.alias("shift")), "shifts")
    )


def _label_degree_deltas(
    label_col: str, old_degree: Column | int, new_degree: Column | int
) -> Column:
    """Emit two ``degree`` deltas: ``-old_degree`` for ``was``, ``new_degree`` for ``label_col``."""
    decrement = struct(col("was").alias(label_col), (-lit(old_degree)).alias("degree"))
    return inline(array(decrement, struct(label_col, lit(new_degree).alias("degree"))))


def _seed_communities(
    edges: DataFrame, member: str, item: str, shared: SharedItems | None
) -> DataFrame:
    """Seed one community per item, giving the most weight to common but not ubiquitous items."""
    degree_facts = [edges.select(item, lit(1).alias("degree"))]
    members = edges.select(member)
    if shared:
        pool_sizes = shared.members.groupBy("_pool").agg(count("*").alias("degree"))
        degree_facts.append(skew_join(shared.items, pool_sizes, "_pool").drop("_pool"))
        non_empty_pools = shared.items.select("_pool").distinct()
        members = union_by_name(
            members, skew_join(shared.members, non_empty_pools, "_pool").select(member)
        )
    degrees = tally(item, *degree_facts)
    relative_degree = col("degree") / (
        SEED_DEGREE_PEAK * scalar_aggregate(degrees, avg("degree"))
    )
    idf = log((scalar_aggregate(members, count_distinct(member)) + 1) / col("degree"))
    weight = col("degree") * idf / (1 + F.pow(relative_degree, 2))
    return degrees.select(item, col(item).alias("community"), weight.alias("weight"))


def _aggregate_votes(contributions: DataFrame, node: str) -> DataFrame:
    return contributions.groupBy(node, "community").agg(
        F.sum("weight").alias("votes"), count("*").alias("degree")
    )


def _top_community(votes_col: str) -> Column:
    return max_by("community", struct(votes_col, xxhash64("community")))


def _select_winning_communities(
    votes: DataFrame, node: str, *extra_aggs: Column
) -> DataFrame:
    return votes.groupBy(node).agg(
        _top_community("votes").alias("community"),
        F.max("votes").alias("votes"),
        F.sum("degree").alias("degree"),
        *extra_aggs,
    )


def _links(*facts: DataFrame) -> DataFrame:
    return materialize(
        tally(["community", "target"], *facts).where("degree > 0"), "links"
    )


def _find_merge_targets(links: DataFrame) -> DataFrame:
    """Find small communities that are densely connected to a larger ``target`` community."""
    sizes = tally(
        "community",
        links.select("community", col("degree").alias("sent")),
        links.select(col("target").alias("community"), col("degree").alias("received")),
    )
    sizes = materialize(sizes, "sizes")
    observed_share = safe_divide("degree", "sent")
    expected_share = safe_divide(
        "target_received", scalar_aggregate(sizes, F.sum("sent"))
    )
    candidates = skew_join(links, sizes, "community").where(
        observed_share > MERGE_EXCESS
    )
    merges = (
        skew_join(
            candidates, sizes.toDF("target", "target_sent", "target_received"), "target"
        )
        .withColumn("excess", observed_share - expected_share)
        .where(col("excess") > MERGE_EXCESS)
        .where(array("sent", "community") < array("target_sent", "target"))
        .groupBy("community")
        .agg(max_by("target", struct("excess", "target")).alias("target"))
    )
    return _broadcast_if_small(materialize(merges, "merges"))


def _merge_small_communities(votes: _ItemVotes, item: str) -> DataFrame:
    """Return item labels and weights after merging small communities into their targets.

    Label propagation alone leaves these fragments because their nodes reinforce each other's label.
    """
    return skew_join(votes.winners, votes.merges, "community", "left").select(
        item,
        coalesce("target", "community").alias("community"),
        safe_divide("votes", col("degree") + 1).alias("weight"),
    )
