"""Historical snapshots and backfills reconstructed from the extracts and their change feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    explode,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from cohortmill.functions.business import cogs, is_costed, is_delete, token_state
from cohortmill.functions.dates import report_date
from cohortmill.functions.numbers import indicator, safe_divide
from cohortmill.operators.aggregates import high_cardinality_tally, union_by_name, tally
from cohortmill.operators.calendars import (
    daily_running_totals,
    build_daily_calendar,
    presence_delta,
    so_far,
)
from cohortmill.operators.changes import compute_daily_deltas, latest_changes
from cohortmill.operators.joins import blocked_join, salted_join, skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.operators.pooled import Pools, crowded_sets
from cohortmill.plans import cohorts, token_snapshot
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import materialize

LISTING_VALUES = ("token_id", "asin", "product_cost", "shipping_cost", "is_active")


def listing_version_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return all listing versions by unioning the extract and its change feed by column name."""
    tables = Tables(spark, source)
    changes = tables["listing_change"].withColumnRenamed("changed_at", "updated_at")
    return union_by_name(tables["listing"], changes.drop("received_at"))


def listing_changes_by_token_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing change with its token's state as of the time of the change.

    The as-of join unions both feeds into one timeline per token and forward-fills the state, which
    avoids a many-to-many join between a hot token's listing changes and state changes.
    """
    tables = Tables(spark, source)
    # The initial state from the extract has a null timestamp, so it sorts before every change.
    initial_states = (
        tables["auth_token"].groupBy("token_id").agg(F.max("status").alias("status"))
    )
    state = when(is_delete(), "deleted").otherwise(token_state())
    token_states = union_by_name(initial_states, tables["token_change"]).select(
        "token_id",
        "changed_at",
        lit(False).alias("is_edit"),
        "change_id",
        state.alias("state"),
    )
    listing_changes = tables["listing_change"].select(
        "token_id", "changed_at", lit(True).alias("is_edit"), "change_id"
    )
    timeline = (
        union_by_name(token_states, listing_changes)
        .where(col("token_id").isNotNull())
        .distinct()
    )
    timestamped_state = when(
        ~col("is_edit"), struct("changed_at", "change_id", "state")
    )
    return (
        partition_by_order(timeline, "token_id", ["changed_at", "is_edit", "change_id"])
        .running_max("current", timestamped_state)
        .rows.where("is_edit")
        .select(
            "change_id",
            "token_id",
            coalesce("current.state", lit("missing")).alias("token_state"),
            col("current.changed_at").alias("state_since"),
        )
    )


def token_versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each token's holder, region and status."""
    state = when(~is_delete(), struct("client_id", "region", "status"))
    states = changes.select("token_id", "changed_at", "change_id", state.alias("state"))
    return (
        partition_by_order(
            latest_changes(states, ["token_id", "changed_at"]), "token_id", "changed_at"
        )
        .previous("state_before", "state")
        .where(~col("state").eqNullSafe(col("state_before")))
        .following("valid_to", "changed_at")
        .rows.where(col("state").isNotNull())
        .select(
            "token_id",
            col("changed_at").alias("valid_from"),
            "valid_to",
            "state.*",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def daily_token_snapshots(tables: Tables) -> DataFrame:
    """Rebuild both token snapshots as of the end of each reporting day the change feed covers."""
    changes = tables["token_change"]
    deltas = compute_daily_deltas(
        tables["auth_token"].drop("created_at"), changes, "token_id"
    )
    running_total = F.sum("token_rows").over(
        so_far("date", by=token_snapshot.HOLDER_KEYS)
    )
    holders = token_snapshot.holder_counts(deltas, col("step"), "date").withColumn(
        "users", presence_delta(running_total, "token_rows")
    )
    snapshot_deltas = token_snapshot.holder_contributions(holders, col("users"), "date")
    calendar = build_daily_calendar(changes, report_date("changed_at")).withColumn(
        "snapshot", explode(lit(list(token_snapshot.SNAPSHOTS)))
    )
    return token_snapshot.nullify_empty_snapshots(
        daily_running_totals(snapshot_deltas, calendar, by="snapshot")
    )


def cogs_adoption_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill end-of-day cost adoption for each reporting day the change feed covers.

    Every day uses the current cohort of paid sellers.
    """
    tables = Tables(spark, source)
    changes = tables["listing_change"]
    deltas = compute_daily_deltas(
        tables["listing"].drop("asin", "updated_at"), changes, "listing_id"
    )
    cohort_deltas = cohort_listing_deltas(deltas, cohorts.cohort_tokens(tables), "date")
    daily_totals = daily_running_totals(
        cohort_deltas, build_daily_calendar(changes, report_date("changed_at"))
    )
    previous_costed = lag("costed_listings").over(Window.orderBy("date"))
    return daily_totals.withColumns(
        {
            "cogs_adoption": safe_divide("costed_listings", "active_listings"),
            "costed_change": col("costed_listings") - previous_costed,
        }
    )


def avg_keyword_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the end-of-day keyword average for each reporting day from its first to last change.

    A phrase counts from the first day both it and its product exist. Rows with a null timestamp
    count from the start, so the last day matches the published average.
    """
    tables = Tables(spark, source)
    products = tables["tracked_product"]
    keywords = cohorts.linked_keywords(tables["tracked_keyword"])
    owners = products.groupBy("product_id", "client_id").agg(
        _first_day(report_date("created_at"))
    )
    phrases = keywords.groupBy("product_id", "phrase_id").agg(
        _first_day(report_date("added_at"))
    )
    clients = owners.groupBy("client_id").agg(_first_day(col("date")))
    additions = _daily_keyword_additions(
        owners, phrases.withColumnRenamed("date", "added_on")
    )
    deltas = materialize(
        tally("date", clients.select("date", lit(1).alias("clients")), additions)
    )
    daily_totals = daily_running_totals(deltas, build_daily_calendar(deltas, "date"))
    return daily_totals.withColumn(
        "avg_keyword", safe_divide("total_keywords", "clients")
    )


def _first_day(date_col: Column) -> Column:
    """Aggregate to the earliest ``date``, treating null as earlier than any date."""
    return when(every(date_col.isNotNull()), F.min(date_col)).alias("date")


def _daily_keyword_additions(owners: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``total_keywords`` deltas for the (client, phrase) pairs first seen on each ``date``.

    For products with high join fan-out, clients and phrases are each grouped into pools with
    identical histories, and the first date is computed once per pair of pools. If another product
    yields the same (client, phrase) pair earlier, its count moves to that earlier date.
    """

    def get_first_dates(joined: DataFrame, *keys: str) -> DataFrame:
        return joined.groupBy(*keys).agg(_first_day(greatest("date", "added_on")))

    def build_deltas(
        df: DataFrame, date_col: Column | str, delta: Column | int
    ) -> DataFrame:
        return df.select(date_col, lit(delta)).toDF("date", "total_keywords")

    hot_products = crowded_sets("product_id", owners, phrases)
    if not hot_products:
        pairs = get_first_dates(
            skew_join(phrases, owners, "product_id"), "client_id", "phrase_id"
        )
        return build_deltas(pairs, "date", 1)

    def build_pools(
        df: DataFrame, entity: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        pools = Pools.of(df, f"{entity}_id", hot_products)
        pool_sizes = pools.members.groupBy("_pool").agg(count("*").alias(f"{entity}s"))
        frames = pools.members, skew_join(pools.sets, pool_sizes, "_pool"), pools.rest
        return tuple(
            frame.withColumnRenamed("_pool", f"{entity}_pool") for frame in frames
        )

    client_pools, client_sets, unpooled_owners = build_pools(owners, "client")
    phrase_pools, phrase_sets, unpooled_phrases = build_pools(phrases, "phrase")
    pool_keys = ["client_pool", "phrase_pool"]
    joined_pools = blocked_join(
        materialize(client_sets), materialize(phrase_sets), "product_id"
    )
    pool_pairs = materialize(
        get_first_dates(joined_pools, *pool_keys, "clients", "phrases"), "shared"
    )
    pairs = get_first_dates(
        skew_join(unpooled_phrases, unpooled_owners, "product_id"),
        "client_id",
        "phrase_id",
    )
    pairs = skew_join(pairs, client_pools, "client_id", "left")
    pairs = skew_join(pairs, phrase_pools, "phrase_id", "left")
    pairs = skew_join(
        pairs,
        pool_pairs.select(*pool_keys, struct("date").alias("counted")),
        pool_keys,
        "left",
    )
    new_or_earlier_pairs = pairs.where(
        col("counted").isNull() | (struct("date") < col("counted"))
    )
    return union_by_name(
        build_deltas(pool_pairs, "date", col("clients") * col("phrases")),
        build_deltas(new_or_earlier_pairs, "date", 1),
        build_deltas(
            new_or_earlier_pairs.where(col("counted").isNotNull()), "counted.date", -1
        ),
    )


def cogs_adoption_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the cost adoption change between the two extracts into additive contributions.

    Each listing ID is assigned the first matching cause: ``added``, ``removed``, or a change in
    whether it is held by a paid seller (``cohort``), held and active (``activity``), or held,
    active and costed (``costs``). All other listings are ``steady``.
    """
    tables = Tables(spark, source)
    sellers = materialize(
        cohorts.aggregate_paid_seller_facts(tables).select("client_id"), "sellers"
    )

    def build_indicators(period: str, table_suffix: str) -> DataFrame:
        client_tokens = (
            tables[f"auth_token{table_suffix}"]
            .select("client_id", "token_id")
            .distinct()
        )
        seller_tokens = skew_join(client_tokens, sellers, "client_id", "left_semi")
        seller_tokens = materialize(
            seller_tokens.select("token_id", lit(True).alias("held")).distinct(), "held"
        )
        listings = tables[f"listing{table_suffix}"].select(
            "listing_id", "token_id", "is_active", is_costed().alias("is_costed")
        )
        active = col("held") & col("is_active")
        costed = active & col("is_costed")
        flags = dict(rows=lit(True), held="held", active=active, costed=costed)
        return salted_join(listings, seller_tokens, "token_id", "left").select(
            "listing_id",
            *[
                indicator(flag).alias(f"{name}_{period}")
                for name, flag in flags.items()
            ],
        )

    def has_changed(flag_name: str) -> Column:
        return cohorts.has(f"{flag_name}_before") != cohorts.has(f"{flag_name}_after")

    cause = (
        when(~cohorts.has("rows_before"), "added")
        .when(~cohorts.has("rows_after"), "removed")
        .when(has_changed("held"), "cohort")
        .when(has_changed("active"), "activity")
        .when(has_changed("costed"), "costs")
        .otherwise("steady")
    )
    per_listing = high_cardinality_tally(
        "listing_id",
        build_indicators("before", ""),
        build_indicators("after", "_later"),
    )
    count_cols = ["active_before", "costed_before", "active_after", "costed_after"]
    per_cause = tally("cause", per_listing.select(cause.alias("cause"), *count_cols))
    # The unpartitioned window is safe: there are at most six rows, one per cause.
    totals = {name: F.sum(name).over(Window.partitionBy()) for name in count_cols}
    expected_change = safe_divide(totals["costed_before"], totals["active_before"]) * (
        col("active_after") - col("active_before")
    )
    excess_change = col("costed_after") - col("costed_before") - expected_change
    return per_cause.withColumn(
        "contribution", safe_divide(excess_change, totals["active_after"])
    )


def cohort_listing_deltas(
    deltas: DataFrame, cohort: DataFrame, *keys: str
) -> DataFrame:
    """Compute listing count deltas for a token cohort from rows with a ``step`` of +1 or -1."""
    count_deltas = deltas.where("is_active").select(
        "token_id",
        *keys,
        col("step").alias("active_listings"),
        (col("step") * indicator(is_costed())).alias("costed_listings"),
    )
    per_token = tally(["token_id", *keys], count_deltas)
    return skew_join(per_token, cohort, "token_id", "left_semi").drop("token_id")


def listing_merge_outcomes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify the outcome of merging ``changes`` into ``listings`` for each affected listing."""
    latest_per_listing = latest_changes(changes, "listing_id")
    values = struct(*LISTING_VALUES)
    new_values = latest_per_listing.select("listing_id", values.alias("new_values"))
    matched_listings = (
        salted_join(listings, new_values, "listing_id")
        .groupBy("listing_id")
        .agg(
            count("*").alias("old_rows"),
            every(values == col("new_values")).alias("same"),
        )
    )
    is_matched = col("old_rows") > 0
    outcome = (
        when(is_delete(), when(is_matched, "deleted").otherwise("ignored"))
        .when(~is_matched, "inserted")
        .when(col("same"), "unchanged")
        .otherwise("updated")
    )
    return (
        latest_per_listing.join(matched_listings, "listing_id", "left")
        .fillna({"old_rows": 0})
        .select(
            "listing_id",
            "change_id",
            "old_rows",
            outcome.alias("outcome"),
            when(~is_delete(), cogs()).alias("cogs"),
        )
    )
