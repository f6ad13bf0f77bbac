"""Streaming jobs that incrementally update the snapshot metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64
from pyspark.sql.types import StructType

from cohortmill.functions.business import is_sale
from cohortmill.functions.numbers import indicator, safe_divide
from cohortmill.operators.aggregates import scalar_aggregate, union_by_name, tally
from cohortmill.operators.calendars import presence_delta
from cohortmill.operators.changes import latest_changes, compute_revision_deltas
from cohortmill.operators.joins import skew_join
from cohortmill.operators.pooled import Pools, crowded_sets
from cohortmill.plans import cohorts, token_snapshot
from cohortmill.plans.cohorts import has
from cohortmill.plans.history import cohort_listing_deltas
from cohortmill.plans.token_snapshot import HOLDER_KEYS
from cohortmill.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    MONEY_TOTAL,
    TEXT,
    UTC_TIME,
    build_schema,
)
from cohortmill.sinks.versions import build_pruning_filter
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import new_scratch_path
from cohortmill.streaming.base import StreamingJob, read_stream


class ChangeFeedJob(StreamingJob):
    """Base class for jobs that apply a change feed to an extract as additions and retractions.

    The first batch stores the relevant extract rows as a baseline. Later batches retract rows from
    that baseline, so the result stays correct if the source extract is re-ingested.
    """

    def __init__(self, folder: str, extract: DataFrame, key: str) -> None:
        super().__init__(extract.sparkSession, folder)
        cdc_fields = build_schema(op=TEXT, changed_at=UTC_TIME, change_id=BIGINT)
        change_schema = StructType([*extract.schema, *cdc_fields])
        self._extract, self._key = extract, key
        self._opening = self._table("opening", extract.schema, key)
        self._changes = self._log(
            "changes", change_schema, key, partial(latest_changes, by=key)
        )

    def _steps(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log the batch's changes and return its additions (+1) and retractions (-1)."""
        self._opening.write(0, self._extract)
        self._changes.append(batch_id, latest_changes(batch_df, self._key))
        baseline = self._opening.read(0)
        key_filter = (
            build_pruning_filter(batch_df, self._key) if batch_id else lit(True)
        )
        applied = self._changes.entries(batch_id).where(key_filter)
        deltas = compute_revision_deltas(
            baseline.where(key_filter), applied, batch_df, self._key
        )
        return (
            union_by_name(deltas, baseline.withColumn("step", lit(1)))
            if batch_id == 0
            else deltas
        )


class LiveTokenSnapshot(ChangeFeedJob):
    """Maintains active and inactive token counts from the extract and ``token_change`` stream.

    Each batch looks up only the holders of its tokens to detect which were added or removed.
    """

    HOLDERS = build_schema(
        snapshot=TEXT,
        client_id=BIGINT,
        region=TEXT,
        token_rows=BIGINT,
        credentials=BIGINT,
    )
    COUNTS = build_schema(
        snapshot=TEXT,
        token_rows=BIGINT,
        **dict.fromkeys(token_snapshot.MEASURES, BIGINT),
    )

    def __init__(self, spark: SparkSession, source: Source, folder: str) -> None:
        tokens = Tables(spark, source)["auth_token"].drop("created_at")
        super().__init__(folder, _mask_credentials(tokens), "token_id")
        self._holders = self._log(
            "holders", self.HOLDERS, "client_id", partial(tally, HOLDER_KEYS)
        )
        self._moves = self._table("moves", self.HOLDERS)
        self._counts = self._table("counts", self.COUNTS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        token_deltas = self._steps(_mask_credentials(batch_df), batch_id)
        self._moves.write(
            batch_id, token_snapshot.holder_counts(token_deltas, col("step"))
        )
        holder_deltas = self._moves.read(batch_id)
        self._holders.append(batch_id, holder_deltas)

        previous = self._holders.near(holder_deltas, batch_id)
        previous = previous.select(*HOLDER_KEYS, col("token_rows").alias("had"))
        affected = skew_join(
            previous, holder_deltas, HOLDER_KEYS, "left_semi", nulls_match=True
        )
        user_delta = presence_delta(col("had") + col("token_rows"), "token_rows")
        deltas = token_snapshot.holder_contributions(
            tally(HOLDER_KEYS, holder_deltas, affected), user_delta
        )
        names = token_snapshot.snapshot_names_df(self.spark)
        self._counts.write(
            batch_id, tally("snapshot", self._counts.before(batch_id), deltas, names)
        )

    def result(self) -> DataFrame:
        if not self._counts.versions():
            return token_snapshot.compute_token_snapshots(self._extract)
        return token_snapshot.nullify_empty_snapshots(self._counts.latest())


class LiveCostAdoption(ChangeFeedJob):
    """Maintains paid sellers' cost adoption from the extract and ``listing_change`` stream.

    The token cohort is stored with the first batch, because later batches must use the same
    cohort to retract earlier contributions.
    """

    RATE = build_schema(
        active_listings=BIGINT, costed_listings=BIGINT, cogs_adoption=DOUBLE
    )

    def __init__(self, spark: SparkSession, source: Source, folder: str) -> None:
        self._tables = Tables(spark, source)
        listings = cohorts.active_listings(self._tables).drop("asin", "updated_at")
        super().__init__(folder, listings, "listing_id")
        self._cohort = self._table("cohort", build_schema(token_id=BIGINT))
        self._rate = self._table("rate", self.RATE)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cohort.write(0, cohorts.cohort_tokens(self._tables))
        deltas = cohort_listing_deltas(
            self._steps(batch_df, batch_id), self._cohort.read(0)
        )
        totals = union_by_name(self._rate.before(batch_id), deltas).agg(
            *cohorts.cost_adoption_totals()
        )
        self._rate.write(batch_id, totals)

    def result(self) -> DataFrame:
        if not self._rate.versions():
            return cohorts.cohort_listing_counts(self._tables).agg(
                *cohorts.cost_adoption_totals()
            )
        return self._rate.latest()


class LivePaidSellers(StreamingJob):
    """Maintains the latest month's paid sellers from the ``monthly_sales`` stream.

    The state holds only the latest month and rolls over as soon as a row for a later one arrives.
    """

    SALES = build_schema(
        client_id=BIGINT,
        purchase_month=DATE,
        positive_rows=BIGINT,
        positive_sales=MONEY_TOTAL,
    )
    COHORT = StructType([*SALES, *build_schema(profits_started=BOOLEAN)])

    def __init__(self, spark: SparkSession, source: Source, folder: str) -> None:
        super().__init__(spark, folder)
        self._source = source
        self._sales = self._table("sales", self.SALES)
        self._cohort = self._table("cohort", self.COHORT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sales = batch_df.select(
            "client_id",
            "purchase_month",
            indicator(is_sale()).alias("positive_rows"),
            when(is_sale(), col("gross_sales")).alias("positive_sales"),
        )
        sales = union_by_name(self._sales.before(batch_id), new_sales)
        latest = sales.where(
            col("purchase_month") == scalar_aggregate(sales, F.max("purchase_month"))
        )
        self._sales.write(batch_id, tally(["client_id", "purchase_month"], latest))

        tables = Tables(self.spark, self._source)
        facts = (cohorts.plan_facts(tables), cohorts.account_facts(tables))
        paid_clients = tally("client_id", *facts).where(has("paid_subscriptions"))
        cohort = (
            self._sales.read(batch_id)
            .where(has("positive_rows"))
            .join(paid_clients, "client_id")
        )
        self._cohort.write(
            batch_id, cohort.withColumn("profits_started", has("started_rows"))
        )

    def result(self) -> DataFrame:
        return self._cohort.latest()


class LiveKeywordAverage(StreamingJob):
    """Maintains the average distinct phrase count per client from the ``tracked_keyword`` stream.

    Clients that share the same hot products form a pool; every other client is its own pool.
    A phrase on a hot product needs only one entry for the whole pool. Each (pool, phrase) pair is
    a ``cell`` that counts either all of the pool's clients or only those listed, and each batch
    recounts only the affected cells. Product ownership is stored with the first batch.
    """

    # ``pool`` is the pool's minimum client ID. ``reach`` is its size on pool-wide rows, else 0.
    ROUTE = build_schema(product_id=BIGINT, pool=BIGINT, client_id=BIGINT, reach=BIGINT)
    ENTRY = build_schema(
        cell=BIGINT, pool=BIGINT, phrase_id=BIGINT, client_id=BIGINT, reach=BIGINT
    )
    TOTALS = build_schema(clients=BIGINT, total_keywords=BIGINT)

    def __init__(self, spark: SparkSession, source: Source, folder: str) -> None:
        super().__init__(spark, folder)
        self._owners = cohorts.product_owners(Tables(spark, source))
        self._routes = self._table("routes", self.ROUTE, "product_id")
        self._arrived = self._table("arrived", self.ENTRY)
        self._entries = self._log(
            "entries", self.ENTRY, "cell", lambda df: df.distinct()
        )
        self._totals = self._table("totals", self.TOTALS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self._routes.write(0, self._route_products())
        keywords = (
            cohorts.linked_keywords(batch_df)
            .select("product_id", "phrase_id")
            .distinct()
        )
        routes = self._routes.read(0).where(
            build_pruning_filter(keywords, "product_id")
        )
        routed = skew_join(keywords, routes, "product_id").drop("product_id").distinct()
        self._arrived.write(
            batch_id, routed.withColumn("cell", xxhash64("pool", "phrase_id"))
        )
        new_entries = self._arrived.read(batch_id)
        self._entries.append(batch_id, new_entries)

        stored = self._entries.near(new_entries, batch_id)
        stored = stored.join(new_entries.select("cell").distinct(), "cell", "left_semi")
        contributions = union_by_name(
            self._totals.before(batch_id) if batch_id else self._opening_totals(),
            self._cell_counts(union_by_name(stored, new_entries), 1),
            self._cell_counts(stored, -1),
        )
        self._totals.write(batch_id, tally([], contributions))

    def result(self) -> DataFrame:
        totals = (
            self._totals.latest() if self._totals.versions() else self._opening_totals()
        )
        return totals.withColumn(
            "avg_keyword", safe_divide("total_keywords", "clients")
        )

    def _opening_totals(self) -> DataFrame:
        client_count = (
            self._owners.select("client_id").distinct().agg(count("*").alias("clients"))
        )
        return client_count.withColumn("total_keywords", lit(0).cast("bigint"))

    def _route_products(self) -> DataFrame:
        singleton_cols = {"pool": col("client_id"), "reach": lit(0)}
        non_null_owners = cohorts.drop_null_clients(self._owners)
        if not (hot_products := crowded_sets("product_id", non_null_owners)):
            return self._owners.withColumns(singleton_cols)
        pools = Pools.of(non_null_owners, "client_id", hot_products)
        pool_stats = pools.members.groupBy("_pool").agg(
            F.min("client_id").alias("pool"), count("*").alias("reach")
        )
        members = skew_join(pools.members, pool_stats, "_pool").select(
            "client_id", "pool"
        )
        client_routes = skew_join(pools.rest, members, "client_id", "left")
        return union_by_name(
            skew_join(pools.sets, pool_stats, "_pool"),
            client_routes.withColumns(
                {**singleton_cols, "pool": coalesce("pool", "client_id")}
            ),
            self._owners.where(col("client_id").isNull()).withColumns(singleton_cols),
        )

    @staticmethod
    def _cell_counts(entries: DataFrame, sign: int) -> DataFrame:
        client_count = when(F.max("reach") > 0, F.max("reach")).otherwise(count("*"))
        grouped = entries.distinct().groupBy("pool", "phrase_id")
        return grouped.agg((client_count * sign).alias("total_keywords")).select(
            "total_keywords"
        )


def stream_token_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Process available token changes in ``source`` and return both token snapshots."""
    job = LiveTokenSnapshot(
        spark, source, target or new_scratch_path(spark, "live-tokens")
    )
    return job.catch_up(read_stream(spark, source, "token_change"))


def stream_cogs_adoption(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Process available listing changes in ``source`` and return the cost adoption rate."""
    job = LiveCostAdoption(
        spark, source, target or new_scratch_path(spark, "live-costs")
    )
    return job.catch_up(read_stream(spark, source, "listing_change"))


def stream_paid_sellers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Process available sales rows in ``source`` and return the latest month's paid sellers."""
    job = LivePaidSellers(
        spark, source, target or new_scratch_path(spark, "live-sellers")
    )
    return job.catch_up(read_stream(spark, source, "monthly_sales"))


def stream_avg_keyword(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Process available keyword rows in ``source`` and return the average count per client."""
    job = LiveKeywordAverage(
        spark, source, target or new_scratch_path(spark, "live-keywords")
    )
    return job.catch_up(read_stream(spark, source, "tracked_keyword"))


def _mask_credentials(tokens: DataFrame) -> DataFrame:
    """Blank non-null credentials to keep them out of the state; the counts only check presence."""
    return tokens.withColumn("token", when(col("token").isNotNull(), ""))
