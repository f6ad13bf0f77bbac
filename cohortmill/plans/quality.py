"""Data quality checks to run on the source tables before relying on a snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from cohortmill.functions.business import has_partial_costs
from cohortmill.functions.dates import MICROS_PER_SECOND, micros_between, report_date
from cohortmill.functions.numbers import zero_if_null
from cohortmill.operators.aggregates import create_literal_df, union_by_name, tally
from cohortmill.operators.joins import salted_join
from cohortmill.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DATABASE_BY_TABLE,
    INT,
    MONEY,
    SCHEMAS,
    UTC_TIME,
)
from cohortmill.sources.tables import Source, Tables

# Relationships the jobs rely on, as join key -> [(child table, parent table)].
FOREIGN_KEYS = {
    "client_id": [
        ("plan_subscription", "client_account"),
        ("auth_token", "client_account"),
        ("report_settings", "client_account"),
        ("monthly_sales", "client_account"),
        ("tracked_product", "client_account"),
        ("monthly_sales", "plan_subscription"),
    ],
    "token_id": [("listing", "auth_token")],
    "product_id": [("tracked_keyword", "tracked_product")],
}


def source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every source column: null count, distinct count and top value frequency.

    Fails if a table does not match its declared schema. The result contains no source values.
    """
    tables = Tables(spark, source)
    tables.verify(DATABASE_BY_TABLE)
    columns = [
        (table, column)
        for table in DATABASE_BY_TABLE
        for column in SCHEMAS[table].names
    ]

    def unpivot_table(table: str) -> DataFrame:
        entries = [
            struct(
                lit(index).alias("column_no"), *_text_or_number(SCHEMAS[table][column])
            )
            for index, (source_table, column) in enumerate(columns)
            if source_table == table
        ]
        return tables[table].select(inline(array(*entries)))

    is_null = col("text").isNull() & col("number").isNull()
    column_stats = (
        union_by_name(*map(unpivot_table, DATABASE_BY_TABLE))
        .groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            _sum_where(is_null, col("count")).alias("null_values"),
            count_if(~is_null).alias("distinct_values"),
            F.max(when(~is_null, col("count"))).alias("top_value_rows"),
        )
    )
    column_metadata = [
        {"column_no": index, "table_name": table, "column_name": column}
        for index, (table, column) in enumerate(columns)
    ]
    profile = create_literal_df(spark, column_metadata).join(
        column_stats, "column_no", "left"
    )
    return profile.drop("column_no").fillna(0)


def cross_source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each foreign key between source tables for null keys, orphans and join fan-out.

    Join cardinalities are derived from per-key row counts, without executing the joins.
    """
    tables = Tables(spark, source)
    audits = []
    for key, table_pairs in FOREIGN_KEYS.items():
        table_names = sorted({table for pair in table_pairs for table in pair})
        counts = tally(
            key, *[tables[name].select(key, lit(1).alias(name)) for name in table_names]
        )
        findings = array(
            *[
                _referential_integrity_metrics(key, child, parent)
                for child, parent in table_pairs
            ]
        )
        audits.append(counts.agg(findings.alias("findings")).select(inline("findings")))
    return union_by_name(*audits)


def feed_delivery_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report redeliveries and latency for both change feeds, by the change's reporting date.

    ``after_closing`` counts late-arriving changes, received after their reporting day ended. An
    end-of-day snapshot built from the feed misses these changes and should be backfilled.
    """
    tables = Tables(spark, source)
    feeds = ("token_change", "listing_change")
    deliveries = union_by_name(
        *[tables[feed].withColumn("feed", lit(feed)) for feed in feeds]
    )
    is_late = report_date("received_at") > report_date("changed_at")
    delay_seconds = micros_between("changed_at", "received_at") / MICROS_PER_SECOND
    return (
        deliveries.groupBy("feed", "change_id", "changed_at", "received_at")
        .count()
        .groupBy("feed", report_date("changed_at").alias("date"))
        .agg(
            count("*").alias("changes"),
            F.sum(col("count") - 1).alias("redeliveries"),
            count_if(is_late).alias("after_closing"),
            avg(delay_seconds).alias("mean_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def with_listing_violations(tables: Tables) -> DataFrame:
    """Add ``reasons`` to every listing: its comma-separated rule violations, or an empty string."""
    listings = tables["listing"]
    known_tokens = (
        tables["auth_token"]
        .select("token_id", lit(True).alias("token_known"))
        .distinct()
    )
    duplicate_ids = (
        listings.groupBy("listing_id")
        .agg((count("*") > 1).alias("repeated"))
        .where("repeated")
    )
    rules = {
        "no_token": col("token_id").isNull(),
        "unknown_token": col("token_id").isNotNull() & col("token_known").isNull(),
        "bad_asin": col("asin").isNull() | ~col("asin").rlike(r"\A[A-Z0-9]{10}\z"),
        "half_cost": has_partial_costs(),
        "negative_cost": least("product_cost", "shipping_cost") < 0,
        "no_state": col("is_active").isNull(),
        "repeated_id": col("repeated"),
    }
    reasons = concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    with_tokens = salted_join(listings, known_tokens, "token_id", "left")
    flagged = salted_join(
        with_tokens, duplicate_ids, "listing_id", "left", keys_from=listings
    )
    return flagged.select(*listings.columns, reasons.alias("reasons"))


def _text_or_number(field: StructField) -> tuple[Column, Column]:
    """Encode a value as ``text`` or ``number`` so all columns can be counted in one shuffle.

    xxhash64 is collision-free on a single value of up to 64 bits, and much cheaper than formatting.
    """
    value = col(field.name)
    null_literal = lit(None)
    if field.dataType in (BIGINT, BOOLEAN, DATE, INT, MONEY, UTC_TIME):
        return null_literal.alias("text"), when(
            value.isNotNull(), xxhash64(value)
        ).alias("number")
    return value.cast("string").alias("text"), null_literal.alias("number")


def _referential_integrity_metrics(
    key: str, child_table: str, parent_table: str
) -> Column:
    child_count = col(child_table)
    parent_count = col(parent_table)
    has_key = col(key).isNotNull()
    is_orphan = has_key & (child_count > 0) & (parent_count == 0)
    return struct(
        lit(child_table).alias("child_table"),
        lit(parent_table).alias("parent_table"),
        zero_if_null(F.sum(child_count)).alias("child_rows"),
        _sum_where(~has_key, child_count).alias("null_keys"),
        _sum_where(is_orphan, child_count).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        _sum_where(has_key & (parent_count > 1), child_count).alias("multiplied_rows"),
        _sum_where(has_key, child_count * parent_count).alias("joined_rows"),
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return zero_if_null(F.sum(when(condition, value)))
