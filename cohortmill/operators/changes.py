"""Operators for change data capture (CDC) feeds.

Each change has ``op``, a key, the row's after-image, ``changed_at`` and ``change_id``. Delivery is
at-least-once and unordered. A key's changes are ordered by ``changed_at``, then ``change_id``, so
results do not depend on arrival order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, max_by, struct

from cohortmill.functions.business import is_delete
from cohortmill.functions.dates import report_date
from cohortmill.operators.aggregates import union_by_name
from cohortmill.operators.calendars import intervals_to_deltas
from cohortmill.operators.joins import Keys, normalize_keys, salted_join, skew_join

CHANGE_ORDER = ("changed_at", "change_id")
CHANGE_COLUMNS = ("op", *CHANGE_ORDER)


def latest_changes(changes: DataFrame, by: Keys) -> DataFrame:
    """Return the latest change per key, using an aggregate so hot keys are reduced map-side."""
    keys = normalize_keys(by)
    payload = struct(*[name for name in changes.columns if name not in keys])
    latest = changes.groupBy(*keys).agg(
        max_by(payload, struct(*CHANGE_ORDER)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*changes.columns)


def merge_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert changes into a table that stores each row's latest change metadata.

    Rows that have never changed have null change columns, and any change overwrites them. Deletes
    are kept as tombstones so a late-arriving older change cannot restore the row. Only changed keys
    are re-aggregated.
    """
    changed_keys = changes.select(key, lit(True).alias("_touched")).distinct()
    flagged = salted_join(target, changed_keys, key, "left")
    candidates = union_by_name(
        flagged.where("_touched").dropna(subset="change_id"), changes
    )
    return union_by_name(
        flagged.where(col("_touched").isNull()),
        latest_changes(candidates.select(*target.columns), key),
    ).select(*target.columns)


def drop_tombstones(table: DataFrame) -> DataFrame:
    """Filter delete tombstones out of a merged table."""
    return table.where(col("op").isNull() | ~is_delete())


def compute_revision_deltas(
    extract: DataFrame, applied_changes: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return the rows that new ``changes`` remove from (``step`` -1) and add to (+1) a table.

    The table is ``extract`` merged with ``applied_changes``. Only changed keys are re-aggregated.
    """
    changed_keys = changes.select(key).distinct()
    before = latest_changes(
        skew_join(applied_changes, changed_keys, key, "left_semi"), key
    )
    after = latest_changes(
        union_by_name(before, changes.select(*applied_changes.columns)), key
    )
    first_change_keys = changed_keys.join(before, key, "left_anti")
    removed = union_by_name(
        drop_tombstones(before),
        salted_join(extract, first_change_keys, key, "left_semi"),
    )
    return union_by_name(
        removed.select(*extract.columns, lit(-1).alias("step")),
        drop_tombstones(after).select(*extract.columns, lit(1).alias("step")),
    )


def compute_daily_deltas(extract: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Emit each row version with ``step`` +1 on the ``date`` it takes effect and -1 on expiry.

    Extract rows take effect on a null date. Summing the deltas through a reporting day gives the
    end-of-day snapshot, so a backfill takes one pass regardless of how many days it covers.
    """
    change_date = report_date("changed_at")
    dated_changes = changes.select(
        *extract.columns, *CHANGE_COLUMNS, change_date.alias("_on")
    )
    first_change = dated_changes.groupBy(key).agg(F.min("_on").alias("_until"))
    # Only the -1 deltas for changed keys need a join; every extract row gets its +1 without one.
    replaced = salted_join(extract, first_change, key)
    # Changes are deduplicated to one row per key and day, so the date range bounds this window.
    valid_to = lead("_on").over(Window.partitionBy(key).orderBy("_on"))
    versions = (
        latest_changes(dated_changes, [key, "_on"])
        .withColumn("_until", valid_to)
        .where(~is_delete())
    )
    deltas = union_by_name(
        intervals_to_deltas(versions, "date", "_on", "_until"),
        extract.withColumn("step", lit(1)),
        replaced.withColumns({"date": col("_until"), "step": lit(-1)}),
    )
    return deltas.select(*extract.columns, "date", "step")
