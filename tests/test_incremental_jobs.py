"""Tests for recovery and idempotency of mirrors and sales totals, and for input validation."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, month

from cohortmill.jobs import mirrors, sales_totals
from cohortmill.jobs.mirrors import Mirror, listing_merge_report, token_upsert
from cohortmill.operators.changes import merge_changes
from cohortmill.plans.quality import source_profile
from cohortmill.schemas import SchemaMismatchError
from cohortmill.sinks.versions import VersionedTable
from cohortmill.sources.tables import Tables
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.faults import stopping_at
from tests.support.handmade import FEB, JAN
from tests.support.tables import append_rows, create_df, write_tables

MERGED_LISTINGS_SQL = """
SELECT listing_id, token_id, asin, product_cost, shipping_cost, is_active
FROM (
    FROM listing ANTI JOIN listing_change USING (listing_id)
    UNION ALL BY NAME
    (SELECT DISTINCT ON (listing_id) * FROM listing_change ORDER BY changed_at DESC, change_id DESC)
)
WHERE op IS DISTINCT FROM 'delete'
"""


def make_token_change(change_id, op, token_id, region, happened, arrived):
    timestamps = f"2024-03-{happened:02}", f"2024-03-{arrived:02}"
    return (change_id, op, token_id, 1, None, region, True, *timestamps)


TOKEN_CHANGES = [
    make_token_change(1, "update", 10, "EU", happened=2, arrived=2),
    make_token_change(2, "delete", 11, None, happened=2, arrived=2),
    make_token_change(3, "update", 10, "FE", happened=1, arrived=9),
    make_token_change(4, "update", 11, "FE", happened=1, arrived=9),
    make_token_change(5, "insert", 13, "FE", happened=8, arrived=9),
]


def test_interrupted_merge_stays_readable_and_resumes_from_next_batch(spark, tmp_path):
    extract = [(token_id, 1, None, "NA") for token_id in (10, 10, 11, 12, 12, None)]
    source = write_tables(
        tmp_path / "source", auth_token=extract, token_change=TOKEN_CHANGES
    )
    target = tmp_path / "mirror"
    after_first_batch = [(10, "EU"), (12, "NA"), (12, "NA"), (None, "NA")]
    with stopping_at(
        VersionedTable, "write", lambda table, *_: len(table.versions()) == 1
    ):
        token_upsert(spark, source, str(target), batches=2)
    mirror = Mirror(Tables(spark, source), "auth_token", str(target))
    assert_same_rows(mirror.read().select("token_id", "region"), after_first_batch)
    original_files = set(target.rglob("*.parquet"))

    merged_df = token_upsert(spark, source, str(target), batches=2)

    assert_same_rows(
        merged_df.select("token_id", "region"), [*after_first_batch, (13, "FE")]
    )
    assert (
        original_files < set(target.rglob("*.parquet"))
        and len(list(target.iterdir())) == 2
    )


@pytest.mark.parametrize("table", mirrors.CHANGE_FEEDS)
def test_changes_with_backdated_arrival_time_are_merged(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(mirrors, "VERSIONS_PER_FULL_COPY", 2)
    change_feed, key_column = mirrors.CHANGE_FEEDS[table]
    null_fields = [None] * (4 if table == "auth_token" else 5)
    source = write_tables(
        tmp_path / "source", **{table: [(row_id,) for row_id in range(500)]}
    )
    mirror = Mirror(Tables(spark, source), table, str(tmp_path / "mirror"))
    for row_id, arrived_at in enumerate(
        ["2024-03-05", "2024-03-05", "2024-03-02", "2024-03-05"]
    ):
        append_rows(
            source,
            change_feed,
            [(row_id, "delete", row_id, *null_fields, "2024-03-01", arrived_at)],
        )
        mirror.catch_up()
        assert_same_rows(mirror.read().select(key_column), zip(range(row_id + 1, 500)))
    stored_df = spark.read.parquet(str(tmp_path / "mirror" / "rows"))
    assert_same_rows(
        stored_df.groupBy("version").count(), [(0, 500), (1, 1), (2, 500), (3, 1)]
    )


def test_merge_changes_is_idempotent(spark):
    changes_df = create_df(spark, "token_change", TOKEN_CHANGES)
    merged_df = merge_changes(changes_df.where(lit(False)), changes_df, "token_id")
    assert_same_rows(
        merge_changes(merged_df, changes_df.where("change_id > 2"), "token_id"),
        merged_df,
    )


def test_listing_merge_covers_full_table_and_is_idempotent(spark, awkward, tmp_path):
    listing_merge_report(spark, awkward, str(tmp_path))
    listing_merge_report(spark, awkward, str(tmp_path))
    stored_df = Mirror(Tables(spark, awkward), "listing", str(tmp_path)).read()
    assert_same_rows(
        stored_df.drop("changed_at"), fetch_sql_rows(awkward, MERGED_LISTINGS_SQL)
    )


@pytest.mark.parametrize(
    "stop_before", ["marked_writer", "write_dataset", "mark_complete"]
)
def test_interrupted_load_is_applied_exactly_once(spark, tmp_path, stop_before):
    totals = sales_totals.SalesTotals(spark, str(tmp_path))
    first_df = create_df(
        spark, "monthly_sales", [(1, JAN, 10), (1, FEB, 5), (None, FEB, None), (1,)]
    )
    late_df = create_df(spark, "monthly_sales", [(1, JAN, -30)])
    totals.apply("first", first_df)
    february_files = set(tmp_path.glob(f"totals/purchase_month={FEB}/*"))
    with stopping_at(sales_totals, stop_before, lambda *_: True):
        totals.apply("late", late_df)

    for load_id, df in [("first", first_df), ("late", late_df), ("late", late_df)]:
        totals.apply(load_id, df)

    assert_same_rows(
        totals.read().withColumn("purchase_month", month("purchase_month")),
        [(1, 1, 2, -20, True), (2, 1, 1, 5, True), (2, None, 1, 0, False)],
    )
    assert february_files and february_files == set(
        tmp_path.glob(f"totals/purchase_month={FEB}/*")
    )


def test_load_id_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        sales_totals.SalesTotals(spark, str(tmp_path)).apply(
            "../totals", spark.range(0)
        )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"client_id": [1]}, "daily is missing"),
        (
            {"client_id": ["1"], "daily": [1], "weekly": [1], "monthly": [1]},
            "client_id is string",
        ),
    ],
)
def test_profiling_fails_on_schema_drift(spark, tmp_path, columns, complaint):
    source = write_tables(tmp_path, report_settings=pa.table(columns))
    with pytest.raises(SchemaMismatchError, match=rf"report_settings\.{complaint}"):
        source_profile(spark, source)
