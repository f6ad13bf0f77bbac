"""Test daily snapshot publishing: table layout, reruns, failure recovery and skipped dates."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortmill.jobs import snapshots
from cohortmill.plans.stamp import RunContext
from cohortmill.sinks.lake import Lake
from cohortmill.sources.tables import NamedSources
from tests.support.compare import assert_same_rows
from tests.support.faults import stopping_at
from tests.support.handmade import SAMPLE_TABLES
from tests.support.tables import write_tables

LEAP_DAY = dt.date(2024, 2, 29)
MARCH_1 = dt.date(2024, 3, 1)
MARCH_2 = dt.date(2024, 3, 2)


def read_active_token_totals(lake):
    return lake.read("active_mws_tokens").select("date", "total_active_mws_tokens")


def test_token_tables_have_expected_schema_and_file_layout(lake, handmade):
    snapshots.publish_tokens(handmade, lake, RunContext(MARCH_1))

    count_cols = [
        "total_inactive_mws_tokens",
        "users_with_inactive_tokens",
        "inactive_eu_tokens",
        "users_with_inactive_eu_tokens",
        "inactive_fe_tokens",
        "users_with_inactive_fe_tokens",
        "inactive_na_tokens",
        "users_with_inactive_na_tokens",
    ]
    dtypes = [
        *[(name, "bigint") for name in (*count_cols, "year", "month")],
        ("date", "date"),
    ]
    assert lake.read("inactive_mws_tokens").dtypes == dtypes
    partition = Path(
        lake.location("inactive_mws_tokens"), "year=2024/month=2/date=2024-02-29"
    )
    (file,) = partition.glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert {str(dtype) for dtype in pq.read_schema(file).types} == {"int64"}


def test_rerun_overwrites_only_its_partition_with_fresh_catalog(lake, handmade, empty):
    snapshots.publish_tokens(handmade, lake, RunContext(MARCH_1))
    snapshots.publish_tokens(handmade, lake, RunContext(MARCH_2))
    fresh_lake = replace(lake, database=f"{lake.database}_fresh")
    snapshots.publish_tokens(empty, fresh_lake, RunContext(MARCH_1))
    assert_same_rows(
        read_active_token_totals(fresh_lake), [(LEAP_DAY, None), (MARCH_1, 5)]
    )


def test_restart_recovers_from_failure_before_partition_registration(lake, handmade):
    snapshots.publish_tokens(handmade, lake, RunContext(MARCH_1))
    with stopping_at(
        Lake, "add_partition", lambda _, table, day: table == "inactive_mws_tokens"
    ):
        snapshots.publish_tokens(handmade, lake, RunContext(MARCH_2))

    assert snapshots.publish_daily(handmade, lake, RunContext(MARCH_2)) == list(
        snapshots.DAILY_TABLES
    )
    assert_same_rows(
        snapshots.read_headline_metrics(lake).drop("year", "month"),
        [
            ("active_mws_tokens", LEAP_DAY, 5.0),
            ("active_mws_tokens", MARCH_1, 5.0),
            ("inactive_mws_tokens", LEAP_DAY, 2.0),
            ("inactive_mws_tokens", MARCH_1, 2.0),
            ("user_property", MARCH_1, 1.25),
        ],
    )


def test_empty_cohort_is_logged_and_preserves_existing_partition(
    lake, handmade, empty, caplog
):
    snapshots.publish_adoption(handmade, lake, RunContext(MARCH_1))
    source_without_listings = NamedSources(
        {"core": handmade, "sales": handmade, "listings": empty}
    )

    published = snapshots.publish_daily(
        source_without_listings, lake, RunContext(MARCH_1)
    )

    assert published == ["active_mws_tokens", "inactive_mws_tokens"]
    assert "no cohort for cogs_adoption" in caplog.text
    assert_same_rows(
        lake.read("user_property"), [(7 / 10, 3 / 7, 5 / 7, 1.25, 2024, 2, LEAP_DAY)]
    )


def test_rejects_unknown_daily_table(lake, handmade):
    with pytest.raises(ValueError, match="tokens"):
        snapshots.publish_daily(handmade, lake, tables=["tokens"])


def test_backfill_overwrites_only_dates_in_change_feed(spark, lake, tmp_path):
    deleted_at = "2024-03-01 20:00"
    delete_event = (1, "delete", 10, None, None, None, None, deleted_at, deleted_at)
    source = write_tables(
        tmp_path, auth_token=SAMPLE_TABLES["auth_token"], token_change=[delete_event]
    )
    snapshots.publish_tokens(source, lake, RunContext(MARCH_1))
    snapshots.publish_tokens(source, lake, RunContext(MARCH_2))

    snapshots.token_snapshot_backfill(spark, source, lake)

    assert_same_rows(read_active_token_totals(lake), [(LEAP_DAY, 5), (MARCH_1, 4)])
