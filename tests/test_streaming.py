"""Test stream/batch parity regardless of batching, arrival order, duplicates and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cohortmill.reports import discover_reports, get_sql_definition
from cohortmill.streaming import base
from cohortmill.streaming.snapshots import LivePaidSellers, stream_token_snapshot
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.handmade import FEB, SAMPLE_TABLES, JAN
from tests.support.tables import append_rows, write_tables

FEEDS = {
    "stream_token_snapshot": ["token_change"],
    "stream_cogs_adoption": ["listing_change"],
    "stream_paid_sellers": ["monthly_sales"],
    "stream_avg_keyword": ["tracked_keyword"],
    "stream_change_archive": ["listing_change"],
    "stream_listing_edit_sessions": ["listing_change"],
    "stream_first_listing_sync": ["token_change", "listing_change"],
    "stream_token_outages": ["token_change"],
}
NUM_BATCHES = 4


def remove_last_checkpoint_commit(target):
    """Simulate a failure after the job writes its output but before Spark commits the batch."""
    commits_dir = Path(target, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def deliver_and_compare(spark, name, folder):
    report = discover_reports()[name]
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(name)
    feeds = {feed: tables.pop(feed) for feed in FEEDS[name]}
    source = write_tables(folder / "source", **tables)
    target = str(folder / "target")
    for rows in feeds.values():
        rng.shuffle(rows)
    for batch_index in range(NUM_BATCHES):
        for feed, rows in feeds.items():
            append_rows(source, feed, rows[batch_index::NUM_BATCHES])
        assert_matches_sql(
            report(spark, source, target), source, get_sql_definition(report)
        )
        if batch_index == 1:
            remove_last_checkpoint_commit(target)


@pytest.fixture(scope="module")
def replays(sliced_spark, tmp_path_factory):
    """Replay all streams concurrently, compacting their state every two batches."""
    folder = tmp_path_factory.mktemp("streams")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(FEEDS)) as pool:
        patch.setattr(base, "BATCHES_BETWEEN_COMPACTIONS", 2)
        return {
            name: pool.submit(deliver_and_compare, sliced_spark, name, folder / name)
            for name in FEEDS
        }


def test_running_job_publishes_each_batch_and_rolls_over_to_new_month(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", **{**SAMPLE_TABLES, "monthly_sales": [(1, JAN, 5)]}
    )
    job = LivePaidSellers(spark, source, str(tmp_path / "target"))
    query = job.start(
        base.read_stream(spark, source, "monthly_sales"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_same_rows(job.result().select("client_id"), [(1,)])
        append_rows(source, "monthly_sales", [(None, FEB, None)])
        query.processAllAvailable()
        append_rows(source, "monthly_sales", [(2, JAN, 5)])
        query.processAllAvailable()
        assert job.result().isEmpty()
    finally:
        query.stop()
