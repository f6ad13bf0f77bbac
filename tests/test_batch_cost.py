"""Test that I/O per batch stays roughly constant as the accumulated state grows."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from cohortmill.jobs.mirrors import Mirror
from cohortmill.schemas import BIGINT, SCHEMAS, build_schema
from cohortmill.sinks.versions import (
    MAX_LOOKUP_KEYS,
    VersionedTable,
    build_pruning_filter,
)
from cohortmill.sources.tables import Tables
from cohortmill.streaming.first_sync import stream_first_listing_sync
from cohortmill.streaming.outages import stream_token_outages
from cohortmill.streaming.sessions import stream_listing_edit_sessions
from cohortmill.streaming.snapshots import stream_cogs_adoption
from tests.support.tables import append_rows, create_arrow_table, write_tables

EARLY = ("2024-03-02 10:00",) * 2
LATE = ("2024-03-02 10:10",) * 2
BACKLOG_ROW_TEMPLATES = {
    "auth_token": (0, 0, "", "NA", True),
    "listing": (0, 0, "A", 1, 1, True),
    "token_change": (0, "insert", 0, 0, "", "NA", False, *EARLY),
    "listing_change": (0, "insert", 0, 0, "A", 1, 1, True, *EARLY),
}
SMALL_BATCH = {
    "token_change": [
        (-1 - n, "insert", n, n, "", "EU", True, *LATE) for n in range(10)
    ],
    "listing_change": [
        (-1 - n, "insert", n, n, "B", 2, 2, True, *LATE) for n in range(10)
    ],
}


def mirror_tokens(spark, source, target):
    Mirror(Tables(spark, source), "auth_token", target).catch_up()


def mirror_listings(spark, source, target):
    Mirror(Tables(spark, source), "listing", target).catch_up()


JOBS = [
    mirror_tokens,
    mirror_listings,
    stream_cogs_adoption,
    stream_listing_edit_sessions,
    stream_first_listing_sync,
    stream_token_outages,
]


def generate_sequential_rows(table_name, template_row, count):
    """Return ``count`` copies of a row, with every id column numbered sequentially from 0."""
    arrow_table = create_arrow_table(SCHEMAS[table_name], [template_row]).take(
        [0] * count
    )
    for index, name in enumerate(arrow_table.column_names):
        if name.endswith("_id"):
            arrow_table = arrow_table.set_column(index, name, pa.array(range(count)))
    return arrow_table


def get_total_io_bytes(spark):
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() + stats.getBytesWritten() for stats in fs_stats)


@pytest.fixture
def spark(spark):
    """Return a session whose Hadoop I/O counters reflect the bytes actually requested."""
    session = spark.newSession()
    # The counters do not include vectored reads.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    # They also count a full buffer per page, and a 64 KB buffer covers most of the smaller state.
    session.conf.set("io.file.buffer.size", "4096")
    session.conf.set("fs.file.impl.disable.cache", "true")
    return session


@pytest.mark.parametrize("job", JOBS)
def test_small_batch_io_is_stable_when_state_grows_tenfold(spark, tmp_path, job):
    def measure_batch_io(backlog_size):
        tables = {
            table: generate_sequential_rows(table, row, backlog_size)
            for table, row in BACKLOG_ROW_TEMPLATES.items()
        }
        source = write_tables(tmp_path / f"source-{backlog_size}", **tables)
        target = str(tmp_path / f"target-{backlog_size}")
        job(spark, source, target)
        for table, changes in SMALL_BATCH.items():
            append_rows(source, table, changes)
        bytes_before = get_total_io_bytes(spark)
        job(spark, source, target)
        return get_total_io_bytes(spark) - bytes_before

    assert measure_batch_io(200_000) < 1.5 * measure_batch_io(20_000)


def test_large_batch_of_recent_keys_skips_older_state(spark, tmp_path):
    first_id = 2**40
    state_size = 50 * MAX_LOOKUP_KEYS
    recent_count = 2 * MAX_LOOKUP_KEYS
    state = VersionedTable(spark, str(tmp_path), build_schema(id=BIGINT), "id")
    state.write(0, spark.range(first_id, first_id + state_size))
    batch_df = spark.range(
        first_id + state_size - recent_count, first_id + state_size + recent_count
    )

    def measure_scan(condition):
        bytes_before = get_total_io_bytes(spark)
        row_count = state.read(0).where(condition).agg(F.count("id")).first()[0]
        return row_count, get_total_io_bytes(spark) - bytes_before

    row_count, io_bytes = measure_scan(build_pruning_filter(batch_df, "id"))
    assert row_count == recent_count
    assert io_bytes < measure_scan(lit(True))[1] / 5


@pytest.mark.parametrize("size", [0, 1, 5, MAX_LOOKUP_KEYS, 2 * MAX_LOOKUP_KEYS])
def test_pruning_filter_matches_all_batch_keys_including_null(spark, size):
    batch_df = spark.range(size).select(nullif(-col("id"), lit(0)).alias("id"))
    assert batch_df.where(build_pruning_filter(batch_df, "id")).count() == size
