"""Test datasets, catalog tables, versioned tables and shared storage."""

import datetime as dt
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortmill.functions.dates import partition_values
from cohortmill.schemas import BIGINT, build_schema
from cohortmill.sinks.datasets import (
    date_partitioned_schema,
    read_dataset,
    read_date_partitions,
    write_dataset,
)
from cohortmill.sinks.lake import TableConflictError
from cohortmill.sinks.versions import VersionedTable
from cohortmill.storage import materialize, new_scratch_path
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

SCHEMA = date_partitioned_schema(amount=BIGINT)
OLD = dt.date(2023, 12, 31)
NEW = dt.date(2024, 1, 1)
PARTITION_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def dated(spark, *rows):
    return create_df(spark, "date date, amount int", rows).withColumns(
        partition_values("date")
    )


def amounts(df):
    return sorted(row.amount for row in df.collect())


@pytest.mark.parametrize(
    ("mode", "session_scope", "expected"),
    [
        ("append", "STATIC", [1, 2, 3]),
        ("overwrite", "DYNAMIC", [3]),
        ("overwrite_partitions", "STATIC", [1, 3]),
    ],
)
def test_write_modes_ignore_session_overwrite_mode(
    spark, lake, mode, session_scope, expected
):
    session = spark.newSession()
    session.conf.set(PARTITION_OVERWRITE_MODE_KEY, session_scope)
    lake = replace(lake, spark=session)
    lake.publish(dated(session, (OLD, 1), (NEW, 2)), "amounts", SCHEMA)

    lake.publish(dated(session, (NEW, 3)), "amounts", SCHEMA, mode)

    assert amounts(lake.read("amounts")) == expected
    assert read_dataset(session, lake.location("amounts"), SCHEMA).schema == SCHEMA
    assert session.conf.get(PARTITION_OVERWRITE_MODE_KEY) == session_scope


def test_empty_write_preserves_existing_partitions(spark, tmp_path):
    write_dataset(dated(spark, (OLD, 1), (NEW, 2)), str(tmp_path), SCHEMA)
    write_dataset(dated(spark), str(tmp_path), SCHEMA)
    assert amounts(read_dataset(spark, str(tmp_path), SCHEMA)) == [1, 2]
    assert amounts(
        read_date_partitions(spark, str(tmp_path), SCHEMA, [NEW, dt.date(2020, 1, 1)])
    ) == [2]


def test_append_ignores_task_output_from_failed_write(spark, tmp_path):
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202403010000_0001_m_000000"
    )
    write_dataset(dated(spark, (OLD, 1)), str(orphaned_task_dir), SCHEMA)
    write_dataset(dated(spark, (OLD, 1)), str(tmp_path), SCHEMA, "append")
    assert amounts(read_dataset(spark, str(tmp_path), SCHEMA)) == [1]


def test_rejects_unknown_write_mode(spark, tmp_path):
    with pytest.raises(ValueError, match="upsert"):
        write_dataset(dated(spark), str(tmp_path), SCHEMA, "upsert")


def test_registers_existing_dataset_without_rewriting_files(spark, lake):
    location = lake.location("amounts")
    write_dataset(dated(spark, (OLD, 1)), location, SCHEMA)
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(location).rglob("*.parquet")
    }
    lake.register("amounts", SCHEMA)
    write_dataset(dated(spark, (NEW, 2)), location, SCHEMA)
    assert amounts(lake.read("amounts")) == [1]

    lake.add_partition("amounts", NEW)
    lake.add_partition("amounts", NEW)
    assert_same_rows(lake.read("amounts"), [(1, 2023, 12, OLD), (2, 2024, 1, NEW)])

    lake.register("amounts", SCHEMA)
    assert amounts(lake.read("amounts")) == [1, 2]
    assert lake.read("amounts").schema == SCHEMA
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items())


def test_rejects_conflicting_table_location_before_writing(spark, lake, tmp_path):
    lake.publish(dated(spark, (OLD, 1)), "amounts", SCHEMA)
    with pytest.raises(TableConflictError):
        replace(lake, root=str(tmp_path / "other")).publish(
            dated(spark), "amounts", SCHEMA
        )
    assert not (tmp_path / "other").exists()


def test_incomplete_versions_are_ignored_and_committed_versions_are_immutable(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), build_schema(amount=BIGINT))
    assert amounts(table.latest()) == []
    table.write(9, dated(spark, (OLD, 1)))
    (tmp_path / "version=10").mkdir()
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "version=10" / "part-0.parquet").write_text("torn")
    assert amounts(table.latest()) == [1]

    table.write(10, dated(spark, (OLD, 2)))
    table.write(10, dated(spark, (OLD, 3)))

    assert table.versions() == [9, 10]
    assert (amounts(table.latest()), amounts(table.before(10))) == ([2], [1])


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir.removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "anything")
