"""Compaction preserves all rows when interrupted and skips already compacted partitions."""

from collections import Counter
from pathlib import Path

import pytest

from cohortmill import cli
from cohortmill.schemas import TEXT
from cohortmill.sinks import compaction
from cohortmill.sinks.datasets import date_partitioned_schema
from tests.support.compare import assert_same_rows
from tests.support.faults import stopping_at
from tests.support.tables import create_df


@pytest.mark.parametrize("stop_before", ["write_dataset", "mark_complete"])
def test_interrupted_compaction_completes_on_next_run(spark, lake, stop_before):
    daily_rows = [(None, "2024-03-01"), (" a", "2024-03-01"), (" a", "2024-03-01")]
    for rows in (
        daily_rows + [("", "2024-03-02")] * 4 + [("b", "2024-03-03")] * 6,
        daily_rows,
        daily_rows,
    ):
        lake.publish(
            create_df(spark, "x string, date date", rows),
            "t",
            date_partitioned_schema(x=TEXT),
            "append",
        )
    original_rows = lake.read("t").collect()

    def list_data_files():
        return set(Path(lake.location("t")).rglob("*.parquet"))

    already_compact_files = {
        file for file in list_data_files() if file.parent.name.endswith("02")
    }
    with stopping_at(compaction, stop_before, lambda *_: True):
        compaction.compact(lake, "t", 5)
    command = ["compact", "t", "--lake", lake.root, "--database", lake.database]
    cli.main([*command, "--rows-per-file", "5"])

    compacted_files = list_data_files()
    assert Counter(file.parent.name[-2:] for file in compacted_files) == {
        "01": 2,
        "02": 1,
        "03": 2,
    }
    assert already_compact_files < compacted_files
    assert_same_rows(lake.read("t"), original_rows)
    compaction.compact(lake, "t", 5)
    assert list_data_files() == compacted_files
