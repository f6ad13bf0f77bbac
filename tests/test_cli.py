"""Tests for the command-line interface."""

import json
from pathlib import Path

import pyarrow as pa
import pytest

from cohortmill import cli
from cohortmill.jobs.exports import ExportTable
from cohortmill.sources.tables import ParquetFolder
from tests.support.compare import assert_same_rows
from tests.support.tables import append_rows, write_tables


@pytest.fixture
def lake_options(lake):
    return ["--lake", lake.root, "--database", lake.database]


def test_daily_publishes_queryable_tables(
    lake, lake_options, handmade, tmp_path, capsys
):
    settings_path = tmp_path / "sources.json"
    settings_path.write_text(
        json.dumps(dict.fromkeys(["core", "sales", "listings"], handmade))
    )
    run_options = ["--run-date", "2024-01-01", "--source-tz", "America/Los_Angeles"]

    assert (
        cli.main(["daily", "--source", str(settings_path), *lake_options, *run_options])
        == 0
    )

    partitions = Path(lake.root).glob("*/year=2024/month=1/date=2024-01-01")
    assert len(list(partitions)) == 3
    fresh_catalog_options = [
        "--lake",
        lake.root,
        "--database",
        f"{lake.database}_fresh",
    ]
    staging_options = ["--staging", str(tmp_path / "staging")]
    cli.main(
        [
            "sql",
            "SELECT avg_keyword FROM user_property",
            *fresh_catalog_options,
            *staging_options,
        ]
    )
    assert "1.25" in capsys.readouterr().out


def test_daily_fails_on_schema_drift(lake, lake_options, tmp_path, caplog):
    source = write_tables(tmp_path / "source", auth_token=pa.table({"token_id": [1]}))
    assert cli.main(["daily", "--source", source, *lake_options]) == cli.EXIT_ERROR
    assert "auth_token.client_id is missing" in caplog.text
    assert not Path(lake.root).exists()


def test_daily_exit_code_reports_skipped_snapshot(lake_options, empty):
    exit_code = cli.main(
        ["daily", "--source", empty, *lake_options, "--tables", "user_property"]
    )
    assert exit_code == cli.EXIT_SNAPSHOT_SKIPPED


def test_run_writes_report(spark, handmade, tmp_path):
    output = str(tmp_path / "result")
    cli.main(["run", "listing_count", "--source", handmade, "--output", output])
    assert_same_rows(spark.read.parquet(output), [(11,)])
    with pytest.raises(SystemExit, match="keeps no tables"):
        cli.main(["run", "listing_count", "--source", handmade, "--target", output])


def test_sql_queries_extracts(lake_options, handmade, tmp_path, capsys):
    options = [
        "--extracts",
        handmade,
        "--staging",
        str(tmp_path / "staging"),
        *lake_options,
    ]
    cli.main(["sql", "SELECT sum(token_id) AS total FROM auth_token", *options])
    assert "303" in capsys.readouterr().out


def test_exports_are_loaded_from_folder(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text("token_id\n7\n")
    target = str(tmp_path / "table")
    cli.main(["load-exports", "--files", str(tmp_path / "inbox"), "--target", target])
    assert_same_rows(ExportTable(spark, target).accepted().select("token_id"), [(7,)])


def test_list_describes_every_report(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("adoption_funnel") for line in lines)
    assert all(len(line.split()) > 3 for line in lines)


def test_run_date_is_applied_or_rejected_if_unsupported(handmade, capsys):
    options = ["--source", handmade, "--run-date", "2023-07-01"]
    cli.main(["run", "token_job", *options])
    assert "2023-06-30" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no run date"):
        cli.main(["run", "listing_count", *options])


def test_sales_totals_ingest_only_new_files(spark, tmp_path):
    source = write_tables(tmp_path / "source", monthly_sales=[(1, "2024-01-01", 5)])
    target = tmp_path / "target"
    command = [
        "run",
        "sales_incremental_refresh",
        "--source",
        source,
        "--target",
        str(target),
    ]
    cli.main(command)
    january_files = set(target.glob("totals/*/*.parquet"))
    append_rows(source, "monthly_sales", [(1, "2024-02-01", 7)])
    cli.main(command)
    assert january_files < set(target.glob("totals/*/*.parquet"))
    assert_same_rows(
        spark.read.parquet(str(target / "totals")).select("net_sales"), [(5,), (7,)]
    )

    command[3] = write_tables(
        tmp_path / "rewritten", monthly_sales=[(1, "2024-01-01", 5)]
    )
    assert cli.main(command) == cli.EXIT_ERROR


def test_land_widens_integer_types(spark, tmp_path):
    int16_table = pa.table(
        [pa.array([1], pa.int16())] * 4, ["client_id", "daily", "weekly", "monthly"]
    )
    source = write_tables(tmp_path / "source", report_settings=int16_table)
    target = tmp_path / "landed"
    assert cli.main(["land", "--source", source, "--target", str(target)]) == 0
    landed_df = ParquetFolder(target).stored(spark, "report_settings")
    assert [dtype for _, dtype in landed_df.dtypes] == ["bigint", "int", "int", "int"]
