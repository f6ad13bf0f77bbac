"""Schema drift and source failures never corrupt landed or published data."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from cohortmill.jobs import snapshots
from cohortmill.plans.stamp import EXTRACT_RUN
from cohortmill.schemas import SCHEMAS, MissingInputError, SchemaMismatchError
from cohortmill.sources.tables import Tables
from tests.support.compare import assert_same_rows
from tests.support.handmade import SAMPLE_TABLES
from tests.support.tables import append_rows, create_arrow_table, write_tables

TWO_TABLES = ["auth_token", "listing"]


def test_publishers_reject_missing_column_and_preserve_snapshot(
    lake, handmade, tmp_path
):
    tokens = create_arrow_table(SCHEMAS["auth_token"], SAMPLE_TABLES["auth_token"])
    tables = {**SAMPLE_TABLES, "auth_token": tokens.rename_columns({"token": "secret"})}
    drifted_source = write_tables(tmp_path / "drifted", **tables)
    snapshots.publish_tokens(handmade, lake, EXTRACT_RUN)
    original_files = set(Path(lake.root).rglob("*"))
    for name in ("tokens", "adoption", "daily", "clients"):
        with pytest.raises(MissingInputError, match=r"auth_token\.token is missing"):
            getattr(snapshots, f"publish_{name}")(drifted_source, lake, EXTRACT_RUN)
    assert set(Path(lake.root).rglob("*")) == original_files


def test_error_lists_all_missing_tables_and_columns(spark, tmp_path):
    append_rows(tmp_path, "tracked_keyword", pa.table({"product_id": [1]}))
    (tmp_path / "listing.parquet").mkdir()
    with pytest.raises(MissingInputError) as exc_info:
        Tables(spark, tmp_path).verify([*TWO_TABLES, "tracked_keyword"])
    missing_columns = ["tracked_keyword.phrase_id", "tracked_keyword.added_at"]
    assert exc_info.value.missing == [*TWO_TABLES, *missing_columns]


@pytest.mark.parametrize("unfit", ["1.5", str(2**63)])
def test_lossy_cast_is_rejected(spark, tmp_path, unfit):
    def create_tables(name, phrase_id):
        ids = pa.array([Decimal(phrase_id), None], pa.decimal128(22, 1))
        rows = pa.table({"phrase_id": ids, "phrase": ["a", "b"]})
        append_rows(tmp_path / name, "search_phrase", rows)
        return Tables(spark, tmp_path / name)

    valid_tables = create_tables("fit", 2**63 - 1).verify(["search_phrase"])
    assert_same_rows(valid_tables["search_phrase"], [(2**63 - 1, "a"), (None, "b")])
    drifted_tables = create_tables("unfit", unfit)
    with pytest.raises(SchemaMismatchError, match=r"search_phrase\.phrase_id"):
        drifted_tables.verify(["search_phrase"])
    with pytest.raises(Exception, match="bigint cannot hold"):
        drifted_tables["search_phrase"].collect()
