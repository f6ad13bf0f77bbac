"""Tests for running ad hoc SQL on catalog tables and staging the results as CSV."""

from pathlib import Path

import pytest

from cohortmill.sources.csv import read_csv
from cohortmill.sources.lake_sql import LakeQueryError, run_sql, stage_query
from tests.support.compare import assert_same_rows

EDGE_CASE_VALUES_SQL = r"""
SELECT * FROM VALUES
    (9007199254740993, 'NA', '007', 0.1D, 12345678901234567.89, true, DATE '2024-02-29',
     TIMESTAMP_NTZ '2024-03-10 02:30:00.000001', CAST(NULL AS DOUBLE)),
    (-1, ' "a", b\\\r\nc ', '1', 1e-300, 0.10, false, NULL, NULL, NULL),
    (NULL, '', NULL, NULL, NULL, NULL, NULL, NULL, NULL),
    (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)
    AS t(id, text, digits, share, amount, flag, day, time, nothing)
"""
NESTED_VALUES_SQL = r"""
SELECT * FROM VALUES
    ('__NULL__', 12345678D, array('', NULL, 'a"\n'), map(1L, array(1.50)), X'00ff', NULL,
     named_struct('at', TIMESTAMP_NTZ '2024-03-10 02:30:00.000001', 'by', map(true, 'x'))),
    ('null', 1e22D, array(), map(), X'', NULL, named_struct('at', NULL, 'by', NULL)),
    (NULL, NULL, NULL, NULL, NULL, NULL, NULL)
    AS t(marker, big, list, lookup, bytes, nothing, `a.struct`)
"""
SINGLE_COLUMN_SQL = "SELECT * FROM VALUES '__NULL__', '', ' ', NULL AS t(text)"


@pytest.fixture
def database(lake, handmade):
    lake.register_extracts(handmade, "auth_token")
    return lake.database


def test_unqualified_table_names_resolve_in_given_database(spark, database):
    sql = "SELECT token_id FROM auth_token WHERE region = :region"
    result_df = run_sql(spark, sql, database, {"region": "EU"})
    assert spark.catalog.currentDatabase() == "default"
    assert_same_rows(result_df, [(12,), (20,)])


@pytest.mark.parametrize(
    "sql",
    [
        EDGE_CASE_VALUES_SQL,
        NESTED_VALUES_SQL,
        SINGLE_COLUMN_SQL,
        "SELECT client_id FROM auth_token",
    ],
    ids=len,
)
def test_staging_preserves_values_and_types(sliced_spark, database, tmp_path, sql):
    staged_df = stage_query(sliced_spark, sql, database, str(tmp_path / "staging"))
    expected_df = run_sql(sliced_spark, sql, database)
    assert staged_df.dtypes == expected_df.dtypes
    assert_same_rows(staged_df, expected_df)


def test_staging_renames_duplicate_columns_and_keeps_types_without_inference(
    spark, database, tmp_path
):
    sql = "SELECT 1 AS n, 2S AS N, 3L AS n_2, 4 AS n"
    staged_df = stage_query(spark, sql, database, str(tmp_path), infer_types=False)
    assert staged_df.dtypes == [
        ("n", "int"),
        ("N_3", "smallint"),
        ("n_2", "bigint"),
        ("n_4", "int"),
    ]
    assert_same_rows(staged_df, [(1, 2, 3, 4)])


def test_each_run_stages_separate_csv_with_header(spark, database, tmp_path):
    for number in (1, 2):
        staged_df = stage_query(
            spark, f"SELECT {number} AS n", database, str(tmp_path / "staging")
        )
        assert staged_df.dtypes == [("n", "bigint")]
    csv_contents = sorted(
        file.read_text() for file in Path(tmp_path, "staging").glob("*/*.csv")
    )
    assert csv_contents == ["n\n1\n", "n\n2\n"]


@pytest.mark.parametrize(
    "sql", ["SELECT * FROM nowhere", "SELECT token_id / 0 FROM auth_token"]
)
def test_failed_query_raises_and_restores_current_database(
    spark, database, tmp_path, sql
):
    with pytest.raises(LakeQueryError):
        stage_query(spark, sql, database, str(tmp_path / "staging"))
    assert spark.catalog.currentDatabase() == "default"


def test_read_csv_infers_types_and_keeps_na_region_as_string(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,region,share,on\n1,NA,0.5,true\n,"say ""x""\ny",2,\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "double",
        "boolean",
    ]
    assert_same_rows(df, [(1, "NA", 0.5, True), (None, 'say "x"\ny', 2.0, None)])
