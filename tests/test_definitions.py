"""Every report with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortmill.reports import discover_reports, get_sql_definition
from tests.support.awkward import generate_skewed_tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import write_tables

SQL_DEFINED_REPORTS = {
    name: report
    for name, report in discover_reports().items()
    if get_sql_definition(report)
}

# Reports that must produce rows, nulls or a readable table even on empty input.
EMPTY_INPUT_REPORTS = [
    "adoption_funnel",
    "cogs_adoption_bridge",
    "cross_source_key_audit",
    "lake_query_job",
    "lake_result_staging",
    "linked_accounts",
    "plan_mix_projection",
    "source_profile",
    "stream_avg_keyword",
    "token_job",
    "token_upsert",
    "user_property_job",
]

# Reports with a separate code path for hot keys (IDs with many owners and many items).
POOLING_REPORTS = [
    "avg_keyword_backfill",
    "keyword_gap",
    "keywords_per_client",
    "missing_cost_worklist",
    "own_vs_competitor_tracking",
    "phrase_popularity",
    "stream_avg_keyword",
]

CASES = [
    *[(name, "awkward") for name in SQL_DEFINED_REPORTS],
    *[(name, "empty") for name in EMPTY_INPUT_REPORTS],
    *[(name, "crowded") for name in POOLING_REPORTS],
    *[
        (name, "sample")
        for name in ("token_job", "user_property_job", "similar_keyword_lists")
    ],
]


@pytest.fixture(scope="module")
def comparisons(request, sliced_spark, awkward, empty, sample_data, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    folders = {"awkward": awkward, "empty": empty, "sample": sample_data / "sf0.01"}
    folders["crowded"] = write_tables(
        tmp_path_factory.mktemp("crowded"), **generate_skewed_tables(seed=1)
    )

    def assert_matches_definition(name, dataset):
        report = SQL_DEFINED_REPORTS[name]
        folder = folders[dataset]
        assert_matches_sql(
            report(sliced_spark, folder), folder, get_sql_definition(report)
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(assert_matches_definition, *case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_report_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "wrong",
    [
        [(1, 0.5)],
        [(1, 0.5), (1, 0.5), (2, None)],
        [(1, 0.51), (2, None)],
        [(1, 0.5), (2, 0)],
    ],
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [(2, None), (1, 0.5)])
