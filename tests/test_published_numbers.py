"""Test the business rules behind published metrics on tables small enough to verify by hand."""

import datetime as dt

import pytest

from cohortmill.lookups import accounts
from cohortmill.plans import adoption_snapshot, audiences, token_snapshot
from cohortmill.plans.stamp import RunContext
from cohortmill.sources.tables import Tables
from tests.support.compare import assert_same_rows
from tests.support.handmade import FEB, SAMPLE_TABLES
from tests.support.tables import create_df, write_tables


def test_users_are_counted_by_client_and_region(spark):
    assert_same_rows(
        token_snapshot.compute_token_snapshots(
            create_df(spark, "auth_token", SAMPLE_TABLES["auth_token"])
        ),
        [("active", 5, 4, 2, 2, 0, 0, 3, 2), ("inactive", 2, 2, 0, 0, 1, 1, 0, 0)],
    )


def test_snapshot_without_tokens_has_null_counts(spark):
    assert_same_rows(
        token_snapshot.compute_token_snapshots(
            create_df(spark, "auth_token", [(1, None, None, "FE", True)])
        ),
        [("active", 0, 0, 0, 0, 1, 1, 0, 0), ("inactive", *[None] * 8)],
    )


def test_adoption_rates_count_joined_rows(spark, handmade):
    measures_df = adoption_snapshot.compute_adoption_measures(Tables(spark, handmade))
    assert_same_rows(measures_df, [(7 / 10, 3 / 7, 5 / 7, 5 / 4)])


def test_cohort_is_empty_when_latest_month_has_no_sales(spark, tmp_path):
    sales = [*SAMPLE_TABLES["monthly_sales"], (1, "2024-03-01", 0)]
    source = write_tables(tmp_path, **{**SAMPLE_TABLES, "monthly_sales": sales})
    measures_df = adoption_snapshot.compute_adoption_measures(Tables(spark, source))
    assert_same_rows(measures_df, [(None, None, None, 5 / 4)])


def test_hot_client_is_weighted_without_join_explosion(spark, tmp_path):
    num_copies = 20_000
    source = write_tables(
        tmp_path,
        monthly_sales=[(1, FEB, 1), (2, FEB, 1)],
        plan_subscription=[(1, "Gold")] * num_copies + [(2, "Gold")] * num_copies,
        client_account=[(1, True)] * num_copies + [(2, True)] * (num_copies // 2),
        report_settings=[(1, 1, 0, 0)],
    )
    assert_same_rows(
        adoption_snapshot.summary_email_subscriptions(spark, source), [(2 / 3,)]
    )


def test_sellers_with_null_id_or_no_account_count_as_not_started(spark, handmade):
    df = audiences.paid_sellers_not_started(spark, handmade).select(
        "client_id", "total_rows"
    )
    assert_same_rows(df, [(2, 3), (9, 3), (None, 3)])


def test_cogs_is_zero_when_any_cost_component_is_null(spark, handmade):
    costs = [
        row.cogs for row in audiences.active_listing_cogs(spark, handmade).collect()
    ]
    assert (len(costs), sum(costs)) == (10, 65)


def test_notifications_are_enabled_when_any_flag_is_null(spark, handmade):
    flags_df = audiences.notification_flags(spark, handmade)
    assert_same_rows(flags_df, [(1, True), (2, True), (3, True), (6, False)])


def test_keyword_counts_include_clients_with_no_phrases_or_null_id(spark, handmade):
    counts_df = adoption_snapshot.keywords_per_client(spark, handmade)
    assert_same_rows(counts_df, [(1, 2, 3), (2, 1, 0), (4, 1, 1), (None, 1, 1)])


def test_preview_returns_five_distinct_sellers(spark, handmade):
    client_ids = [
        row.client_id for row in audiences.seller_preview(spark, handmade).collect()
    ]
    assert len(client_ids) == len(set(client_ids)) == 5
    assert set(client_ids) <= {1, 2, 3, 4, 5, 6, 8, 9, None}


@pytest.mark.parametrize(
    ("run_date", "source_tz", "stamped"),
    [
        ("2024-01-01", "UTC", "2023-12-31"),
        ("2024-03-01", "UTC", "2024-02-29"),
        ("2024-03-10", "America/Los_Angeles", "2024-03-10"),
    ],
)
def test_snapshot_date_uses_source_timezone(sliced_spark, run_date, source_tz, stamped):
    context = RunContext(dt.date.fromisoformat(run_date), source_tz)
    assert context.snapshot_date(sliced_spark) == dt.date.fromisoformat(stamped)


def test_run_date_defaults_to_today():
    before = dt.datetime.now(dt.timezone.utc).date()
    assert before <= RunContext().run_date <= dt.datetime.now(dt.timezone.utc).date()


def test_each_token_appears_once_per_paid_subscription(spark, handmade):
    expected = [(1, 10), (1, 11), (1, 12)] * 2 + [(2, 20), (3, 30), (6, 60), (7, 70)]
    assert_same_rows(audiences.paid_client_tokens(spark, handmade), expected)


def test_subscriptions_without_matching_token_or_account_are_preserved(spark, tmp_path):
    source = write_tables(
        tmp_path,
        plan_subscription=[(1, "Gold"), (2, "Free"), (None, "Gold")],
        auth_token=[(10, 1), (10, 1), (11, 1), (12, None)],
        client_account=[(2, True), (2, False)],
    )
    assert_same_rows(
        accounts.subscription_context(spark, source),
        [(1, "Gold", token_id, None) for token_id in (10, 10, 11)]
        + [
            (2, "Free", None, True),
            (2, "Free", None, False),
            (None, "Gold", None, None),
        ],
    )


def test_running_subscriptions_use_run_date_instead_of_current_date(spark, tmp_path):
    terms = [
        ("2024-03-01", "2024-03-02"),
        ("2024-02-01", "2024-03-01"),
        ("2024-03-02", None),
    ]
    source = write_tables(
        tmp_path, plan_subscription=[(n, "", *term) for n, term in enumerate(terms)]
    )
    assert accounts.running_subscriptions(spark, source).select(
        "client_id"
    ).collect() == [(0,)]
    assert (
        accounts.running_subscriptions(spark, source, RunContext()).first().client_id
        == 2
    )
