"""Test reports against hand-computed rows for boundary cases: ties, adjacent periods, null keys
and exact thresholds. Expected values are independent of the SQL definitions. Credentials are fake.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from itertools import combinations

import pytest

from cohortmill.reports import discover_reports
from tests.support.compare import assert_same_rows
from tests.support.handmade import FEB, SAMPLE_TABLES, JAN
from tests.support.tables import write_tables

MAR, APR = "2024-03-01", "2024-04-01"
JAN_2 = "2024-01-02"
JAN_3 = "2024-01-03"
JAN_4 = "2024-01-04"
MICROSECOND_PAST_MIDNIGHT = " 00:00:00.000001"
PAID_SELLER = {
    "monthly_sales": [(1, FEB, 5), (1, FEB, -7)],
    "plan_subscription": [(1, "Gold")],
}

CASES = {}


def register_case(name, expected, where="true", **tables):
    CASES[name] = tables, where, expected


def token_change(change_id, token_id, status, changed_at, op="update"):
    return (change_id, op, token_id, 1, None, "EU", status, changed_at, changed_at)


def listing_change(change_id, listing_id, token_id, cost, changed_at, op="update"):
    return (
        change_id,
        op,
        listing_id,
        token_id,
        "A",
        cost,
        0,
        True,
        changed_at,
        changed_at,
    )


def lists(*phrases_by_product):
    return [
        (product, phrase)
        for product, phrases in enumerate(phrases_by_product)
        for phrase in phrases
    ]


register_case(
    "paid_periods",
    [(1, JAN, JAN_3, 3, 2), (1, JAN_3 + MICROSECOND_PAST_MIDNIGHT, None, 1, 1)],
    plan_subscription=[(1, "A", JAN, JAN_2)] * 2
    + [
        (1, "a", JAN_2, JAN_3),
        (1, "A", JAN_3 + MICROSECOND_PAST_MIDNIGHT),
        (2, "A", JAN, JAN),
        (None, "A", JAN),
    ],
)
register_case(
    "daily_paid_clients",
    [(JAN, 2, 1, 1), (JAN_2, 1, 1, 2), (JAN_3, 0, 0, 2)],
    plan_subscription=[(1, "A", JAN, JAN_2)] * 2
    + [
        (2, "A", JAN + MICROSECOND_PAST_MIDNIGHT, JAN_2 + MICROSECOND_PAST_MIDNIGHT),
        (3, "A", JAN_3 + MICROSECOND_PAST_MIDNIGHT),
        (4, "Free", JAN_4),
    ],
)
register_case(
    "plan_transitions",
    [("B", "a", 1, 1, 0.5), ("B", "B", 1, 1, 0.5), ("a", "B", 1, 1, 1)],
    plan_subscription=[
        (1, "a", JAN),
        (1, "B", JAN),
        (1, "B", JAN),
        (1, "B", FEB),
        (1, "B", MAR),
    ]
    + [(1, None, JAN_2), (None, "a", JAN), (None, "a", FEB)],
)
register_case(
    "free_to_paid_conversion",
    [(JAN, 3, 2, 1, 2, 2 / 3, 30.25)],
    plan_subscription=[(client_id, "Free", JAN) for client_id in (1, 2, 3, 4, None)]
    + [(1, "A", "2024-01-31"), (2, "A", "2024-01-31 12:00"), (3, "A", JAN)],
)
register_case(
    "subscription_survival",
    [(False, 0, 4, 2, 0, 0.5), (False, 2, 2, 1, 1, 0.25)],
    plan_subscription=[(1, "A", JAN, JAN)] * 2
    + [
        (2, "A", JAN + MICROSECOND_PAST_MIDNIGHT, JAN_2),
        (3, "A", JAN, JAN_3),
        (4, "A", JAN),
        (5, "A", JAN_2, JAN),
    ],
)
register_case(
    "plan_mix_projection",
    [(0, "paid", 1), (0, "lapsed", 1), (2, "paid", 0.25), (2, "lapsed", 1.75)],
    where="months_ahead IN (0, 2) AND clients > 0",
    plan_subscription=[(1, "A", JAN, FEB), (2, "A", JAN), (2, "Free", FEB)],
)
register_case(
    "sales_by_plan_in_force",
    [(FEB, "B", 2, 1, 10), (FEB, None, 2, 1, 7)],
    monthly_sales=[(1, FEB, 5), (1, FEB, 5), (2, FEB, 3), (None, FEB, 4)],
    plan_subscription=[(1, "A", JAN), (1, "a", FEB), (1, "B", FEB), (1, "B", FEB)]
    + [(2, "A", JAN, FEB), (2, "A", FEB + MICROSECOND_PAST_MIDNIGHT), (None, "A", JAN)],
)
register_case(
    "top_upgrade_candidates",
    [(FEB, rank, rank + 1, 1, 1 / 21) for rank in range(1, 21)],
    monthly_sales=[(client_id, FEB, 1) for client_id in [None, *range(23)]]
    + [(0, FEB, -1)],
    plan_subscription=[(1, "free"), (2, "Free")],
)
register_case(
    "seller_sales_trend",
    [
        (1, JAN, 4, None, 4, 1),
        (1, FEB, 0, -1, 4, 0),
        (1, MAR, 2, None, 6, 1),
        (1, APR, 4, 1, 6, 2),
    ],
    monthly_sales=[
        (1, "2024-01-31", 4),
        (1, MAR, 2),
        (1, APR, 2),
        (1, APR, 2),
        (None, JAN, 1),
    ],
)
register_case(
    "seller_growth_accounting",
    [
        (JAN, 1, 1, 0, 0, 0),
        (FEB, 0, 0, 0, 0, 1),
        (MAR, 2, 1, 0, 1, 0),
        (APR, 1, 0, 1, 0, 1),
    ],
    monthly_sales=[
        (1, JAN, 1),
        (1, JAN, -9),
        (1, MAR, 1),
        (2, MAR, 1),
        (2, APR, 1),
        (1, APR, 0),
    ],
)
register_case(
    "seller_retention_cohorts",
    [(JAN, False, 0, 2, 2, 1), (JAN, False, 1, 2, 1, 0.5), (JAN, False, 2, 2, 0, 0)],
    monthly_sales=[
        (1, JAN, 1),
        (2, JAN_4, 1),
        (2, FEB, 1),
        (3, MAR, 0),
        (None, APR, 1),
    ],
)
register_case(
    "late_sales_restatement",
    [(JAN, 3, 1, 1, 2, 5, 7)],
    monthly_sales=[
        (1, JAN, 1, f"{FEB} 23:59:59"),
        (2, JAN, 2, "2024-02-02"),
        (None, JAN, 4),
    ],
)
register_case(
    "token_region_overlap",
    [("EU+other", "EU", 1, 0.5), ("none", "other", 1, 0.5)],
    auth_token=[
        (1, 1, None, "EU", True),
        (2, 1, None, "eu", True),
        (3, 1, None, "EU", False),
    ]
    + [(4, 2, None, None, False), (5, 3, None, "NA"), (6, None, None, "NA", True)],
)
register_case(
    "disconnected_paid_sellers",
    [(1, "EU", 1, 2, True, -2)],
    auth_token=[(7, 1, None, "EU", status) for status in (False, False, None)]
    + [(8, 1, None, "NA", status) for status in (False, True)],
    listing=[(1, 7, "A", 1, 1, active) for active in (True, True, None)],
    **PAID_SELLER,
)
register_case(
    "linked_accounts",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    auth_token=[
        (0, *pair)
        for pair in [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, ""), (5, "")]
    ]
    + [(0, 4, "X"), (0, None, "X"), (0, None, "x")],
)
register_case(
    "token_failure_spikes",
    [("EU", "2024-01-15", 2, 1, False), ("EU", "2024-01-16", 1, 1 / 7, True)],
    where="region = 'EU' AND baseline IS NOT NULL",
    token_change=[token_change(n, n, False, JAN) for n in range(14)]
    + [
        token_change(20 + n, n, False, f"2024-01-{day}")
        for n, day in enumerate([15, 15, 16])
    ]
    + [token_change(30, 9, False, "2024-01-15", "delete")],
)
register_case(
    "listing_changes_by_token_state",
    [(1, 7, "active", None), (2, 7, "inactive", FEB), (3, 8, "missing", None)],
    auth_token=[(7, 1, None, "EU", status) for status in (False, True)],
    token_change=[
        token_change(9, 7, False, FEB),
        token_change(8, 7, None, FEB, "delete"),
    ],
    listing_change=[
        listing_change(change_id, 1, token_id, 1, changed_at)
        for change_id, token_id, changed_at in [
            (1, 7, JAN),
            (2, 7, FEB),
            (3, 8, FEB),
            (4, None, FEB),
        ]
    ],
)
register_case(
    "missing_cost_worklist",
    [
        (1, 1, "Z", 2, 1),
        *[(1, rank, asin, 1, 0) for rank, asin in enumerate("ABCDEFGHI", 2)],
    ],
    auth_token=[(7, 1)] * 2,
    listing=[(0, 7, asin, 1, -1, True) for asin in "JIHGFEDCBAZ"]
    + [(0, 7, " z", 5, None, True)],
    **PAID_SELLER,
)
register_case(
    "listing_cost_outliers",
    [(0, None, "A", 0.99, 10, 6, "low"), (5, None, "A", 100.01, 10, 6, "high")],
    listing=[
        (n, None, "a", cost, 0, True)
        for n, cost in enumerate([0.99, 1, 10, 20, 100, 100.01])
    ]
    + [(9, None, "B", cost, 0, True) for cost in (1, 1, 1, 900, 0)],
)
register_case(
    "own_vs_competitor_tracking",
    [(1, 3, 1, 1, 1, 1)],
    auth_token=[(7, 1), (None, 1)],
    tracked_product=[(0, 1, asin) for asin in ("A", " a", "B", "C", " ", None)],
    listing=[
        (0, pair[0], pair[1], 1, 1, True)
        for pair in [(7, "A"), (8, "A"), (None, "B"), (7, "D")]
    ]
    + [(0, 7, "C", 1, 1, None)],
)
register_case(
    "phrase_popularity",
    [("red mug", 2, 1, 2, 1), ("lid", 1, 1, 2, 1), ("réd mug", 1, 1, 0, 3)],
    search_phrase=[
        (1, " Red\xa0 MUG"),
        (9, "red mug"),
        (1, "lid"),
        (2, "RÉD mug"),
        (1, " "),
    ],
    tracked_keyword=lists([1, 1], [2], [1]),
    tracked_product=[(0, 1), (0, 2), (1, None)],
)
register_case(
    "co_tracked_phrases",
    [(1, 2, 3, 4, 3, 3 / 4, 5 / 4)],
    tracked_keyword=lists([1, 2, 3], [1, 2, 3, 3], [1, 2], [1], [3], [None]),
)
register_case(
    "keyword_gap",
    [(1, "A", 1, 9, 2), *[(1, "A", n + 1, n, 1) for n in (1, 2, 3, 4)]]
    + [(3, "A", n, n, 1) for n in (1, 2, 3, 4, 5)],
    tracked_product=[(None, 1, "a "), (0, 2, "A"), (1, 3, "A"), (2, None, "A")],
    tracked_keyword=lists([1, 2, 3, 4, 5, 6, 9], [9, 9], [6]),
)
register_case(
    "similar_keyword_lists",
    [(0, 1, 8, 0.8), *[(*pair, 5, 1) for pair in combinations((3, 4, 5), 2)]],
    tracked_keyword=lists(
        range(8), range(10), range(3, 10), *[range(20, 25)] * 3, *[range(4)] * 2
    ),
)
register_case(
    "phrase_centrality",
    [(0, 1, 0.25), (1, 1, 0.25)],
    tracked_keyword=lists([1, 1, None], [0]),
)
register_case(
    "paid_seller_tokens",
    [(1, 10, FEB, 2, 1, 1), (1, 11, FEB, 2, 1, 0), (1, 12, FEB, 2, 1, 0)]
    + [(2, 20, FEB, 1, 1, 0), (3, 30, FEB, 1, 1, 1), (6, 60, FEB, 1, 2, 1)],
    **SAMPLE_TABLES,
)
register_case(
    "summary_email_audience",
    [
        (1, 1, True, False),
        (3, 1, True, True),
        (6, 1, False, False),
        (8, 0, False, False),
    ],
    **SAMPLE_TABLES,
)
register_case(
    "adoption_weighting_gap",
    [
        ("profit_started_rate", 7 / 10, 4 / 6),
        ("summary_email_subscriptions", 5 / 7, 2 / 4),
    ]
    + [("cogs_adoption", 3 / 7, (1 / 3 + 0 + 1 + 1 / 2) / 4)],
    **SAMPLE_TABLES,
)
register_case(
    "adoption_by_plan",
    [("Gold", True, 6, 5, 3, 1, 3 / 5, 1 / 3), ("Plan_Free", False, 1, 1, 1, 0, 1, 0)]
    + [(plan, True, 1, 1, 1, 1, 1, 1) for plan in ("Addon", "free_trial")],
    **SAMPLE_TABLES,
)
register_case(
    "adoption_by_month",
    [(JAN, 1, 1, 1, 1), (FEB, 9, 7, 7 / 10, 3 / 7)],
    **SAMPLE_TABLES,
)
register_case(
    "adoption_by_sales_decile",
    [(1, 1, 2, 2, 2, 0.4, 0), (4, 1, 2, 2, 2, 0.4, 1), (7, 1, 1, 1, 1, 0.2, 0)],
    monthly_sales=[(3, FEB, 2), (2, FEB, 2), (2, FEB, -2), (1, FEB, 1), (None, FEB, 9)],
    client_account=[(3, True), (3, False)],
)
register_case(
    "cogs_adoption_cube",
    [
        (region, state, 1, 2, 1, 0.5)
        for region in ("EU", "other", "all")
        for state in ("unknown", "all")
    ],
    auth_token=[(7, 1, None, "EU"), (7, 1, None, "EU "), (None, 1, None, "NA", True)],
    listing=[
        (1, 7, "A", 0.01, 0, True),
        (2, 7, "A", 5, None, True),
        (3, None, "A", 1, 1, True),
    ],
)
register_case(
    "adoption_funnel",
    [(1, "account", 8, None), (2, "paid", 6, 6 / 8), (3, "connected", 2, 2 / 6)]
    + [
        (4, "selling", 2, 1),
        (5, "started", 1, 0.5),
        (6, "costed", 1, 1),
        (7, "notified", 1, 1),
    ],
    **SAMPLE_TABLES,
)
register_case(
    "time_to_activation",
    [(JAN, "token", 3, 2, 0, 1), (JAN, "product", 3, 0, None, None)],
    client_account=[
        (1, True, JAN_2),
        (1, True, FEB),
        (2, True, JAN_2),
        (3, True, JAN_2),
    ],
    auth_token=[
        (0, client_id, None, None, None, timestamp)
        for client_id, timestamp in [
            (1, JAN),
            (1, JAN_2),
            (2, f"{JAN_2} 00:00:01.999999"),
            (3, None),
        ]
    ],
)
register_case(
    "cogs_adoption_backfill",
    [("2024-01-31", 3, 1, 1 / 3, None), (FEB, 2, 0, 0, -1)],
    auth_token=[(7, 1)],
    listing=[(listing_id, 7, "A", 0, 0, True) for listing_id in (1, 1, None, None)],
    listing_change=[
        listing_change(9, 1, 7, 5, f"{FEB} 07:59:59.999999"),
        listing_change(2, 1, 7, 5, f"{FEB} 08:00", "delete"),
        listing_change(1, 1, 7, 5, f"{FEB} 08:00"),
    ],
    **PAID_SELLER,
)
register_case(
    "cogs_adoption_bridge",
    [
        ("removed", 1, 1, 0, 0, -0.25),
        ("cohort", 1, 0, 0, 0, 0.25),
        ("activity", 1, 1, 0, 0, -0.25),
    ]
    + [("costs", 1, 0, 1, 1, 0.5), ("added", 0, 0, 1, 1, 0.25)],
    auth_token=[(7, 1), (8, 1)],
    auth_token_later=[(7, 1), (7, 1)],
    listing=[
        (n, token_id, "A", 1 - n % 2, 0, True)
        for n, token_id in enumerate([7, 8, 7, 7])
    ],
    listing_later=[(1, 8, "A", 1, 0, True), (2, 7, "A", 0, 0, None)]
    + [(listing_id, 7, "A", 1, 0, True) for listing_id in (3, None)],
    **PAID_SELLER,
)
register_case(
    "mirror_reconciliation",
    [("auth_token", 1, "repeats", 2, 1, None), ("auth_token", 2, "changed", 2, 2, "")]
    + [("auth_token", None, "changed", 1, 1, "token,region")]
    + [
        ("auth_token", 3, "missing", 0, 1, None),
        ("auth_token", 4, "extra", 1, 0, None),
    ],
    auth_token=[(1,), (1,), (2, 1, "x"), (2, 2, "y"), (None, 1, None, "EU"), (3,)],
    auth_token_later=[(1,), (2, 1, "y"), (2, 2, "x"), (None, 1, "", "eu"), (3,)],
    token_change=[
        token_change(1, 3, True, MAR, "delete"),
        token_change(2, 4, True, MAR),
    ],
)
register_case(
    "cross_source_key_audit",
    [("listing", "auth_token", 6, 1, 2, 1, 2, 5)],
    where="child_table = 'listing'",
    listing=[(0, token_id) for token_id in (7, 7, 8, 9, 9, None)],
    auth_token=[(7,), (7,), (8,), (None,)],
)
register_case(
    "listing_version_log",
    [(1, *[None] * 5, JAN, None, None)] * 2
    + [(1, 7, "A", 5, 0, True, FEB, 9, "delete")],
    listing=[(1, *[None] * 5, JAN)] * 2,
    listing_change=[listing_change(9, 1, 7, 5, FEB, "delete")],
)
register_case(
    "snapshot_stamp",
    [(JAN, "UTC", "2023-12-31 16:00:00", 2023, 12, "2023-12-31")]
    + [(APR, "UTC", "2024-03-31 17:00:00", 2024, 3, "2024-03-31")],
    where="source_tz = 'UTC'",
    client_account=[(1, True, f"{JAN} 23:59"), (2, True, APR), (3, True)],
)
register_case(
    "source_profile",
    [("auth_token", "region", 7, 3, 3, 2)],
    where="column_name = 'region'",
    auth_token=[
        (0, 0, None, region) for region in ("EU", "EU", "eu", "", None, None, None)
    ],
)


def plain(value):
    """Convert numbers to floats and dates or timestamps to strings, omitting a midnight time."""
    if isinstance(value, dt.date):
        return str(value).removesuffix(" 00:00:00")
    return float(value) if type(value) in (int, Decimal) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("boundaries")

    def run_case(name):
        tables, where, _ = CASES[name]
        source = write_tables(base_dir / name, **tables)
        return discover_reports()[name](spark, source).where(where).collect()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, name)
        for name in (item.callspec.params["name"] for item in module_items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_rows(results, name):
    actual_and_expected = results[name].result(), CASES[name][-1]
    assert_same_rows(
        *[[map(plain, row) for row in rows] for rows in actual_and_expected]
    )
