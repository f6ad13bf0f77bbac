"""Sketches, bootstrap intervals and stratified samples stay within their documented bounds."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from cohortmill.jobs.seller_sketches import (
    approx_rolling_sellers,
    store_seller_sketches,
)
from cohortmill.plans import estimates
from cohortmill.plans.audiences import paid_seller_sample
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.handmade import FEB
from tests.support.tables import write_tables


def write_paid_seller_tables(tmp_path, listing_counts):
    """Write tables for one paid seller, given (active, costed) listing counts per token."""
    return write_tables(
        tmp_path,
        monthly_sales=[(1, FEB, 1)],
        plan_subscription=[(1, "Gold")],
        auth_token=[(token_id, 1) for token_id in range(len(listing_counts))],
        listing=[
            (None, token_id, None, int(i < costed_count), 0, True)
            for token_id, (active_count, costed_count) in enumerate(listing_counts)
            for i in range(active_count)
        ],
    )


def test_approx_token_holders_within_tolerance_for_all_cube_cells(spark, tmp_path):
    rng = random.Random(0)
    regions = ["NA", "NA", "NA", "EU", "eu", None]
    statuses = [True, True, False, None]
    tokens = [
        (None, rng.randrange(50_000), None, rng.choice(regions), rng.choice(statuses))
        for _ in range(80_000)
    ]
    source = write_tables(tmp_path, auth_token=[*tokens, (1, None, None, "FE", True)])
    exact_rows = fetch_sql_rows(
        source,
        """
        SELECT coalesce(state, 'all'), coalesce(area, 'all'), count(*), count(DISTINCT client_id)
        FROM (SELECT *, if(status, 'active', 'inactive') AS state,
                     if(region IN ('EU', 'FE', 'NA'), region, 'other') AS area FROM auth_token)
        WHERE client_id IS NOT NULL AND status IS NOT NULL
        GROUP BY CUBE (state, area)
        """,
    )
    actual = {
        row[:3]: row[3]
        for row in estimates.approx_token_holders(spark, source).collect()
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in exact_rows}, rel=0.03)


def test_approx_avg_keyword_handles_client_skew(spark, tmp_path):
    source = write_tables(
        tmp_path,
        tracked_product=[(1, 1), (2, 1), (9, 1), (3, None), (None, 2), (3, 3), (3, 3)],
        tracked_keyword=[
            *[(1, phrase) for phrase in range(30_000)],
            *[(2, phrase) for phrase in range(20_000, 40_000)],
            *[(3, 1), (3, 1), (3, None), (None, 1)],
        ],
    )
    client_count, avg_keywords, max_keywords = estimates.approx_avg_keyword(
        spark, source
    ).first()
    assert client_count == 4
    assert (avg_keywords, max_keywords) == pytest.approx((40_002 / 4, 40_000), rel=0.02)


def test_rolling_sellers_use_stored_sketches_and_fill_missing_months(spark, tmp_path):
    sellers = {
        month: range(1_000 * month, 1_000 * month + 6_000)
        for month in (0, 1, 2, 7, 13, 14)
    }

    def get_month_start(month):
        return dt.date(2023 + month // 12, month % 12 + 1, 1)

    def write_sales(*months):
        sales = [
            (seller, get_month_start(month).replace(day=9), 1)
            for month in months
            for seller in sellers[month]
        ]
        ignored_sales = [(1, "2020-01-01", 0), (None, "2020-01-01", 1), (1, None, 1)]
        return write_tables(
            tmp_path / str(months[0]), monthly_sales=sales + ignored_sales
        )

    store_seller_sketches(spark, write_sales(0, 1, 2, 7), str(tmp_path / "sketches"))
    rows = approx_rolling_sellers(
        spark, write_sales(13, 14), str(tmp_path / "sketches")
    ).collect()

    assert [row[0] for row in sorted(rows)] == [
        get_month_start(month) for month in range(15)
    ]
    for month, row in enumerate(sorted(rows)):
        exact_counts = [
            len(
                {
                    seller
                    for sale_month, ids in sellers.items()
                    if month - window < sale_month <= month
                    for seller in ids
                }
            )
            for window in (1, 3, 12, 99)
        ]
        assert list(row[1:]) == pytest.approx(exact_counts, rel=0.03, abs=2)


def test_cost_percentiles_within_rank_error_bound(spark, sample_data):
    source = sample_data / "sf0.1"
    costs_by_region = dict(
        fetch_sql_rows(
            source,
            """
            WITH costed AS (SELECT token_id, product_cost + shipping_cost AS cogs FROM listing
                            WHERE is_active AND cogs > 0)
            SELECT 'all', list(cogs ORDER BY cogs) FROM costed
            UNION ALL SELECT region, list(cogs ORDER BY cogs)
            FROM costed JOIN (SELECT DISTINCT token_id, region FROM auth_token) USING (token_id)
            WHERE region IN ('EU', 'FE', 'NA') GROUP BY region
            """,
        )
    )
    rows = estimates.approx_cogs_quantiles(spark, source).collect()
    assert len(rows) == len(costs_by_region) * len(estimates.COST_PERCENTILES)
    for region, percentile, count, cogs in rows:
        values = costs_by_region[region]
        target_rank = count * percentile / 100
        tolerance = count / 1_000 + 1
        min_rank = bisect_left(values, cogs) + 1
        max_rank = bisect_right(values, cogs)
        assert count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_finds_frequent_asins_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter({f"RARE{number}": 1 for number in range(80_000)})
    counts.update(
        {f"EDGE{frequency}": frequency for frequency in range(40, 160)}, HOT=30_000
    )
    asins = [
        f" {asin.lower()}" if n % 2 else asin
        for n, asin in enumerate(counts.elements())
    ]
    random.Random(0).shuffle(asins)
    listings = [(None, None, asin, None, None, True) for asin in [*asins, None, " "]]
    source = write_tables(tmp_path, listing=listings)
    total = len(asins)

    rows = estimates.approx_frequent_asins(spark, source).collect()

    assert {asin for asin in counts if counts[asin] >= total / 1_000} <= {
        row.asin for row in rows
    }
    for asin, estimate, reported_total in rows:
        assert (
            counts[asin] >= total / 2_000
            and abs(estimate - counts[asin]) <= total / 2_000
        )
        assert reported_total == total


@pytest.mark.parametrize("count", [4, 2_500])
def test_interval_matches_reference_bootstrap_and_is_deterministic(
    spark, sliced_spark, tmp_path, count
):
    rng = np.random.default_rng(0)
    active_counts = np.array([count, *rng.integers(1, 6, count - 1)])
    costed_counts = np.array([count, *rng.integers(0, active_counts[1:])])
    resamples = rng.integers(0, count, (4_000, count))
    bounds = np.percentile(
        costed_counts[resamples].sum(1) / active_counts[resamples].sum(1),
        [0.5, 5, 95, 99.5],
    )
    source = write_paid_seller_tables(tmp_path, list(zip(active_counts, costed_counts)))

    row = estimates.cogs_adoption_interval(spark, source).first()

    assert (row.tokens, row.cogs_adoption) == (
        count,
        costed_counts.sum() / active_counts.sum(),
    )
    assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
    assert estimates.cogs_adoption_interval(sliced_spark, source).first() == row


def test_sample_takes_ten_percent_per_stratum_and_is_deterministic(
    spark, sliced_spark, tmp_path
):
    source = write_tables(
        tmp_path,
        monthly_sales=[(client, FEB, 1) for client in [None, *range(300), *range(50)]],
        plan_subscription=[(client, "Gold") for client in [None, *range(252)]],
        client_account=[(client, True) for client in range(200)],
        report_settings=[(251, None, 0, 0)],
    )
    rows = paid_seller_sample(spark, source).collect()

    expected_strata = {
        (True, False, 200, 10.0): 20,
        (False, False, 51, 8.5): 6,
        (False, True, 1, 1.0): 1,
    }
    assert Counter(row[1:] for row in rows) == expected_strata
    assert len({row.client_id for row in rows}) == len(rows)
    assert_same_rows(paid_seller_sample(sliced_spark, source), rows)
    assert set(paid_seller_sample(spark, source, seed=1).collect()) != set(rows)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (estimates.approx_token_holders, []),
        (estimates.approx_avg_keyword, [(0, None, None)]),
        (estimates.approx_cogs_quantiles, []),
        (estimates.approx_frequent_asins, []),
        (estimates.cogs_adoption_interval, [(0, None, None, None)]),
        (approx_rolling_sellers, []),
    ],
)
def test_estimates_handle_empty_input(spark, empty, report, expected):
    assert_same_rows(report(spark, empty), expected)
