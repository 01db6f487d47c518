"""Tests that approximate queries match the exact results within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tillroll.functions.periods import GRAINS
from tillroll.operators.cohorts import (
    approx_retention,
    cohort_retention,
    cohort_sketches,
)
from tillroll.queries import activity, cohorts, quality, segments
from tillroll.queries.inputs import WITH_SALES, cleansed_sales


@pytest.fixture(params=["awkward_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_near_quantile(estimate, sorted_values, quantile):
    last_idx = len(sorted_values) - 1
    lower_idx = math.floor((quantile - 0.001) * last_idx)
    upper_idx = math.ceil((quantile + 0.001) * last_idx)
    return sorted_values[lower_idx] <= estimate <= sorted_values[upper_idx]


def is_near_count(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 3)


def test_approx_segments_use_thresholds_within_tolerance(spark, data):
    users = segments.approx_customer_segments(spark, data).collect()
    exact = connect_duckdb(data).sql(segments.CUSTOMER_SEGMENTS_SQL).fetchall()
    assert_same_rows([row[:2] for row in users], [row[:2] for row in exact])
    [(low, high)], totals = {row[3:] for row in users}, sorted(
        row.total_amount for row in users
    )
    assert is_near_quantile(low, totals, 0.33) and is_near_quantile(high, totals, 0.66)
    labels = ("low_spenders", "medium_spenders", "high_spenders")
    assert all(
        row.segment == labels[(row.total_amount > low) + (row.total_amount > high)]
        for row in users
    )


def test_approx_price_quantiles_are_within_tolerance(spark, data):
    sql = """SELECT item_category, list(item_price ORDER BY item_price) FROM raw_transactions
             WHERE item_category IS NOT NULL AND isfinite(item_price) GROUP BY 1"""
    prices = dict(connect_duckdb(data).sql(sql).fetchall())
    estimates = defaultdict(list)
    for category, pct, row_count, price in sorted(
        quality.approx_price_quantiles(spark, data).collect()
    ):
        assert row_count == len(prices[category]) and is_near_quantile(
            price, prices[category], pct / 100
        )
        estimates[category].append(price)
    assert estimates.keys() == prices.keys()
    assert all(
        len(quantiles) == 5 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def test_approx_retention_has_same_cohort_periods_as_exact(spark, data):
    exact = {
        row[:2]: row[2]
        for row in connect_duckdb(data).sql(cohorts.COHORT_RETENTION_SQL).fetchall()
    }
    actual = cohorts.approx_cohort_retention(spark, data).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for cohort, period, retained, size, rate in actual:
        assert is_near_count(retained, exact[cohort, period]) and is_near_count(
            size, exact[cohort, 0]
        )
        assert rate == retained / size * 100 and (period > 0 or rate == 100)


def test_monthly_cohort_sketches_roll_up_to_quarters_but_not_weeks(spark, awkward_data):
    sales_df = cleansed_sales(spark, awkward_data)
    assert_same_rows(
        approx_retention(cohort_sketches(sales_df), "Q"),
        cohort_retention(sales_df, "Q"),
    )
    with pytest.raises(ValueError, match="grain"):
        approx_retention(cohort_sketches(sales_df), "W")


def test_approx_active_users_are_within_tolerance_at_every_grain(spark, data):
    count_queries = (
        f""" SELECT '{grain}', date_trunc('{unit}', transaction_date)::DATE, count(*), count(DISTINCT user_id)
             FROM sales GROUP BY 2"""
        for grain, unit in GRAINS.items()
    )
    exact = sorted(
        connect_duckdb(data)
        .sql(WITH_SALES + " UNION ALL ".join(count_queries))
        .fetchall()
    )
    for actual, expected in zip(
        sorted(activity.approx_active_users(spark, data).collect()), exact, strict=True
    ):
        assert actual[:3] == expected[:3] and is_near_count(actual[3], expected[3])
