"""Tests for the analyses, using hand-computed examples and cross-report consistency checks."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import tillroll
from tests.comparing import assert_same_rows
from tests.datasets import SAMPLE_PURCHASES, parse_ts, line, purchases
from tests.explaining import count_shuffled_rows
from tillroll.operators import activity, segments, series, spending, suspects
from tillroll.operators.sales import sales_rollup
from tillroll.scratch import create_small_dataframe

LOW = "low_spenders"
MEDIUM = "medium_spenders"
HIGH = "high_spenders"


def make_sales_df(spark, rows):
    return tillroll.with_line_total(purchases(spark, rows))


def test_analyze_returns_expected_reports_for_sample_purchases(spark):
    reports = {
        name: df.collect()
        for name, df in tillroll.analyze(make_sales_df(spark, SAMPLE_PURCHASES)).items()
    }
    assert dict(reports["user_spend"]) == {1: 20, 2: 60, 3: 30, 4: 70}
    daily_totals = [(f"{day:%m-%d}", total) for day, total in reports["daily_sales"]]
    assert daily_totals == [
        ("01-07", 100),
        ("01-08", 10),
        ("01-31", 10),
        ("02-01", 40),
        ("03-15", 20),
    ]
    assert reports["top_categories"] == [("Games", 100), ("Books", 30), ("Garden", 30)]
    assert sorted(reports["customer_segments"]) == [
        (1, 20, LOW),
        (2, 60, HIGH),
        (3, 30, MEDIUM),
        (4, 70, HIGH),
    ]
    assert reports["cohort_retention"] == [
        (date(2024, 1, 1), 0, 3, 3, 100.0),
        (date(2024, 1, 1), 1, 1, 3, 33.33333333333333),
        (date(2024, 1, 1), 2, 1, 3, 33.33333333333333),
        (date(2024, 2, 1), 0, 1, 1, 100.0),
    ]


def test_weekly_cohorts_begin_on_mondays(spark):
    assert sorted(
        tillroll.cohort_retention(purchases(spark, SAMPLE_PURCHASES), "W").collect()
    ) == [
        (date(2024, 1, 1), 0, 2, 2, 100.0),
        (date(2024, 1, 1), 1, 1, 2, 50.0),
        (date(2024, 1, 1), 10, 1, 2, 50.0),
        (date(2024, 1, 29), 0, 2, 2, 100.0),
    ]


def test_reports_support_string_ids_and_preserve_decimal_amounts(spark):
    cast_columns = {
        "user_id": F.concat(F.lit("u"), "user_id"),
        "item_price": F.col("item_price").cast("decimal(12,2)"),
    }
    sales_df = tillroll.with_line_total(
        purchases(spark, SAMPLE_PURCHASES).withColumns(cast_columns)
    )
    actual = sorted(tillroll.analyze(sales_df)["customer_segments"].collect())
    assert actual == [
        ("u1", 20, LOW),
        ("u2", 60, HIGH),
        ("u3", 30, MEDIUM),
        ("u4", 70, HIGH),
    ]
    assert isinstance(actual[0].total_amount, Decimal)
    assert max(
        row.running_spend for row in spending.user_running_spend(sales_df).collect()
    ) == Decimal("70.00")


def test_top_n_can_exceed_category_count_but_cannot_be_negative(spark):
    sales_df = make_sales_df(spark, SAMPLE_PURCHASES)
    assert [tillroll.top_categories(sales_df, top_n).count() for top_n in (0, 9)] == [
        0,
        4,
    ]
    with pytest.raises(ValueError, match="negative"):
        tillroll.top_categories(sales_df, -1)


@pytest.mark.parametrize(
    ("spends", "cuts", "labels"),
    [
        ([10, 20, 30, 40], [19.9, 29.8], [LOW, MEDIUM, HIGH, HIGH]),
        ([5, 5, 5], [5, 5], [LOW] * 3),
        (range(101), [33, 66], [LOW] * 34 + [MEDIUM] * 33 + [HIGH] * 34),
    ],
    ids=[
        "cuts are interpolated",
        "equal totals are all low",
        "a total on a cut goes lower",
    ],
)
def test_segments(spark, spends, cuts, labels):
    sales_df = make_sales_df(
        spark,
        [line(user_id, price=float(spend)) for user_id, spend in enumerate(spends)],
    )
    assert segments.compute_spend_thresholds(
        segments.user_totals(sales_df)
    ) == pytest.approx(cuts)
    assert [
        row.segment for row in sorted(tillroll.customer_segments(sales_df).collect())
    ] == labels


def test_segments_ignore_floating_point_error_in_totals(spark):
    sales_df = make_sales_df(
        spark, [line(1, price=0.1), line(1, price=0.2), line(2, price=0.3)]
    )
    assert sorted(tillroll.customer_segments(sales_df).collect()) == [
        (1, 0.3, LOW),
        (2, 0.3, LOW),
    ]


def test_double_submissions_splits_bursts_on_gaps_over_one_minute(spark):
    start = parse_ts("2023-12-31 23:58:30")
    timestamps = [
        start + timedelta(seconds=seconds)
        for seconds in (0, 60, 120, 180.000001, 400, 400)
    ]
    purchases_df = purchases(
        spark,
        [*(line(when=ts) for ts in timestamps), line(category="books", when=start)],
    )
    bursts_df = suspects.double_submissions(purchases_df).select(
        "first_at", "last_at", "row_count"
    )
    assert_same_rows(
        bursts_df,
        [(timestamps[0], timestamps[2], 3), (timestamps[4], timestamps[5], 2)],
    )


def make_single_purchase_rows(count):
    return [line(user=user_id) for user_id in range(100, 100 + count)]


@pytest.mark.parametrize("copies", [2, 5000])
def test_double_submissions_shuffles_once_and_preaggregates_skewed_duplicates(
    spark, copies
):
    bursts_df = suspects.double_submissions(
        purchases(spark, [*make_single_purchase_rows(10_000), *[line()] * copies])
    )
    assert_same_rows(bursts_df, [(*line(), line()[5], copies)])
    assert count_shuffled_rows(bursts_df) < 10_100


@pytest.mark.parametrize("other_lines", [0, 10_000])
def test_double_submissions_handles_edge_cases_regardless_of_duplicate_ratio(
    spark, other_lines
):
    def offset_ts(seconds):
        return parse_ts("2023-12-31 23:59:30") + timedelta(seconds=seconds)

    # Synthetic rows with deliberately invalid values.
    incomplete_rows = [
        line(**{field: None})
        for field in ("user", "item", "category", "price", "quantity", "when")
    ]
    rows = [
        *[*incomplete_rows, line(price=math.nan)] * 2,
        *(
            line(2, when=offset_ts(seconds))
            for seconds in (0, 0, 60, 60, 120, 180.000001, 300, 300)
        ),
        *(
            line(3, price=price, when=offset_ts(seconds))
            for price, seconds in [(0.0, 0), (-0.0, 45)]
        ),
        *[line(4, category="", price=math.inf, when=offset_ts(0))] * 2,
        *(line(5, quantity=quantity) for quantity in (1, 2)),
    ]
    bursts = suspects.double_submissions(
        purchases(spark, [*rows, *make_single_purchase_rows(other_lines)])
    ).collect()
    expected = [
        (*line(2, when=offset_ts(0)), offset_ts(120), 5),
        (*line(2, when=offset_ts(300)), offset_ts(300), 2),
        (*line(3, price=0.0, when=offset_ts(0)), offset_ts(45), 2),
        (*line(4, category="", price=math.inf, when=offset_ts(0)), offset_ts(0), 2),
    ]
    assert_same_rows(bursts, expected)
    assert all(math.copysign(1, burst.item_price) == 1 for burst in bursts)
    assert_same_rows(
        suspects.double_submissions(
            purchases(spark, make_single_purchase_rows(other_lines))
        ),
        [],
    )


def test_sales_anomalies_has_null_z_score_for_constant_baseline_and_flags_missing_day(
    spark,
):
    totals = {offset: 100.1 for offset in range(28)} | {28: 101.0, 30: 100.0}
    rows = [
        (date(2024, 1, 1) + timedelta(offset), total)
        for offset, total in totals.items()
    ]
    daily_sales_df = create_small_dataframe(
        spark, rows, "transaction_date date, total_sales double"
    )
    actual = sorted(series.sales_anomalies(daily_sales_df).collect())
    assert [
        (row.total_sales, row.z_score is None, row.is_anomaly) for row in actual
    ] == [
        (101.0, True, False),
        (0.0, False, True),
        (100.0, False, False),
    ]


def test_user_becomes_inactive_when_last_purchase_leaves_rolling_window(spark):
    purchases_df = purchases(
        spark,
        [line(when=parse_ts("2024-01-01") + timedelta(day)) for day in (0, 0, 2, 6)],
    )
    counts = [
        tuple(row[1:])
        for row in sorted(
            activity.rolling_active_users(purchases_df, spans=(1, 3)).collect()
        )
    ]
    assert counts == [(1, 1), (0, 1), (1, 1), (0, 1), (0, 1), (0, 0), (1, 1)]


PURCHASE_LINES = st.builds(
    line,
    user=st.integers(1, 8),
    category=st.sampled_from(["a", "A", "", "é"]),
    price=st.integers(-500, 5000).map(lambda cents: cents / 100),
    quantity=st.integers(-2, 5),
    when=st.datetimes(parse_ts("2023-11-20"), parse_ts("2024-03-10")),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(PURCHASE_LINES, min_size=10, max_size=40), st.integers(1, 7))
def test_reports_are_consistent_for_any_input_and_partitioning(
    spark, rows, num_partitions
):
    report_dfs = tillroll.analyze(
        make_sales_df(spark, rows).repartition(num_partitions)
    )
    reports = {name: df.collect() for name, df in report_dfs.items()}
    expected_total = pytest.approx(sum(row[3] * row[4] for row in rows), abs=1e-6)
    for name in ("user_spend", "daily_sales", "customer_segments"):
        assert sum(row[1] for row in reports[name]) == expected_total

    thresholds = np.quantile(
        [row.total_amount for row in reports["customer_segments"]], [0.33, 0.66]
    )
    assert all(
        row.segment == (LOW, MEDIUM, HIGH)[sum(row.total_amount > thresholds)]
        for row in reports["customer_segments"]
    )

    first_periods = [row for row in reports["cohort_retention"] if row.period == 0]
    assert {row.retention_rate for row in first_periods} == {100.0}
    assert sum(row.cohort_size for row in first_periods) == len(
        {row[0] for row in rows}
    )


def test_rollup_does_not_shuffle_buyers_once_per_level(spark):
    rollup_df = sales_rollup(
        make_sales_df(spark, [line(user_id) for user_id in range(1000)])
    )
    assert [row.buyers for row in rollup_df.collect()] == [1000] * 6
    assert 1000 <= count_shuffled_rows(rollup_df) < 2100


def test_rollup_includes_null_users_in_line_count_but_not_buyer_count(spark):
    rows = [
        line(None),
        line(1),
        line(1, when="2024-03-01"),
        line(1, when=None),
        line(None, category="Toys"),
    ]
    expected_null_date = [("all", category, 1, 1) for category in ("Books", None)] * 2
    expected = [
        *(("2024-01", *row) for row in [("Books", 2, 1), ("Toys", 1, 0), (None, 3, 1)]),
        *(("2024-03", category, 1, 1) for category in ("Books", None)),
        *(("2024", *row) for row in [("Books", 3, 1), ("Toys", 1, 0), (None, 4, 1)]),
        *(("all", *row) for row in [("Books", 4, 1), ("Toys", 1, 0), (None, 5, 1)]),
    ]
    assert_same_rows(
        sales_rollup(make_sales_df(spark, rows)).drop("units", "total_amount"),
        expected + expected_null_date,
    )
