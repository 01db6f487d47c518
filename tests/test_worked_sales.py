"""Tests for the sales, segment and cohort queries on a ten-row dataset, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests import datasets
from tests.comparing import assert_same_rows
from tests.datasets import parse_ts, make_delivery, line
from tillroll.queries import activity, cohorts, models, sales, segments, streams

LOW = "low_spenders"
MEDIUM = "medium_spenders"
HIGH = "high_spenders"
INACTIVE = "inactive"
DEC, JAN, FEB, MAR, APR = date(2023, 12, 1), *(
    date(2024, month, 1) for month in (1, 2, 3, 4)
)

# Covers a year boundary, a gap in March, ties, two spellings of a category, a return and a month with zero net sales.
# Total spend per user is 80, 45, 20 and -15. Ten rows are too few for any value to qualify as an outlier.
PURCHASE_ROWS = [
    line(1, 1, "Books", 10.0, 1, "2023-12-31 23:59:59"),
    line(1, 2, "Toys", 20.0, 1, "2024-01-01 00:00"),
    line(1, 1, "Books", 10.0, 2, "2024-01-01 10:00"),
    line(1, 3, "Books", 30.0, 1, "2024-04-01"),
    line(2, 2, "toys", 20.0, 1, "2023-12-31 12:00"),
    line(2, 2, "Toys", 20.0, 1, "2023-12-31 12:00"),
    line(2, 4, "Books", 5.0, 1, "2024-02-01"),
    line(3, 3, "Books", 10.0, 1, "2024-01-15"),
    line(3, 1, "Books", 10.0, 1, "2024-02-01"),
    line(4, 5, "Books", 15.0, -1, "2024-02-29"),
]
INCOMPLETE_ROWS = [
    line(user=3, item=None, when="2020-01-01"),
    line(user=None),
    line(user=9, price=float("nan")),
]
FIRST_PURCHASE_TIMES = {
    1: parse_ts("2023-12-31 23:59:59"),
    2: parse_ts("2023-12-31 12:00"),
    3: parse_ts("2024-01-15"),
    4: parse_ts("2024-02-29"),
}
FEED = [
    make_delivery(1, "2024-05-01", category="b", when="2024-04-07 23:59:59"),
    make_delivery(1, "2024-05-01", category="b", when="2024-04-07 23:59:59"),
    make_delivery(2, "2024-05-01", category="B", when="2024-04-01"),
    make_delivery(3, "2024-05-01", category="c", when="2024-04-02"),
    make_delivery(4, "2024-05-01", category="d", price=11.0, when="2024-04-03"),
    make_delivery(5, "2024-05-01", category="moved", price=30.0, when="2024-04-03"),
    make_delivery(5, "2024-05-02", category="moved", price=3.0, when="2024-04-08"),
    make_delivery(6, "2024-05-01", category="blanked", price=30.0, when="2024-04-03"),
    make_delivery(6, "2024-05-02", category=None, price=30.0, when="2024-04-03"),
    make_delivery(7, "2024-05-01", category="outlier", price=40.0, when="2024-04-03"),
]


def retention(*group_keys, counts: dict[int, int]) -> list[tuple]:
    return [
        (*group_keys, period, users, counts[0], users / counts[0] * 100)
        for period, users in counts.items()
    ]


EXPECTED_2023_ROLLUP = [
    ("Books", 1, 1, 10, 1),
    ("Toys", 1, 1, 20, 1),
    ("toys", 1, 1, 20, 1),
    (None, 3, 3, 50, 2),
]
EXPECTED = {
    sales.sales_rollup: [
        *(
            (label, *row)
            for label in ("2023-12", "2023")
            for row in EXPECTED_2023_ROLLUP
        ),
        *(
            ("2024-01", *row)
            for row in [
                ("Books", 2, 3, 30, 2),
                ("Toys", 1, 1, 20, 1),
                (None, 3, 4, 50, 2),
            ]
        ),
        *(("2024-02", category, 3, 1, 0, 3) for category in ("Books", None)),
        *(("2024-04", category, 1, 1, 30, 1) for category in ("Books", None)),
        *(
            ("2024", *row)
            for row in [
                ("Books", 6, 5, 60, 4),
                ("Toys", 1, 1, 20, 1),
                (None, 7, 6, 80, 4),
            ]
        ),
        *(
            ("all", *row)
            for row in [
                ("Books", 7, 6, 70, 4),
                ("Toys", 2, 2, 40, 2),
                ("toys", 1, 1, 20, 1),
            ]
        ),
        ("all", None, 10, 9, 130, 4),
    ],
    sales.monthly_category_ranking: [
        (DEC, "Toys", 20, 1, 40, None, None),
        (DEC, "toys", 20, 2, 40, None, None),
        (DEC, "Books", 10, 3, 20, None, None),
        (JAN, "Books", 30, 1, 60, 10, 3),
        (JAN, "Toys", 20, 2, 40, 20, 1),
        (FEB, "Books", 0, 1, None, 30, 1),
        (APR, "Books", 30, 1, 100, None, None),
    ],
    sales.top_items_per_category: [
        ("Books", 1, 1, 40, 4, 2),
        ("Books", 2, 3, 40, 2, 2),
        ("Books", 3, 4, 5, 1, 1),
        ("Toys", 1, 2, 40, 2, 2),
        ("toys", 1, 2, 20, 1, 1),
    ],
    sales.spend_concentration: [
        (1, 80, 1, 25, 80 / 1.3),
        (2, 45, 2, 50, 125 / 1.3),
        (3, 20, 3, 75, 145 / 1.3),
        (4, -15, 4, 100, 100),
    ],
    segments.segment_summary: [
        (LOW, None, 19.65, 1, -15, -15, -15, -15, -15 / 1.3),
        (MEDIUM, 19.65, 44.5, 1, 20, 20, 20, 20, 20 / 1.3),
        (HIGH, 44.5, None, 2, 125, 62.5, 45, 80, 125 / 1.3),
    ],
    segments.segment_top_categories: [
        (LOW, 1, "Books", -15, 1),
        (MEDIUM, 1, "Books", 20, 1),
        (HIGH, 1, "Books", 65, 2),
        (HIGH, 2, "Toys", 40, 2),
        (HIGH, 3, "toys", 20, 1),
    ],
    segments.segment_migration: [
        *(
            (JAN, *transition, 1)
            for transition in [
                (LOW, HIGH),
                (HIGH, MEDIUM),
                (INACTIVE, HIGH),
                (INACTIVE, LOW),
            ]
        ),
        *(
            (APR, *transition, 1)
            for transition in [
                (HIGH, LOW),
                (MEDIUM, INACTIVE),
                (HIGH, INACTIVE),
                (LOW, INACTIVE),
            ]
        ),
    ],
    segments.rfm_scores: [
        (1, 0, 3, 80, 3, 3, 3),
        (2, 60, 2, 45, 1, 2, 3),
        (3, 60, 2, 20, 1, 2, 2),
        (4, 32, 1, -15, 2, 1, 1),
    ],
    cohorts.first_purchase: [
        (*row, FIRST_PURCHASE_TIMES[row[0]]) for row in PURCHASE_ROWS
    ],
    cohorts.cohort_assignment: [
        (*row, FIRST_PURCHASE_TIMES[row[0]], cohort, period)
        for row, cohort, period in zip(
            PURCHASE_ROWS,
            [*[DEC] * 7, JAN, JAN, FEB],
            [0, 1, 1, 4, 0, 0, 2, 0, 1, 0],
            strict=True,
        )
    ],
    cohorts.user_period_purchases: [
        *[
            (DEC, 0, 1, 1),
            (DEC, 1, 1, 2),
            (DEC, 4, 1, 1),
            (DEC, 0, 2, 2),
            (DEC, 2, 2, 1),
        ],
        *[(JAN, 0, 3, 1), (JAN, 1, 3, 1), (FEB, 0, 4, 1)],
    ],
    cohorts.cohort_sizes: [(DEC, 2), (JAN, 1), (FEB, 1)],
    cohorts.cohort_size_join: [
        *[(DEC, 0, 2, 2), (DEC, 1, 1, 2), (DEC, 2, 1, 2), (DEC, 4, 1, 2)],
        *[(JAN, 0, 1, 1), (JAN, 1, 1, 1), (FEB, 0, 1, 1)],
    ],
    cohorts.cohort_retention_grains: [
        *retention("D", date(2023, 12, 31), counts={0: 2, 1: 1, 32: 1, 92: 1}),
        *retention("D", date(2024, 1, 15), counts={0: 1, 17: 1}),
        *retention("D", date(2024, 2, 29), counts={0: 1}),
        *retention("W", date(2023, 12, 25), counts={0: 2, 1: 1, 5: 1, 14: 1}),
        *retention("W", date(2024, 1, 15), counts={0: 1, 2: 1}),
        *retention("W", date(2024, 2, 26), counts={0: 1}),
        *retention("Q", date(2023, 10, 1), counts={0: 2, 1: 2, 2: 1}),
        *retention("Q", JAN, counts={0: 2}),
        *retention("Y", date(2023, 1, 1), counts={0: 2, 1: 2}),
        *retention("Y", JAN, counts={0: 2}),
    ],
    cohorts.fiscal_cohort_retention: [
        *retention("W-SAT", date(2023, 12, 31), counts={0: 2, 4: 1, 13: 1}),
        *retention("W-SAT", date(2024, 1, 14), counts={0: 1, 2: 1}),
        *retention("W-SAT", date(2024, 2, 25), counts={0: 1}),
        *retention("Q-JAN", date(2023, 11, 1), counts={0: 3, 1: 3}),
        *retention("Q-JAN", FEB, counts={0: 1}),
        *retention("Y-JUN", date(2023, 7, 1), counts={0: 4}),
    ],
    cohorts.retention_by_segment: [
        *retention(HIGH, DEC, counts={0: 2, 1: 1, 2: 1, 4: 1}),
        *retention(MEDIUM, JAN, counts={0: 1, 1: 1}),
        *retention(LOW, FEB, counts={0: 1}),
    ],
    cohorts.retention_by_first_category: [
        *retention("Books", DEC, counts={0: 1, 1: 1, 4: 1}),
        *retention("Toys", DEC, counts={0: 1, 2: 1}),
        *retention("Books", JAN, counts={0: 1, 1: 1}),
        *retention("Books", FEB, counts={0: 1}),
    ],
    cohorts.retention_matrix: [
        *[
            (DEC, 0, 2, 2, 2, 100, 100),
            (DEC, 1, 2, 1, 2, 50, 100),
            (DEC, 2, 2, 1, 2, 50, 100),
        ],
        *[(DEC, 3, 2, 0, 1, 0, 50), (DEC, 4, 2, 1, 1, 50, 50)],
        *[
            (JAN, 0, 1, 1, 1, 100, 100),
            (JAN, 1, 1, 1, 1, 100, 100),
            (JAN, 2, 1, 0, 0, 0, 0),
            (JAN, 3, 1, 0, 0, 0, 0),
        ],
        *[
            (FEB, 0, 1, 1, 1, 100, 100),
            (FEB, 1, 1, 0, 0, 0, 0),
            (FEB, 2, 1, 0, 0, 0, 0),
        ],
    ],
    cohorts.cohort_lifetime_value: [
        *[
            (DEC, 0, 2, 50, 50, 25),
            (DEC, 1, 2, 40, 90, 45),
            (DEC, 2, 2, 5, 95, 47.5),
            (DEC, 4, 2, 30, 125, 62.5),
        ],
        *[(JAN, 0, 1, 10, 10, 10), (JAN, 1, 1, 10, 20, 20), (FEB, 0, 1, -15, -15, -15)],
    ],
    models.retention_curve_forecast: [
        (JAN, 4, 1, 0, 0),
        (FEB, 3, 1, 0, 0),
        (FEB, 4, 1, 0, 0),
    ],
    activity.monthly_user_lifecycle: [
        (DEC, 2, 2, 0, 0, 0),
        (JAN, 2, 1, 1, 0, 1),
        (FEB, 3, 1, 1, 1, 1),
        (MAR, 0, 0, 0, 0, 3),
        (APR, 1, 0, 0, 1, 0),
    ],
    activity.repurchase_intervals: [
        (1, 3, 1, 46, 46, 91),
        (2, 2, 32, 32, 32, 32),
        (3, 2, 17, 17, 17, 17),
    ],
    streams.stream_customer_segments: [
        (1, 80, HIGH),
        (2, 45, HIGH),
        (3, 20, MEDIUM),
        (4, -15, LOW),
    ],
    streams.stream_top_categories: [
        (APR, 1, "d", 11),
        (APR, 2, "B", 10),
        (APR, 3, "b", 10),
        (date(2024, 4, 8), 1, "moved", 3),
    ],
}


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> str:
    tables = {
        "raw_transactions": PURCHASE_ROWS + INCOMPLETE_ROWS,
        "transaction_feed": FEED,
    }
    return datasets.write(tmp_path_factory.mktemp("ledger"), tables)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, ledger, query):
    assert_same_rows(query(spark, ledger), EXPECTED[query])


def test_moving_averages_zero_fill_missing_days_only_after_first_sale(spark, tmp_path):
    rows = [
        line(price=14.0, when="2024-02-27"),
        line(price=3.5, quantity=2, when="2024-02-29"),
    ]
    rows.append(line(price=10.0, when="2024-03-05"))
    actual_df = sales.daily_sales_trend(
        spark, datasets.write(tmp_path, {"raw_transactions": rows})
    )
    assert_same_rows(
        actual_df,
        [
            (date(2024, 2, 27), 14, 14, 14, 14),
            (date(2024, 2, 28), 0, 7, 7, 14),
            (date(2024, 2, 29), 7, 7, 7, 21),
            (date(2024, 3, 1), 0, 5.25, 5.25, 21),
            (date(2024, 3, 2), 0, 4.2, 4.2, 21),
            (date(2024, 3, 3), 0, 3.5, 3.5, 21),
            (date(2024, 3, 4), 0, 3, 3, 21),
            (date(2024, 3, 5), 10, 17 / 7, 31 / 8, 31),
        ],
    )


def test_forecasts_recent_cohorts_from_pooled_decay_of_older_cohorts(spark, tmp_path):
    active_months_by_user = [(1, 2, 3), (1, 2), (1,), (1,), (2, 3), (2, 3), (3,)]
    rows = [
        line(user, price=float(month), quantity=month, when=f"2024-0{month}-10")
        for user, months in enumerate(active_months_by_user)
        for month in months
    ]
    actual_df = models.retention_curve_forecast(
        spark, datasets.write(tmp_path, {"raw_transactions": rows})
    )
    assert_same_rows(
        actual_df,
        [(FEB, 2, 2, 1, 50), (MAR, 1, 1, 2 / 3, 200 / 3), (MAR, 2, 1, 1 / 3, 100 / 3)],
    )
