"""Tests for the data quality queries on small tables, with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from math import inf, nan, sqrt

import pytest

from tests import datasets
from tests.comparing import assert_same_rows
from tests.datasets import make_delivery, line
from tillroll.queries import cleansing, loads, quality

# Sixteen prices of 10 and one of 27 have mean 11 and stddev 4, so the last has a z-score of 4. In the first
# sixteen rows, quantity has mean 2 and stddev 1, and the four extreme values have an absolute z-score of exactly 2.
QUANTITIES = [0, 0, 4, 4, *[2] * 12]
VARIED_PURCHASES = [
    *(line(user % 5, quantity=units) for user, units in enumerate(QUANTITIES)),
    line(7, price=27.0, quantity=2),
]
INCOMPLETE_ROWS = [line(price=None, quantity=None), line(price=nan, quantity=2)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, history=(), **extra_tables):
        return query(
            spark,
            datasets.write(tmp_path, {"raw_transactions": history, **extra_tables}),
        )

    return run_query


def test_column_moments_exclude_incomplete_rows(run):
    expected = [("item_price", 17, 11, 4), ("quantity", 17, 2, sqrt(16 / 17))]
    assert_same_rows(
        run(cleansing.column_moments, VARIED_PURCHASES + INCOMPLETE_ROWS), expected
    )


def test_z_scores_use_population_stddev(run):
    expected = [(*row, -0.25) for row in VARIED_PURCHASES[:-1]] + [
        (*VARIED_PURCHASES[-1], 4)
    ]
    assert_same_rows(
        run(cleansing.zscore, VARIED_PURCHASES + INCOMPLETE_ROWS), expected
    )


def test_cleansing_funnel_reports_input_statistics_per_step(run):
    expected = [
        ("item_price", 17, 16, 11, 4, -1, 23),
        ("quantity", 16, 16, 2, 1, -1, 5),
    ]
    expected.append(("missing", 19, 17, None, None, None, None))
    assert_same_rows(
        run(cleansing.cleansing_funnel, VARIED_PURCHASES + INCOMPLETE_ROWS), expected
    )


def test_cleansing_funnel_drops_all_rows_when_any_price_is_infinite(run):
    expected = [
        (*step, *[None] * 4)
        for step in [("missing", 18, 18), ("item_price", 18, 0), ("quantity", 0, 0)]
    ]
    assert_same_rows(
        run(cleansing.cleansing_funnel, [*VARIED_PURCHASES, line(price=inf)]), expected
    )


def test_outlier_threshold_sweep_uses_inclusive_bounds(run):
    expected = [
        (1, 16, 12, 5, 240),
        *((threshold, 16, 16, 5, 320) for threshold in (2, 2.5, 3)),
    ]
    expected += [(threshold, 17, 17, 6, 374) for threshold in (4, 5)]
    assert_same_rows(
        run(cleansing.outlier_threshold_sweep, VARIED_PURCHASES + INCOMPLETE_ROWS),
        expected,
    )


def test_category_price_outliers_use_case_sensitive_grouping(run):
    boundary_rows = [
        *[line(category="Toys", price=1.0)] * 9,
        line(category="Toys", price=11.0),
    ]
    extra_rows = [
        *boundary_rows,
        *[line(category="books", price=900.0)] * 2,
        line(price=inf),
        line(user=None, price=500.0),
    ]
    assert_same_rows(
        run(quality.category_price_outliers, VARIED_PURCHASES + extra_rows),
        [(*VARIED_PURCHASES[-1], 4)],
    )


def test_item_price_outliers_compare_against_item_median(run):
    prices = {1: [0, 2, 8, 12, 50, 51, inf], 2: [-5, 0, 900], 3: [7]}
    rows = [
        line(item=item, price=float(price)) for item in prices for price in prices[item]
    ]
    expected = [(*line(price=0.0), 10, 0), (*line(price=51.0), 10, 5.1)]
    assert_same_rows(
        run(quality.item_price_outliers, [*rows, line(user=None, price=999.0)]),
        expected,
    )


def test_imputes_missing_values_from_all_rows_of_same_item(run):
    reference_rows = [
        line(category="b", price=2.0),
        line(user=None, category="B", price=5.0),
        line(category="c", price=inf),
    ]
    incomplete_rows = [
        line(category=None, price=nan),
        line(item=2, price=None),
        line(item=None, category=None),
    ]
    assert_same_rows(
        run(
            quality.fill_missing_values,
            [*reference_rows, *incomplete_rows, incomplete_rows[0], line(item=None)],
        ),
        [
            *[(*line(category="B", price=3.5), True, True)] * 2,
            (*line(item=2, price=None), False, False),
            (*line(item=None, category=None), False, False),
        ],
    )


def test_canonical_label_is_most_frequent_spelling_with_ties_broken_by_sort_order(run):
    decomposed = "Cafe\N{COMBINING ACUTE ACCENT}"
    padded = " home\t\N{NO-BREAK SPACE}office "
    labels = [
        "café",
        "café",
        "CAFÉ",
        decomposed,
        "Cafe",
        "Home Office",
        padded,
        "",
        " ",
        " ",
        None,
    ]
    assert_same_rows(
        run(
            quality.merge_category_spellings,
            [line(user=None, category=label) for label in labels],
        ),
        [
            *[
                ("café", 2, "café", 3),
                ("CAFÉ", 1, "café", 3),
                (decomposed, 1, "café", 3),
                ("Cafe", 1, "Cafe", 1),
            ],
            *[
                ("Home Office", 1, padded, 2),
                (padded, 1, padded, 2),
                ("", 1, " ", 2),
                (" ", 2, " ", 2),
            ],
        ],
    )


def test_monthly_profile_counts_nan_as_missing_but_not_empty_string(run):
    rows = [
        line(),
        line(),
        line(None, 2, "", nan, 1, "2024-01-01 12:00:00.000001"),
        line(price=None, when=None),
    ]
    january_stats = [(1, 1), (0, 2), (0, 2), (1, 1), (0, 1), (0, 2)]
    undated_stats = [(0, 1), (0, 1), (0, 1), (1, 0), (0, 1), (1, 0)]
    expected = [
        (label, column, row_count, *counts)
        for label, row_count, column_stats in (
            ("2024-01", 3, january_stats),
            ("undated", 1, undated_stats),
        )
        for column, counts in zip(
            datasets.CSV_HEADER.split(","), column_stats, strict=True
        )
    ]
    assert_same_rows(run(quality.monthly_column_profile, rows), expected)


def test_late_arrival_report_uses_first_delivery_per_record(run):
    feed = [
        *[make_delivery(1, "2024-02-01 12:00", when="2024-01-31 12:00")] * 2,
        make_delivery(1, "2024-02-09", when="2020-01-01"),
        make_delivery(2, "2024-02-01 12:00:00.5", user=None, when="2024-01-31 12:00"),
        make_delivery(3, "2024-02-01 00:00", when="2024-02-01 00:01"),
        make_delivery(4, "2024-02-01 00:00", when="2024-02-01 00:00"),
        make_delivery(5, "2024-02-02", when=None),
        make_delivery(5, "2024-02-03", when="2024-02-01"),
    ]
    actual_df = run(quality.late_arrival_report, transaction_feed=feed)
    assert_same_rows(actual_df, [(date(2024, 2, 1), 4, 1, 1, 2, 43_200, 86_400.5)])


def test_reconciliation_matches_duplicates_one_to_one_and_is_null_safe(run):
    incomplete = line(user=None, price=nan)
    month_end = line(when="2024-01-31 23:59:59.999999")
    stored = [
        line(),
        line(),
        line(),
        incomplete,
        month_end,
        line(when="2024-02-01"),
        line(when=None),
    ]
    extracted = [
        line(),
        incomplete,
        line(category="books"),
        line(when="2024-01-02"),
        line(when="2024-02-01"),
        line(when=None),
    ]
    actual_df = run(
        loads.reconcile_extracts,
        stored,
        monthly_extracts=[(date(2024, 1, 1), *row) for row in extracted],
    )
    counts_by_day = {1: (4, 3, 2, 2, 1), 2: (0, 1, 0, 0, 1), 31: (1, 0, 0, 1, 0)}
    assert_same_rows(
        actual_df,
        [(date(2024, 1, day), *counts) for day, counts in counts_by_day.items()],
    )
