"""Tests for physical plan properties that affect scalability: scan counts, predicate pushdown and partial aggregation."""

from __future__ import annotations

import re

import pytest

from tests.explaining import run_and_capture_plans, count_table_scans
from tillroll.queries import cleansing, cohorts, loads, runs, sales, text


@pytest.fixture
def plans(spark, small_data, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda query: run_and_capture_plans(query, spark, small_data)[1]


def test_cleansing_uses_one_stats_scan_and_one_scan_with_predicate_pushdown(plans):
    stats_plan, result_plan = plans(cleansing.cleanse_transactions)
    assert stats_plan.count("FileScan") == result_plan.count("FileScan") == 1
    assert "Exchange" not in result_plan
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(user_id\).*LessThanOrEqual\(item_price",
        result_plan,
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (runs.analyze, 3),
        (cohorts.cohort_retention_grains, 2),
        (sales.user_running_spend, 2),
        (cleansing.outlier_threshold_sweep, 2),
        (cleansing.cleansing_funnel, 1),
    ],
)
def test_queries_avoid_redundant_scans(plans, query, scans):
    assert sum(plan.count("FileScan") for plan in plans(query)) == scans


def test_top_n_queries_apply_limit_before_shuffle(plans):
    assert "TakeOrderedAndProject" in plans(sales.top_categories)[-1]
    assert re.search(
        r"WindowGroupLimit .* Partial", "".join(plans(sales.top_items_per_category))
    )


def test_reconciliation_pushes_down_extract_date_range(plans):
    assert (
        "GreaterThanOrEqual(transaction_date,2022-06-01"
        in plans(loads.reconcile_extracts)[-1]
    )


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (text.load_branch_files, "branch_files", 1),
        (text.load_branch_files_again, "later_branch_files", 1),
        (text.validate_branch_files, "branch_files", 1),
        (text.infer_branch_schemas, "branch_files", 1),
        (runs.backfill_monthly_reports, "raw_transactions", 3),
    ],
)
def test_write_jobs_avoid_redundant_input_scans(
    spark, small_data, configure, query, table, scans
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    assert count_table_scans(table, query, spark, small_data) == scans


def test_rollup_aggregates_before_expand(plans):
    assert re.search(
        r"Expand .*HashAggregate.*FileScan", plans(sales.sales_rollup)[-1], re.DOTALL
    )


def test_approx_retention_uses_fewer_shuffles_than_exact(plans):
    approx_plan, exact_plan = (
        plans(query)[-1]
        for query in (cohorts.approx_cohort_retention, cohorts.cohort_retention)
    )
    assert approx_plan.count("Exchange") < exact_plan.count("Exchange")
