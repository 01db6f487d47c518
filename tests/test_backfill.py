"""Tests for backfilled monthly reports, compared with running each month independently."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.datasets import SAMPLE_PURCHASES, line, purchases
from tests.explaining import run_and_capture_plans
from tillroll import CleansingRules, analyze, backfill_reports, cleanse, with_line_total

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
# The high-priced row is an outlier until April adds similar prices. December has zero variance, so its run keeps no rows.
HISTORY = [
    line(when="2023-12-05"),
    *SAMPLE_PURCHASES * 3,
    line(9, price=900.0),
    *[line(8, price=800.0, when="2024-04-02")] * 8,
]


def get_spend_by_run_month(folder, user_id: int) -> dict:
    spend_df = folder.divided_table("user_spend", "run_month").read()
    return dict(
        spend_df.filter(F.col("user_id") == user_id)
        .select("run_month", "total_spent")
        .collect()
    )


@pytest.mark.parametrize(
    "offset", [0, 10**9], ids=["ordinary prices", "prices far from zero"]
)
def test_backfill_matches_reports_as_of_run_month(spark, folder, offset):
    purchases_df = purchases(spark, HISTORY).withColumn(
        "item_price", F.col("item_price") + offset
    )
    rules = CleansingRules(threshold=1.5, drop_duplicates=True)
    assert backfill_reports(
        purchases_df, folder, date(2024, 2, 20), FEBRUARY, rules
    ) == [FEBRUARY]
    as_of_df = purchases_df.filter(F.to_date("transaction_date") < MARCH)
    for name, expected_df in analyze(with_line_total(cleanse(as_of_df, rules))).items():
        stored_df = folder.divided_table(name, "run_month").read()
        assert stored_df.drop("run_month").dtypes == expected_df.dtypes
        assert_same_rows(stored_df, expected_df.select(F.lit(FEBRUARY), "*"))


def test_outliers_are_evaluated_per_run_and_rerun_overwrites_only_requested_months(
    spark, folder
):
    backfill_reports(purchases(spark, HISTORY), folder)
    assert get_spend_by_run_month(folder, 9) == {APRIL: 900}
    assert get_spend_by_run_month(folder, 1) == {
        JANUARY: 40,
        FEBRUARY: 70,
        MARCH: 70,
        APRIL: 70,
    }

    corrected_rows = [
        line(when="2024-02-01"),
        line(price=2.0, quantity=2, when="2024-03-01"),
        line(when="2024-04-01"),
    ]
    backfill_reports(purchases(spark, corrected_rows), folder, FEBRUARY, MARCH)
    assert get_spend_by_run_month(folder, 1) == {JANUARY: 40, MARCH: 14, APRIL: 70}


def test_user_subtotals_are_not_shuffled_once_per_run(spark, folder):
    def run_backfill(*_):
        backfill_reports(purchases(spark, HISTORY), folder)
        return folder.divided_table("user_spend", "run_month").read()

    _, plans = run_and_capture_plans(run_backfill, spark, folder.path, with_writes=True)
    user_shuffles = re.findall(
        r"Exchange hashpartitioning.*user_id.*", "\n".join(plans)
    )
    assert user_shuffles and not any(
        "run_month" in shuffle for shuffle in user_shuffles
    )


def test_decimal_totals_are_rounded_only_once(spark, folder):
    rows = [
        line(price=1.00000025, when="2024-01-05"),
        line(price=2.00000024, when="2024-02-05"),
    ]
    purchases_df = purchases(spark, rows).withColumn(
        "item_price", F.col("item_price").cast("decimal(12,8)")
    )
    backfill_reports(purchases_df, folder, rules=CleansingRules(outlier_columns=()))
    assert get_spend_by_run_month(folder, 1) == {JANUARY: 1, FEBRUARY: 3}
