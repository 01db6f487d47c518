"""Backfill of the five monthly reports, each computed as of the end of a past month.

Each monthly run covers the rows up to that month and has its own outlier bounds and segment thresholds. Instead of
executing separately, all runs share three scans: one for statistics and two for subtotals that each run aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillroll.functions.columns import as_column, with_column_evaluated_once
from tillroll.functions.labels import label_by_thresholds
from tillroll.functions.money import line_amount, money_sum, round_money
from tillroll.functions.periods import calendar_date, period_start
from tillroll.operators.cleansing import DEFAULT_RULES, CleansingRules, prepare_rows
from tillroll.operators.cohorts import retention_from_active_months
from tillroll.operators.moments import compute_grouped_moments, value_counts
from tillroll.operators.outliers import ZScoreTest
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sales import sales_rank_order
from tillroll.operators.segments import SEGMENT_FRACTIONS
from tillroll.scratch import create_small_dataframe, stage
from tillroll.session import run_concurrently
from tillroll.sources.tables import TableFolder, write_concurrently

RUN_MONTH_COLUMN = "run_month"
_TOP_CATEGORIES = 3

# Maps each run month to its outlier tests, in the order they are applied.
Runs = Mapping[date, Sequence[ZScoreTest]]


def backfill_reports(
    purchases_df: DataFrame,
    folder: TableFolder,
    start_month: date = date.min,
    end_month: date = date.max,
    rules: CleansingRules = DEFAULT_RULES,
) -> list[date]:
    """Publish reports for each month from ``start_month`` to ``end_month`` with complete rows, and return the months.

    The five tables are partitioned by ``run_month``. Partitions for other months are left unchanged.
    """
    df = prepare_rows(purchases_df, rules).withColumn(
        "month", period_start("transaction_date", "M")
    )
    df = df.filter(F.col("month") <= end_month)
    runs = _fit_tests_by_run(
        value_counts(df, ["month", *rules.outlier_columns]),
        start_month.replace(day=1),
        rules,
    )
    reports = _build_reports(df, runs, rules.outlier_columns)
    writes = [
        partial(
            folder.divided_table(name, RUN_MONTH_COLUMN).replace_parts,
            reports[name],
            runs,
        )
        for name in reports
    ]
    write_concurrently(df.sparkSession, writes)
    return list(runs)


def _fit_tests_by_run(
    counts_df: DataFrame, start_month: date, rules: CleansingRules
) -> Runs:
    months = sorted(
        month
        for (month,) in counts_df.select("month").distinct().collect()
        if month >= start_month
    )
    runs: dict[date, list[ZScoreTest]] = {month: [] for month in months}
    for index, column in enumerate(rules.outlier_columns):
        moments = compute_grouped_moments(
            _explode_by_run(counts_df, runs, rules.outlier_columns[:index]),
            column,
            RUN_MONTH_COLUMN,
            months,
        )
        for month, tests in runs.items():
            tests.append(
                ZScoreTest.of(
                    moments[month], column, rules.threshold, rules.keep_constant
                )
            )
    return runs


def _build_reports(
    df: DataFrame, runs: Runs, outlier_columns: Sequence[str]
) -> dict[str, DataFrame]:
    # Null out the outlier columns of rows that pass every run, so that nearly all rows aggregate into a few subtotals.
    needs_run_check = ~_passes_all_runs(runs)
    outlier_values = [
        F.when(needs_run_check, as_column(name)).alias(name) for name in outlier_columns
    ]
    day = calendar_date("transaction_date").alias("transaction_date")
    total = money_sum().alias("total_amount")
    subtotals_df = df.groupBy(day, "item_category", "month", *outlier_values).agg(
        F.sum(line_amount()).alias("total_amount")
    )
    daily_df = _explode_by_run(subtotals_df, runs, outlier_columns).select(
        RUN_MONTH_COLUMN, "transaction_date", "item_category", "total_amount"
    )
    user_ranges_df, daily_df = run_concurrently(
        df.sparkSession,
        partial(stage, purpose="backfill"),
        [_user_totals_by_run_range(df, runs), daily_df],
    )
    is_in_range = (F.col("since") <= F.col(RUN_MONTH_COLUMN)) & (
        F.col("until").isNull() | (F.col(RUN_MONTH_COLUMN) < F.col("until"))
    )
    users_df = user_ranges_df.select(
        F.explode(_run_months_array(_runs_with_valid_ranges(runs))).alias(
            RUN_MONTH_COLUMN
        ),
        "*",
    ).filter(is_in_range)

    totals_df = users_df.select(RUN_MONTH_COLUMN, "user_id", "total_amount")
    # Safe to broadcast: only one pair of thresholds per calendar month.
    thresholds_df = F.broadcast(
        exact_quantiles(
            totals_df, "total_amount", SEGMENT_FRACTIONS, [RUN_MONTH_COLUMN]
        )
    )
    segment = label_by_thresholds(
        "total_amount", [F.col("quantiles")[0], F.col("quantiles")[1]]
    )
    top_categories_df = top_per_group(
        daily_df.groupBy(RUN_MONTH_COLUMN, "item_category").agg(total),
        [RUN_MONTH_COLUMN],
        sales_rank_order(),
        _TOP_CATEGORIES,
    )
    return {
        "user_spend": totals_df.withColumnRenamed("total_amount", "total_spent"),
        "daily_sales": daily_df.groupBy(RUN_MONTH_COLUMN, "transaction_date").agg(
            money_sum().alias("total_sales")
        ),
        "top_categories": top_categories_df.drop("sales_rank"),
        "customer_segments": totals_df.join(thresholds_df, RUN_MONTH_COLUMN)
        .withColumn("segment", segment)
        .drop("quantiles"),
        "cohort_retention": retention_from_active_months(users_df, [RUN_MONTH_COLUMN]),
    }


def _user_totals_by_run_range(df: DataFrame, runs: Runs) -> DataFrame:
    """Return each user's ``total_amount`` and active ``months`` for each ``[since, until)`` range of runs.

    A user's subtotals are collected into one array to avoid shuffling them once per run. There is one subtotal per
    month and set of runs passed, so the array size is bounded by the calendar regardless of purchase volume.
    """
    runs = _runs_with_valid_ranges(runs)
    passed_runs = F.when(~_passes_all_runs(runs), _passing_run_months(runs)).alias(
        "passed"
    )
    lines_df = df.select("user_id", "month", passed_runs, line_amount().alias("amount"))
    subtotals_df = lines_df.groupBy("user_id", "month", "passed").agg(
        F.sum("amount").alias("amount")
    )
    histories_df = subtotals_df.groupBy("user_id").agg(
        F.collect_list(F.struct("month", "passed", "amount")).alias("history")
    )

    # A user's totals change in their active months, or in any run if some of their rows pass only some runs.
    varies_by_run = F.exists("history", lambda subtotal: F.size(subtotal["passed"]) > 0)
    change_months = F.array_union(
        "history.month",
        F.when(varies_by_run, _run_months_array(runs)).otherwise(F.array()),
    )
    ranges_df = with_column_evaluated_once(
        histories_df, "changes", F.sort_array(change_months)
    )
    ranges_df = ranges_df.select("*", F.posexplode("changes").alias("number", "since"))

    def is_included_in_run(subtotal: Column) -> Column:
        passes_tests = subtotal["passed"].isNull() | F.array_contains(
            subtotal["passed"], F.col("since")
        )
        return (subtotal["month"] <= F.col("since")) & passes_tests

    filtered_df = with_column_evaluated_once(
        ranges_df, "seen", F.filter("history", is_included_in_run)
    ).filter(F.size("seen") > 0)
    total = _array_sum(
        F.col("seen.amount"), subtotals_df.agg(F.sum("amount")).schema[0].dataType
    )
    until = F.get("changes", F.col("number") + 1).alias("until")
    months = F.array_distinct("seen.month").alias("months")
    return filtered_df.select(
        "user_id", "since", until, round_money(total).alias("total_amount"), months
    )


def _runs_with_valid_ranges(runs: Runs) -> Runs:
    """Return the runs in which every outlier test has a passing range."""
    return {
        month: tests
        for month, tests in runs.items()
        if all(test.passing_range for test in tests)
    }


def _array_sum(amounts: Column, data_type: DataType) -> Column:
    # Adding decimals at maximum precision would lose a digit of scale, so reserve one digit for the carry.
    acc_type = (
        DecimalType(min(data_type.precision, 37), data_type.scale)
        if isinstance(data_type, DecimalType)
        else data_type
    )
    total = F.aggregate(
        amounts,
        F.lit(0).cast(acc_type),
        lambda acc, x: (acc + x.cast(acc_type)).cast(acc_type),
    )
    return total.cast(data_type)


def _run_months_array(runs: Runs) -> Column:
    return F.lit(list(runs)).cast("array<date>")


def _passing_run_months(runs: Runs) -> Column:
    """Return the run months whose outlier tests a row passes. Every test must have a passing range."""

    def passes_run(_: Column, run_index: Column) -> Column:
        conditions = []
        for tests in zip(*runs.values(), strict=True):
            bounds = zip(*(test.passing_range for test in tests), strict=True)
            lower, upper = (
                F.lit(list(bound_by_run))[run_index] for bound_by_run in bounds
            )
            conditions.append(
                as_column(tests[0].column).cast("double").between(lower, upper)
            )
        return reduce(and_, conditions, F.lit(True))

    return F.filter(_run_months_array(runs), passes_run)


def _passes_all_runs(runs: Runs) -> Column:
    conditions = []
    for tests in zip(*runs.values(), strict=True):
        # A test that rejects every row has no passing range, and its run is excluded entirely.
        if ranges := [test.passing_range for test in tests if test.passing_range]:
            lower_bounds, upper_bounds = zip(*ranges, strict=True)
            conditions.append(
                as_column(tests[0].column)
                .cast("double")
                .between(max(lower_bounds), min(upper_bounds))
            )
    return reduce(and_, conditions, F.lit(True))


def _explode_by_run(
    df: DataFrame, runs: Runs, outlier_columns: Sequence[str]
) -> DataFrame:
    """Replicate each row for every run that covers its ``month`` and whose outlier tests it passes. Nulls pass."""
    ranges = {
        month: [test.passing_range for test in tests] for month, tests in runs.items()
    }
    schema = f"{RUN_MONTH_COLUMN} date, ranges array<struct<lowest: double, highest: double>>"
    bounds_df = create_small_dataframe(
        df.sparkSession, [run for run in ranges.items() if all(run[1])], schema
    )
    exploded_df = df.withColumn(RUN_MONTH_COLUMN, F.explode(_run_months_array(runs)))
    filtered_df = exploded_df.filter(F.col("month") <= F.col(RUN_MONTH_COLUMN)).join(
        F.broadcast(bounds_df), RUN_MONTH_COLUMN
    )
    for index, name in enumerate(outlier_columns):
        value = as_column(name).cast("double")
        bounds = F.col("ranges")[index]
        filtered_df = filtered_df.filter(
            value.isNull() | value.between(bounds["lowest"], bounds["highest"])
        )
    return filtered_df.drop("ranges")
