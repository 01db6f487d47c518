"""Cleansing audits: the rows each step removes and the effect of alternative settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.missing import is_complete
from tillroll.functions.money import line_amount, money_sum
from tillroll.operators.cleansing import drop_missing, drop_missing_and_infinite
from tillroll.operators.moments import compute_moments, value_counts
from tillroll.operators.outliers import (
    DEFAULT_THRESHOLD,
    OUTLIER_COLUMNS,
    OutlierBounds,
    ZScoreTest,
)
from tillroll.scratch import create_small_dataframe


def cleansing_funnel(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Return one row per cleansing step with its input and output row counts and its bounds. Scans ``df`` once."""
    counts = value_counts(
        df.withColumn("complete", is_complete(df.schema)),
        ["complete", *OUTLIER_COLUMNS],
    )
    bounds = OutlierBounds.fit_counts(counts.filter("complete"), threshold=threshold)
    steps = [("missing", F.col("complete"), (None, None, None, None))]
    steps += [
        (test.column, test.passes(), (test.mean, test.std, *test.limits))
        for test in bounds.tests
    ]

    passed_previous, step_summaries = F.lit(True), []
    for name, passes, stats in steps:
        named_stats = zip(
            ("mean_value", "std_dev", "lower_bound", "upper_bound"), stats, strict=True
        )
        step_summaries.append(
            F.struct(
                F.lit(name).alias("step_name"),
                F.coalesce(
                    F.sum(F.when(passed_previous, F.col("row_count"))), F.lit(0)
                ).alias("rows_in"),
                F.coalesce(
                    F.sum(F.when(passed_previous & passes, F.col("row_count"))),
                    F.lit(0),
                ).alias("rows_out"),
                *(
                    F.lit(value).cast("double").alias(column)
                    for column, value in named_stats
                ),
            )
        )
        passed_previous &= passes
    return counts.agg(F.array(*step_summaries).alias("steps")).select(F.inline("steps"))


def rejected_rows(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Return the rows that cleansing drops, with the first matching ``reason`` and the failed test's ``z_score``."""
    bounds = OutlierBounds.fit(drop_missing(df), threshold=threshold)
    complete = is_complete(df.schema)
    reason = F.when(complete, bounds.reason()).otherwise("missing")
    z_score = F.when(complete, bounds.z_score())
    return df.filter(~complete | ~bounds.passes()).withColumns(
        {"reason": reason, "z_score": z_score}
    )


def threshold_sweep(
    df: DataFrame, thresholds: Sequence[float] = (1, 2, 2.5, 3, 4, 5)
) -> DataFrame:
    """Report the rows, users and sales remaining after cleansing at each threshold, using two scans in total."""
    complete_df = drop_missing(df)
    counts = value_counts(complete_df, OUTLIER_COLUMNS)
    base_price_test = ZScoreTest.fit(counts, "item_price")

    user_aggs, summaries = [], []
    for index, threshold in enumerate(map(float, thresholds)):
        price_test = replace(base_price_test, threshold=threshold)
        quantity_test = ZScoreTest.fit(
            counts.filter(price_test.passes()), "quantity", threshold
        )
        is_inlier = price_test.passes() & quantity_test.passes()
        lines_col = f"lines_{index}"
        amount_col = f"amount_{index}"
        user_aggs += [
            F.count_if(is_inlier).alias(lines_col),
            F.sum(F.when(is_inlier, line_amount())).alias(amount_col),
        ]
        summaries.append(
            F.struct(
                F.lit(threshold).alias("threshold"),
                F.lit(quantity_test.row_count).cast("long").alias("rows_after_price"),
                F.coalesce(F.sum(lines_col), F.lit(0)).alias("rows_kept"),
                F.count_if(F.col(lines_col) > 0).alias("users_kept"),
                F.coalesce(money_sum(amount_col), F.lit(0)).alias("total_amount"),
            )
        )
    user_totals = complete_df.groupBy("user_id").agg(*user_aggs)
    return user_totals.agg(F.array(*summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )


def remove_outliers_iteratively(
    df: DataFrame, threshold: float = DEFAULT_THRESHOLD, max_passes: int = 30
) -> tuple[DataFrame, DataFrame]:
    """Repeat the price and quantity tests until no rows are removed, since extreme outliers mask milder ones.

    Returns the remaining rows and a log with one row per pass. All passes run on the value counts, so the
    purchases are scanned once to count and once to filter, regardless of the number of passes.
    """
    valid_df = drop_missing_and_infinite(df)
    counts = value_counts(valid_df, OUTLIER_COLUMNS)
    price_stats, _ = compute_moments(counts, *OUTLIER_COLUMNS)
    is_inlier, log = F.lit(True), []
    for pass_number in range(1, max_passes + 1):
        price_test = ZScoreTest(
            "item_price",
            price_stats.row_count,
            price_stats.mean,
            price_stats.std,
            threshold,
        )
        price_inliers = counts.filter(is_inlier & price_test.passes())
        quantity_test = ZScoreTest.fit(price_inliers, "quantity", threshold)
        price_stats, quantity_stats = compute_moments(
            price_inliers.filter(quantity_test.passes()), *OUTLIER_COLUMNS
        )
        rows_in = price_test.row_count
        rows_after_price = quantity_test.row_count
        rows_out = price_stats.row_count
        log.append(
            (
                pass_number,
                rows_in - rows_after_price,
                rows_after_price - rows_out,
                rows_out,
                price_stats.largest,
                quantity_stats.largest,
            )
        )
        # Each test is a range filter, so the min and max of the remaining rows capture all tests so far.
        is_inlier = F.col("item_price").between(
            price_stats.smallest, price_stats.largest
        )
        is_inlier &= F.col("quantity").between(
            quantity_stats.smallest, quantity_stats.largest
        )
        if rows_out in (0, rows_in):
            break
    price_type, quantity_type = (dict(df.dtypes)[column] for column in OUTLIER_COLUMNS)
    log_schema = (
        "round_no int, price_removed bigint, quantity_removed bigint, rows_left bigint, "
        f"max_price {price_type}, max_quantity {quantity_type}"
    )
    return valid_df.filter(is_inlier), create_small_dataframe(
        df.sparkSession, log, log_schema
    )
