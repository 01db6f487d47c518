"""User activity metrics: active users, lifecycle stages and repurchase intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.periods import (
    GRAINS,
    calendar_date,
    period_start,
    periods_between,
)
from tillroll.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from tillroll.operators.cohorts import aggregate_user_periods
from tillroll.operators.series import fill_gaps, calendar_window


def _user_periods_with_gaps(df: DataFrame, grain: str) -> DataFrame:
    """Return each user's active periods with ``gap``, the periods since their previous visit (null for the first)."""
    previous = F.lag("active_in").over(
        Window.partitionBy("user_id").orderBy("active_in")
    )
    visits = aggregate_user_periods(df, grain).withColumn("previous", previous)
    return visits.select(
        "user_id",
        "active_in",
        periods_between("previous", "active_in", grain).alias("gap"),
    )


def rolling_active_users(df: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For every calendar day, compute exact distinct buyer counts over trailing windows of ``spans`` days.

    A user is counted on their first visit in the window, i.e. the one whose previous visit precedes the window.
    This depends only on a visit's date and gap, so visits are pre-aggregated before being exploded across days.
    """
    max_span = max(spans)
    visits = (
        _user_periods_with_gaps(df, "D")
        .groupBy("active_in", F.least("gap", F.lit(max_span)).alias("gap"))
        .count()
    )
    age = F.col("age")
    user_counts = [
        F.sum(
            F.when(
                (age < span) & (age + F.col("gap") >= span), F.col("count")
            ).otherwise(0)
        ).alias("users_1_day" if span == 1 else f"users_{span}_days")
        for span in spans
    ]
    daily_df = (
        visits.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max_span - 1))))
        .groupBy(F.date_add("active_in", age).alias("transaction_date"))
        .agg(*user_counts, F.max("active_in").alias("last_visit"))
    )
    unbounded_window = calendar_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_df = daily_df.withColumn(
        "last_visit", F.max("last_visit").over(unbounded_window)
    )
    return fill_gaps(
        daily_df.filter(F.col("transaction_date") <= F.col("last_visit")).drop(
            "last_visit"
        )
    )


def monthly_user_lifecycle(df: DataFrame) -> DataFrame:
    """Count each month's new, retained and reactivated buyers, and the previous month's buyers who lapsed."""
    gap = F.col("gap")
    monthly_df = (
        _user_periods_with_gaps(df, "M")
        .groupBy(F.col("active_in").alias("month_start"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap.isNull()).alias("new_users"),
            F.count_if(gap == 1).alias("retained_users"),
            F.count_if(gap > 1).alias("returned_users"),
        )
    )
    prev_active = F.lag("active_users", default=0).over(calendar_window("month_start"))
    return fill_gaps(monthly_df, "month_start", "M").withColumn(
        "lapsed_users", prev_active - F.col("retained_users")
    )


def repurchase_intervals(df: DataFrame) -> DataFrame:
    """Summarise the days between purchases for each repeat buyer. Gaps per user are bounded by the date range."""
    gap = F.col("gap").cast("int")
    return (
        _user_periods_with_gaps(df, "D")
        .filter(gap.isNotNull())
        .groupBy("user_id")
        .agg(
            (F.count("*") + 1).alias("purchase_days"),
            F.min_by(gap, "active_in").alias("first_gap"),
            F.avg(gap).alias("mean_gap"),
            F.median(gap).alias("median_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def daily_user_sketches(df: DataFrame) -> DataFrame:
    """Aggregate each day into a line count and a bounded-size sketch of its distinct buyers."""
    day = calendar_date("transaction_date").alias("transaction_date")
    return df.groupBy(day).agg(
        F.count("*").alias("line_count"),
        distinct_sketch("user_id").alias("user_sketch"),
    )


def approx_active_users(
    sketches: DataFrame, grains: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Estimate distinct buyers per period at each grain, using only the output of ``daily_user_sketches``."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("transaction_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "line_count", "user_sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            estimate_distinct_count(merge_sketches("user_sketch")).alias(
                "approx_users"
            ),
        )
    )
