"""Cohort analysis: group users by the period of their first purchase and measure their retention.

Purchases are aggregated to one row per user and period before any window or join by user. This limits skew, as even
the most active user contributes at most one row per period, and turns distinct user counts into plain counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import percent, round_money
from tillroll.functions.periods import period_start, periods_between
from tillroll.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from tillroll.operators.joins import skew_aware_join
from tillroll.operators.segments import with_segment
from tillroll.scratch import checkpoint


def aggregate_user_periods(
    df: DataFrame, grain: str = "M", *agg_exprs: Column
) -> DataFrame:
    """Aggregate purchases to one row per user and active period; ``active_in`` is the period's first day."""
    keys = [
        F.col("user_id"),
        period_start("transaction_date", grain).alias("active_in"),
    ]
    return (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )


def monthly_user_spend(df: DataFrame) -> DataFrame:
    """Sum the unrounded ``total_amount`` per user and month, as input for both segments and cohorts."""
    return aggregate_user_periods(df, "M", F.sum("total_amount").alias("total_amount"))


def with_cohort(user_periods: DataFrame, grain: str = "M") -> DataFrame:
    """Add each user's ``cohort`` and the ``period`` offset from it to the output of ``aggregate_user_periods``."""
    cohort_df = user_periods.withColumn(
        "cohort", F.min("active_in").over(Window.partitionBy("user_id"))
    )
    return cohort_df.withColumn("period", periods_between("cohort", "active_in", grain))


def with_first_purchase(df: DataFrame) -> DataFrame:
    """Add the user's first purchase timestamp to each of their purchase lines."""
    first_purchases = df.groupBy("user_id").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.count("*").alias("row_count"),
    )
    return skew_aware_join(df, first_purchases, ["user_id"])


def assign_cohorts(df: DataFrame, grain: str = "M") -> DataFrame:
    """Add ``first_purchase``, ``cohort`` and ``period`` to every purchase line."""
    return with_first_purchase(df).withColumns(
        {
            "cohort": period_start("first_purchase", grain),
            "period": periods_between("first_purchase", "transaction_date", grain),
        }
    )


def purchase_counts(df: DataFrame, grain: str = "M") -> DataFrame:
    """Count purchase lines per user and active period."""
    counts = aggregate_user_periods(df, grain, F.count("*").alias("purchase_count"))
    return with_cohort(counts, grain).select(
        "cohort", "period", "user_id", "purchase_count"
    )


def cohort_sizes(df: DataFrame, grain: str = "M") -> DataFrame:
    """Count the users whose first purchase falls in each period."""
    users = df.groupBy("user_id").agg(
        period_start(F.min("transaction_date"), grain).alias("cohort")
    )
    return users.groupBy("cohort").agg(F.count("*").alias("cohort_size"))


def retained_users(
    user_periods: DataFrame, grain: str = "M", by: Sequence[str] = ()
) -> DataFrame:
    """Count active users per cohort and period from the output of ``aggregate_user_periods``."""
    return (
        with_cohort(user_periods, grain)
        .groupBy(*by, "cohort", "period")
        .agg(F.count("*").alias("retained_users"))
    )


def join_cohort_sizes(retained_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Broadcast join ``cohort_sizes`` (one row per calendar period) to retention counts that may lack period 0."""
    return retained_df.join(F.broadcast(sizes_df), "cohort")


def with_retention_rate(retained_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``cohort_size`` and the percentage retained. All users buy in period 0, so its count is the cohort size."""
    size = F.max(F.when(F.col("period") == 0, F.col("retained_users"))).over(
        Window.partitionBy(*by, "cohort")
    )
    with_size_df = retained_df.withColumn("cohort_size", size)
    return with_size_df.withColumn(
        "retention_rate", percent("retained_users", "cohort_size")
    )


def retention(
    user_periods: DataFrame, grain: str = "M", by: Sequence[str] = ()
) -> DataFrame:
    """Compute retention from the output of ``aggregate_user_periods``. ``by`` columns must be constant per user."""
    return with_retention_rate(retained_users(user_periods, grain, by), by)


def cohort_retention(df: DataFrame, grain: str = "M") -> DataFrame:
    """Compute each cohort's retention rate per period. Periods without buyers are omitted."""
    return retention(aggregate_user_periods(df, grain), grain)


def retention_at_grains(df: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Compute retention at several grains in one pass by counting only each user's first active day per period."""
    user_window = Window.partitionBy("user_id").orderBy("active_in")
    user_days = aggregate_user_periods(df, "D").withColumns(
        {
            "first_day": F.first("active_in").over(user_window),
            "previous_day": F.lag("active_in").over(user_window),
        }
    )
    visits = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("first_day", grain).alias("cohort"),
            period_start("active_in", grain).alias("active_in"),
            period_start("previous_day", grain).alias("previously_in"),
        )
        for grain in grains
    ]
    period = F.coalesce(
        *(
            F.when(F.col("grain") == g, periods_between("cohort", "active_in", g))
            for g in grains
        )
    )
    retained_df = (
        user_days.select(F.inline(F.array(*visits)))
        .filter(~F.col("active_in").eqNullSafe(F.col("previously_in")))
        .groupBy("grain", "cohort", "active_in")
        .agg(F.count("*").alias("retained_users"))
        .select("grain", "cohort", period.alias("period"), "retained_users")
    )
    return with_retention_rate(retained_df, ["grain"])


def retention_by_segment(df: DataFrame) -> DataFrame:
    """Compute monthly retention separately for low, medium and high spenders."""
    return retention(with_segment(monthly_user_spend(df)), by=["segment"])


def retention_by_first_category(df: DataFrame) -> DataFrame:
    """Compute monthly retention by each user's first purchase category, breaking timestamp ties by category name."""
    user_months = aggregate_user_periods(
        df, "M", F.min(F.struct("transaction_date", "item_category")).alias("opening")
    )
    first_category = F.min("opening").over(Window.partitionBy("user_id"))[
        "item_category"
    ]
    return retention(
        user_months.withColumn("first_category", first_category), by=["first_category"]
    )


def collect_active_months(df: DataFrame) -> DataFrame:
    """Collect each user's active ``months`` in a single shuffle. The set size is bounded by the date range."""
    return df.groupBy("user_id").agg(
        F.collect_set(period_start("transaction_date", "M")).alias("months")
    )


def retention_from_active_months(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute monthly retention from the output of ``collect_active_months`` without a second shuffle by user."""
    counts = (
        _explode_active_months(users)
        .groupBy(*by, "cohort", "active_in")
        .agg(F.count("*").alias("retained_users"))
    )
    period = periods_between("cohort", "active_in", "M").alias("period")
    return with_retention_rate(
        counts.select(*by, "cohort", period, "retained_users"), by
    )


def cohort_sketches(df: DataFrame) -> DataFrame:
    """Build a sketch of distinct buyers per monthly ``cohort`` and active month, for storage and rollups."""
    return (
        _explode_active_months(collect_active_months(df))
        .groupBy("cohort", "active_in")
        .agg(distinct_sketch("user_id").alias("user_sketch"))
    )


def approx_retention(sketches: DataFrame, grain: str = "M") -> DataFrame:
    """Estimate retention from ``cohort_sketches``. Unlike distinct counts, sketches roll up to quarters and years."""
    if grain not in ("M", "Q", "Y"):
        raise ValueError(f"Monthly sketches cannot answer the grain {grain!r}")
    cohort = period_start("cohort", grain)
    period = periods_between("cohort", "active_in", grain)
    estimate = estimate_distinct_count(merge_sketches("user_sketch")).alias(
        "retained_users"
    )
    return with_retention_rate(
        sketches.groupBy(cohort.alias("cohort"), period.alias("period")).agg(estimate)
    )


def retention_matrix(user_periods: DataFrame, grain: str = "M") -> DataFrame:
    """Build a gap-filled retention triangle from ``aggregate_user_periods``, up to the latest period in the data.

    ``remaining_users`` counts users who have not churned: they buy in this period or a later one.
    """
    is_last = F.col("active_in") == F.max("active_in").over(
        Window.partitionBy("user_id")
    )
    counts = checkpoint(
        with_cohort(user_periods.withColumn("is_last", is_last), grain)
        .groupBy("cohort", "period", "active_in")
        .agg(F.count("*").alias("buyers"), F.count_if("is_last").alias("last_seen"))
    )
    [(last_period,)] = counts.agg(F.max("active_in")).collect()
    cohort_window = Window.partitionBy("cohort").orderBy("period")
    cohort_age = periods_between("cohort", F.lit(last_period), grain)
    # Each period with buyers starts a range that also covers the empty periods after it.
    period_ranges = counts.select(
        "cohort",
        "buyers",
        F.col("period").alias("start"),
        F.coalesce(F.lead("period").over(cohort_window) - 1, cohort_age).alias("end"),
        F.first("buyers").over(cohort_window).alias("cohort_size"),
        F.sum("last_seen").over(cohort_window).alias("lost_after"),
        "last_seen",
    )
    has_buyers = F.col("period") == F.col("start")
    churned_users = F.col("lost_after") - F.when(
        has_buyers, F.col("last_seen")
    ).otherwise(0)
    return (
        period_ranges.withColumn("period", F.explode(F.sequence("start", "end")))
        .select(
            "cohort",
            "period",
            "cohort_size",
            F.when(has_buyers, F.col("buyers")).otherwise(0).alias("retained_users"),
            (F.col("cohort_size") - churned_users).alias("remaining_users"),
        )
        .withColumn("retention_rate", percent("retained_users", "cohort_size"))
        .withColumn("remaining_rate", percent("remaining_users", "cohort_size"))
    )


def cohort_lifetime_value(df: DataFrame) -> DataFrame:
    """Compute each monthly cohort's sales per period, cumulative sales and cumulative sales per acquired user."""
    cohort_sales = (
        with_cohort(monthly_user_spend(df))
        .groupBy("cohort", "period")
        .agg(F.count("*").alias("buyers"), F.sum("total_amount").alias("sales"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("period")
    return cohort_sales.select(
        "cohort",
        "period",
        F.first("buyers").over(cohort_window).alias("cohort_size"),
        round_money("sales").alias("period_sales"),
        round_money(F.sum("sales").over(cohort_window)).alias("cumulative_sales"),
    ).withColumn("value_per_user", F.col("cumulative_sales") / F.col("cohort_size"))


def _explode_active_months(users: DataFrame) -> DataFrame:
    return users.withColumn("cohort", F.array_min("months")).withColumn(
        "active_in", F.explode("months")
    )
