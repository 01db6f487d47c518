"""Customer segmentation into low, medium and high spenders, using quantiles of total spend per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import SPEND_SEGMENTS, label_by_thresholds
from tillroll.functions.money import money_sum, percent
from tillroll.functions.periods import add_periods, calendar_date, period_start
from tillroll.operators.quantiles import column_quantiles, exact_quantiles
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sales import sales_rank_order, user_spend
from tillroll.scratch import checkpoint

# Quantiles of total spend that define the segment boundaries.
SEGMENT_FRACTIONS = (0.33, 0.66)
INACTIVE = "inactive"


def user_totals(df: DataFrame) -> DataFrame:
    """Return ``total_amount`` per user, checkpointed so that thresholds and labels use identical values."""
    return checkpoint(user_spend(df, "total_amount"))


def compute_spend_thresholds(
    totals_df: DataFrame, fractions: Sequence[float] = SEGMENT_FRACTIONS
) -> list[float | None]:
    """Compute the exact quantiles of ``user_totals``."""
    return column_quantiles(totals_df, ["total_amount"], fractions)["total_amount"]


def assign_spend_segments(
    totals_df: DataFrame,
    fractions: Sequence[float] = SEGMENT_FRACTIONS,
    labels: Sequence[str] = SPEND_SEGMENTS,
) -> DataFrame:
    """Add ``segment`` to ``user_totals``. A total on a cut goes lower, so equal totals share a segment."""
    return totals_df.withColumn(
        "segment",
        label_by_thresholds(
            "total_amount", compute_spend_thresholds(totals_df, fractions), labels
        ),
    )


def assign_segments_by_thresholds(
    totals_df: DataFrame, low_threshold: float | None, high_threshold: float | None
) -> DataFrame:
    """Add ``segment`` using the given thresholds (e.g. from a previous run), and include them as columns."""
    low = F.lit(low_threshold).cast("double")
    high = F.lit(high_threshold).cast("double")
    segment = label_by_thresholds("total_amount", [low, high])
    return totals_df.withColumns({"segment": segment, "low_cut": low, "high_cut": high})


def customer_segments(
    df: DataFrame,
    fractions: Sequence[float] = SEGMENT_FRACTIONS,
    labels: Sequence[str] = SPEND_SEGMENTS,
) -> DataFrame:
    """Return each user's total spend and segment."""
    return assign_spend_segments(user_totals(df), fractions, labels)


def approx_customer_segments(
    df: DataFrame, relative_error: float = 0.0001
) -> DataFrame:
    """Segment users by approximate quantiles to avoid a sort. ``relative_error`` bounds each threshold's rank error."""
    totals_df = user_totals(df)
    approx_quantiles = F.percentile_approx(
        "total_amount", list(SEGMENT_FRACTIONS), round(1 / relative_error)
    )
    [(thresholds,)] = totals_df.agg(approx_quantiles).collect()
    return assign_segments_by_thresholds(totals_df, *(thresholds or (None, None)))


def segment_summary(df: DataFrame) -> DataFrame:
    """Return each segment's thresholds, user count, spend and share of total sales."""
    totals_df = user_totals(df)
    thresholds = compute_spend_thresholds(totals_df)
    total_sales = totals_df.agg(money_sum()).scalar()
    return (
        totals_df.groupBy(
            label_by_thresholds("total_amount", thresholds).alias("segment"),
            label_by_thresholds("total_amount", thresholds, [None, *thresholds])
            .cast("double")
            .alias("lower_cut"),
            label_by_thresholds("total_amount", thresholds, [*thresholds, None])
            .cast("double")
            .alias("upper_cut"),
        )
        .agg(
            F.count("*").alias("user_count"),
            money_sum().alias("total_amount"),
            (money_sum() / F.count("*")).alias("mean_spend"),
            F.min("total_amount").alias("min_spend"),
            F.max("total_amount").alias("max_spend"),
        )
        .withColumn("sales_pct", percent("total_amount", total_sales))
    )


def with_segment(subtotals_df: DataFrame) -> DataFrame:
    """Add the user's segment to spend subtotals that have a few rows per user, such as one per month."""
    subtotals_df = checkpoint(subtotals_df)
    return subtotals_df.join(
        customer_segments(subtotals_df).select("user_id", "segment"), "user_id"
    )


def segment_top_categories(df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each segment's top categories by spend, with the number of buyers in each."""
    subtotals_df = df.groupBy("user_id", "item_category").agg(
        F.sum("total_amount").alias("total_amount")
    )
    totals_df = (
        with_segment(subtotals_df)
        .groupBy("segment", "item_category")
        .agg(money_sum().alias("total_amount"), F.count("*").alias("buyers"))
    )
    top_categories_df = top_per_group(totals_df, ["segment"], sales_rank_order(), top_n)
    return top_categories_df.select(
        "segment", "sales_rank", "item_category", "total_amount", "buyers"
    )


def segment_migration(df: DataFrame) -> DataFrame:
    """Count users per segment transition between consecutive quarters.

    Thresholds are computed per quarter. A user with no purchases in a quarter is 'inactive' for that quarter.
    """
    quarter = F.col("quarter_start")
    segment = F.col("segment")
    by_quarter = df.groupBy(
        "user_id", period_start("transaction_date", "Q").alias("quarter_start")
    )
    totals_df = checkpoint(by_quarter.agg(money_sum().alias("total_amount")))
    [(first_quarter, last_quarter)] = totals_df.agg(
        F.min(quarter), F.max(quarter)
    ).collect()
    # Safe to broadcast: only four rows per calendar year.
    thresholds_df = F.broadcast(
        exact_quantiles(totals_df, "total_amount", SEGMENT_FRACTIONS, ["quarter_start"])
    )
    label = label_by_thresholds(
        "total_amount", [F.col("quantiles")[0], F.col("quantiles")[1]]
    )

    user_window = Window.partitionBy("user_id").orderBy(quarter)
    was_active = F.lag(quarter).over(user_window) == add_periods(quarter, -1, "Q")
    user_quarters_df = (
        totals_df.join(thresholds_df, "quarter_start")
        .select("user_id", quarter, label.alias("segment"))
        .withColumn(
            "came_from",
            F.when(was_active, F.lag(segment).over(user_window)).otherwise(INACTIVE),
        )
        .withColumn(
            "stays",
            F.lead(quarter).over(user_window).eqNullSafe(add_periods(quarter, 1, "Q")),
        )
    )
    current_transition = _transition_struct(quarter, F.col("came_from"), segment)
    churn_transition = F.when(
        ~F.col("stays"),
        _transition_struct(add_periods(quarter, 1, "Q"), segment, F.lit(INACTIVE)),
    )
    return (
        user_quarters_df.select(F.inline(F.array(current_transition, churn_transition)))
        .filter((quarter > first_quarter) & (quarter <= last_quarter))
        .groupBy(quarter, "from_segment", "to_segment")
        .agg(F.count("*").alias("user_count"))
    )


def _transition_struct(
    quarter: Column, from_segment: Column, to_segment: Column
) -> Column:
    return F.struct(
        quarter.alias("quarter_start"),
        from_segment.alias("from_segment"),
        to_segment.alias("to_segment"),
    )


def rfm_measures(df: DataFrame) -> DataFrame:
    """Return each user's recency in days (as of the latest date in the data), distinct purchase days and spend."""
    day = calendar_date("transaction_date")
    users_df = checkpoint(
        df.groupBy("user_id").agg(
            F.max(day).alias("last_day"),
            F.count_distinct(day).alias("purchase_days"),
            money_sum().alias("total_amount"),
        )
    )
    [(last_day,)] = users_df.agg(F.max("last_day")).collect()
    recency = F.datediff(F.lit(last_day), "last_day").alias("recency_days")
    return users_df.select("user_id", recency, "purchase_days", "total_amount")


def rfm_scores(df: DataFrame) -> DataFrame:
    """Score each user from 1 to 3 on recency, frequency and spend, using the segment quantiles. Higher is better."""
    users_df = rfm_measures(df)
    thresholds = column_quantiles(
        users_df, ["recency_days", "purchase_days", "total_amount"], SEGMENT_FRACTIONS
    )
    return users_df.withColumns(
        {
            "recency_score": label_by_thresholds(
                "recency_days", thresholds["recency_days"], [3, 2, 1]
            ),
            "frequency_score": label_by_thresholds(
                "purchase_days", thresholds["purchase_days"], [1, 2, 3]
            ),
            "monetary_score": label_by_thresholds(
                "total_amount", thresholds["total_amount"], [1, 2, 3]
            ),
        }
    )
