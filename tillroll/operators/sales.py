"""Sales aggregations by user, day, category and item. All require ``total_amount``, which ``with_line_total`` adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount, money_sum, percent, round_money
from tillroll.functions.periods import (
    add_periods,
    calendar_date,
    month_label,
    period_start,
)
from tillroll.operators.ranking import top_per_group
from tillroll.session import get_shuffle_partitions


def with_line_total(df: DataFrame) -> DataFrame:
    """Add ``total_amount``, the unrounded product of price and quantity. Decimal prices give exact amounts."""
    return df.withColumn("total_amount", line_amount())


def user_spend(df: DataFrame, output_col: str = "total_spent") -> DataFrame:
    """Compute total spend per user, net of returns. The total can be zero or negative."""
    return df.groupBy("user_id").agg(money_sum().alias(output_col))


def daily_sales(df: DataFrame) -> DataFrame:
    """Compute total sales per calendar day. Days without sales are omitted."""
    day = calendar_date("transaction_date").alias("transaction_date")
    return df.groupBy(day).agg(money_sum().alias("total_sales"))


def category_sales(df: DataFrame) -> DataFrame:
    """Compute total sales per category. Grouping is sensitive to case, whitespace and Unicode form."""
    return df.groupBy("item_category").agg(money_sum().alias("total_amount"))


def sales_rank_order(tie_breaker: str = "item_category") -> list[Column]:
    """Return the sort order used by all sales rankings: total descending, then ``tie_breaker`` ascending."""
    return [F.desc("total_amount"), F.asc(tie_breaker)]


def sort_by_sales(category_totals_df: DataFrame) -> DataFrame:
    """Sort category totals in descending order."""
    return category_totals_df.orderBy(*sales_rank_order())


def top_categories(df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` categories with the highest sales."""
    if top_n < 0:
        raise ValueError(f"top_n must not be negative, but is {top_n}")
    return sort_by_sales(category_sales(df)).limit(top_n)


def top_items_per_category(df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the best-selling items in each category, with their sales, units and distinct buyers."""
    totals_df = df.groupBy("item_category", "item_id").agg(
        money_sum().alias("total_amount"),
        F.sum("quantity").alias("units"),
        F.count_distinct("user_id").alias("buyers"),
    )
    top_items_df = top_per_group(
        totals_df, ["item_category"], sales_rank_order("item_id"), top_n
    )
    return top_items_df.select(
        "item_category", "sales_rank", "item_id", "total_amount", "units", "buyers"
    )


def monthly_category_ranking(df: DataFrame) -> DataFrame:
    """Compute each category's monthly sales, rank and share, plus its sales and rank in the previous calendar month."""
    month = period_start("transaction_date", "M").alias("month_start")
    month_window = Window.partitionBy("month_start")
    ranked_df = (
        df.groupBy(month, "item_category")
        .agg(money_sum().alias("total_amount"))
        .withColumn(
            "sales_rank", F.row_number().over(month_window.orderBy(*sales_rank_order()))
        )
        .withColumn(
            "share_pct",
            percent(
                "total_amount", round_money(F.sum("total_amount").over(month_window))
            ),
        )
    )
    category_window = Window.partitionBy("item_category").orderBy("month_start")
    sold_last_month = F.lag("month_start").over(category_window) == add_periods(
        "month_start", -1, "M"
    )
    return ranked_df.withColumns(
        {
            "previous_amount": F.when(
                sold_last_month, F.lag("total_amount").over(category_window)
            ),
            "previous_rank": F.when(
                sold_last_month, F.lag("sales_rank").over(category_window)
            ),
        }
    )


def sales_rollup(df: DataFrame) -> DataFrame:
    """Roll up line counts, units, sales and distinct buyers by month, by year and for 'all' time.

    Each period has one row per category, plus a total row in which ``item_category`` is null.
    """
    month = period_start("transaction_date", "M").alias("month")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("lines", "quantity", "total_amount")
    ]
    subtotals_df = (
        df.withColumn("lines", F.lit(1))
        .groupBy(month, "item_category", "user_id")
        .agg(*sum_exprs)
    )
    # A user has at most one subtotal per month and category. An explicit partition count prevents AQE coalescing.
    by_user_df = subtotals_df.repartition(
        get_shuffle_partitions(df.sparkSession), "user_id"
    )
    # Counting buyers only at their first occurrence in a period makes the distinct counts additive. Spark expands each
    # row once per grouping set, so this reduces the input of that expansion to one row per month and category.
    first_flags = _first_occurrence_flags(
        "category", "user_id", "item_category"
    ) | _first_occurrence_flags("shop", "user_id")
    new_buyer_counts = [
        F.count(F.when(F.col(name), F.col("user_id"))).alias(name)
        for name in first_flags
    ]
    monthly_df = (
        by_user_df.withColumns(first_flags)
        .groupBy("month", "item_category")
        .agg(*sum_exprs, *new_buyer_counts)
    )
    with_year_df = monthly_df.withColumn("year", F.year("month"))
    grouping_sets = [
        [*period, *category]
        for period in (["month"], ["year"], [])
        for category in (["item_category"], [])
    ]
    totals_df = with_year_df.groupingSets(
        grouping_sets, "month", "year", "item_category"
    ).agg(
        F.sum("lines").alias("line_count"),
        F.sum("quantity").alias("units"),
        money_sum().alias("total_amount"),
        F.when(F.grouping("item_category") == 0, _count_distinct_buyers("category"))
        .otherwise(_count_distinct_buyers("shop"))
        .alias("buyers"),
    )
    label = F.coalesce(
        month_label("month"), F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("all")
    )
    return totals_df.select(
        label.alias("period_label"),
        "item_category",
        "line_count",
        "units",
        "total_amount",
        "buyers",
    )


def _first_occurrence_flags(scope: str, *keys: str) -> dict[str, Column]:
    """Build flags marking the first row for ``keys`` in each ``month``, in each year and overall."""
    window = Window.partitionBy(*keys).orderBy("month")
    month = F.col("month")
    is_first = F.row_number().over(window) == 1
    previous_month = F.lag(month).over(window)
    return {
        f"{scope}_month": is_first | ~previous_month.eqNullSafe(month),
        f"{scope}_year": is_first | ~F.year(previous_month).eqNullSafe(F.year(month)),
        f"{scope}_ever": is_first,
    }


def _count_distinct_buyers(scope: str) -> Column:
    """Count distinct buyers by summing the ``_first_occurrence_flags`` counts for the grouping set's period."""
    return (
        F.when(F.grouping("month") == 0, F.sum(f"{scope}_month"))
        .when(F.grouping("year") == 0, F.sum(f"{scope}_year"))
        .otherwise(F.sum(f"{scope}_ever"))
    )
