"""The analysis stage: builds five reports from the same cleansed purchases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.periods import calendar_date
from tillroll.operators import cohorts, sales, segments
from tillroll.scratch import checkpoint
from tillroll.session import run_concurrently
from tillroll.sources.tables import TableStore, write_concurrently

REPORT_NAMES = (
    "user_spend",
    "daily_sales",
    "top_categories",
    "customer_segments",
    "cohort_retention",
)


def analyze(sales_df: DataFrame) -> dict[str, DataFrame]:
    """Return the five reports, keyed by name, for cleansed purchases with a ``total_amount`` column.

    The purchases are scanned twice rather than five times: a pre-aggregation by user and month feeds spend, segments
    and retention, and another by day and category feeds the other two. Daily sales are sorted by date for charting.
    """
    date_col = calendar_date("transaction_date").alias("transaction_date")
    daily_category_sales_df = sales_df.groupBy(date_col, "item_category").agg(
        F.sum("total_amount").alias("total_amount")
    )
    subtotal_dfs = [cohorts.monthly_user_spend(sales_df), daily_category_sales_df]
    user_month_df, day_category_df = run_concurrently(
        sales_df.sparkSession, checkpoint, subtotal_dfs
    )
    user_totals_df = segments.user_totals(user_month_df)
    return {
        "user_spend": user_totals_df.withColumnRenamed("total_amount", "total_spent"),
        "daily_sales": sales.daily_sales(day_category_df).orderBy("transaction_date"),
        "top_categories": sales.top_categories(day_category_df),
        "customer_segments": segments.assign_spend_segments(user_totals_df),
        "cohort_retention": cohorts.retention(user_month_df).orderBy(
            "cohort", "period"
        ),
    }


def publish_reports(sales_df: DataFrame, store: TableStore) -> None:
    """Overwrite the five report tables. No table changes unless all five writes succeed."""
    writes = [
        partial(store.table(name).replace, report_df)
        for name, report_df in analyze(sales_df).items()
    ]
    write_concurrently(sales_df.sparkSession, writes)
