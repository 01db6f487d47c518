"""Stored reports that are updated incrementally, without rescanning the purchase history.

Each report persists the outlier bounds computed from its history and uses them to filter new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount, money_sum
from tillroll.operators.cleansing import (
    DEFAULT_RULES,
    CleansingRules,
    cleanse_with_bounds,
    cleanse_incremental,
)
from tillroll.operators.deliveries import latest_deliveries
from tillroll.operators.extracts import get_distinct_months, filter_to_extract_month
from tillroll.operators.outliers import OutlierBounds
from tillroll.operators.sales import daily_sales, user_spend, with_line_total
from tillroll.sources.tables import TableFolder


class UserSpendReport:
    """Total spend per user, with a ``change_type`` column recording how the last write affected each row."""

    def __init__(self, folder: TableFolder):
        self.table = folder.table("user_spend")
        self._bounds = folder.table("user_spend_bounds")

    def build(
        self, history_df: DataFrame, rules: CleansingRules = DEFAULT_RULES
    ) -> None:
        """Rebuild the report and its outlier bounds from the full history."""
        cleansed_df, bounds = cleanse_with_bounds(history_df, rules)
        self._bounds.replace(bounds.to_frame(history_df.sparkSession))
        self.table.replace(
            user_spend(with_line_total(cleansed_df)).withColumn(
                "change_type", F.lit("inserted")
            )
        )

    def merge(self, deliveries_df: DataFrame, batch: str) -> bool:
        """Add the latest delivery of each record to its user's total, unless ``batch`` was already merged.

        Each user is marked 'inserted', 'updated' or 'unchanged'. A batch must contain all deliveries of its records.
        """
        if self.table.has_load(batch):
            return False
        purchases_df = cleanse_incremental(
            latest_deliveries(deliveries_df),
            OutlierBounds.from_frame(self._bounds.read()),
        )
        new_df = purchases_df.select(
            "user_id", line_amount().alias("total_spent"), F.lit(True).alias("is_new")
        )
        existing_df = self.table.read().select(
            "user_id", "total_spent", F.lit(False).alias("is_new")
        )
        change_type = (
            F.when(F.every("is_new"), "inserted")
            .when(F.bool_or("is_new"), "updated")
            .otherwise("unchanged")
        )
        agg_exprs = [
            money_sum("total_spent").alias("total_spent"),
            change_type.alias("change_type"),
        ]
        return self.table.replace(
            existing_df.unionByName(new_df).groupBy("user_id").agg(*agg_exprs), batch
        )


class DailySalesReport:
    """Total sales per day, partitioned by month so that each month can be refreshed independently."""

    def __init__(self, folder: TableFolder):
        self.table = folder.monthly_table("daily_sales_by_month")
        self._bounds = folder.table("daily_sales_bounds")

    def read(self) -> DataFrame:
        """Read the current report without its partition column."""
        return self.table.read().drop("month_start")

    def build(
        self, history_df: DataFrame, rules: CleansingRules = DEFAULT_RULES
    ) -> None:
        """Build the report for the months in ``history_df`` and persist its outlier bounds."""
        cleansed_df, bounds = cleanse_with_bounds(history_df, rules)
        self._bounds.replace(bounds.to_frame(history_df.sparkSession))
        self.table.replace_months(daily_sales(with_line_total(cleansed_df)))

    def refresh(self, extracts_df: DataFrame) -> DataFrame:
        """Overwrite the extracted months' partitions and return the report with each day's ``previous_total``."""
        previous_df = self.read().withColumnRenamed("total_sales", "previous_total")
        purchases_df = cleanse_incremental(
            filter_to_extract_month(extracts_df),
            OutlierBounds.from_frame(self._bounds.read()),
        )
        self.table.replace_months(
            daily_sales(with_line_total(purchases_df)),
            get_distinct_months(extracts_df, "extract_month"),
        )
        return self.read().join(previous_df, "transaction_date", "left")
