"""Monthly extracts: single-month snapshots, tagged with the requested ``extract_month``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.periods import add_periods, period_start


def get_distinct_months(df: DataFrame, column: str = "transaction_date") -> list[date]:
    """Return the sorted start dates of the months in ``column``. Collects at most twelve rows per year of data."""
    months_df = df.select(period_start(column, "M")).dropna().distinct()
    return sorted(month for (month,) in months_df.collect())


def is_in_months(months: Iterable[date]) -> Column:
    """Build a predicate for purchases in ``months``. The overall date range is pushed down to enable file skipping."""
    month_starts = sorted({month.replace(day=1) for month in months})
    if not month_starts:
        return F.lit(False)
    timestamp = F.col("transaction_date")
    start = F.lit(month_starts[0])
    end = add_periods(F.lit(month_starts[-1]), 1, "M")
    in_range = (timestamp >= start.cast("timestamp_ntz")) & (
        timestamp < end.cast("timestamp_ntz")
    )
    return in_range & period_start(timestamp, "M").isin(month_starts)


def filter_to_extract_month(extracts_df: DataFrame) -> DataFrame:
    """Keep only the purchases dated within their ``extract_month``, then drop that column."""
    in_extract_month = period_start("transaction_date", "M") == period_start(
        "extract_month", "M"
    )
    return extracts_df.filter(in_extract_month).drop("extract_month")
