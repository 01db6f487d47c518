"""Time series operators: gap filling, moving averages and anomaly detection.

A series has one row per day or longer period, so at most 366 rows per year regardless of purchase volume. The
windows in this module, unlike all others in the library, therefore need no partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.functions.periods import add_periods, periods_between
from tillroll.operators.outliers import DEFAULT_THRESHOLD


def calendar_window(date_column: str = "transaction_date") -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only on tables with one row per calendar period."""
    return Window.orderBy(date_column)


def fill_gaps(
    series_df: DataFrame, date_column: str = "transaction_date", grain: str = "D"
) -> DataFrame:
    """Add rows for missing periods between the first and the last, with zero in every other column."""
    periods_to_next = periods_between(
        date_column, F.lead(date_column).over(calendar_window(date_column)), grain
    )
    spans_df = series_df.withColumn("span", F.coalesce(periods_to_next, F.lit(1)))
    exploded_df = spans_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    measure_columns = [name for name in series_df.columns if name != date_column]
    return exploded_df.select(
        add_periods(date_column, F.col("step"), grain).alias(date_column),
        *(
            F.when(F.col("step") == 0, F.col(name)).otherwise(0).alias(name)
            for name in measure_columns
        ),
    )


def sales_trend(
    daily_df: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return gap-filled daily sales with trailing averages over ``window_sizes`` days and a running total."""
    window = calendar_window()
    moving_averages = {
        f"avg_{size}_days": F.avg("total_sales").over(window.rowsBetween(1 - size, 0))
        for size in window_sizes
    }
    running_total = round_money(
        F.sum("total_sales").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return fill_gaps(daily_df).withColumns(
        {**moving_averages, "running_total": running_total}
    )


def sales_anomalies(
    daily_df: DataFrame, baseline_days: int = 28, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Flag anomalous days by z-score against the preceding ``baseline_days``. Omit days without a full baseline."""
    baseline_window = calendar_window().rowsBetween(-baseline_days, -1)
    sales = F.col("total_sales")
    has_variance = F.min(sales).over(baseline_window) < F.max(sales).over(
        baseline_window
    )
    baseline_stats = {
        "days_seen": F.count(sales).over(baseline_window),
        "baseline_mean": F.avg(sales).over(baseline_window),
        "baseline_std": F.when(
            has_variance, F.stddev_pop(sales).over(baseline_window)
        ).otherwise(0.0),
    }
    return (
        fill_gaps(daily_df)
        .withColumns(baseline_stats)
        .filter(F.col("days_seen") == baseline_days)
        .drop("days_seen")
        .withColumn(
            "z_score",
            F.try_divide(sales - F.col("baseline_mean"), F.col("baseline_std")),
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.abs("z_score") > threshold, F.lit(False))
        )
    )
