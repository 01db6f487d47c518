"""Forecast daily sales per category from a linear trend and day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.functions.periods import calendar_date
from tillroll.scratch import checkpoint

_DAYS_PER_WEEK = 7


def daily_sales_forecast(df: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast each category's sales from a least-squares linear trend with one intercept per weekday.

    All series cover the same date range, and days without sales count as 0. Less than two weeks of history yields no
    forecast. The fit has a closed form: the slope comes from regressing sales on time, both centred by weekday.
    Days without sales add nothing to the sums, so one aggregation fits all categories without gap filling.
    """
    day = calendar_date("transaction_date").alias("day")
    daily_sales = checkpoint(
        df.groupBy("item_category", day).agg(money_sum().cast("double").alias("sales"))
    )
    [(first_day, last_day)] = daily_sales.agg(F.min("day"), F.max("day")).collect()
    num_days = (last_day - first_day).days + 1 if first_day else 0

    def count_weekday_occurrences(time: Column) -> Column:
        """Count how often the weekday of ``time`` occurs in the series."""
        return F.ceil((num_days - time % _DAYS_PER_WEEK) / _DAYS_PER_WEEK)

    def centre_by_weekday(time: Column) -> Column:
        """Return ``time`` minus the mean time of its weekday."""
        return time - (
            time % _DAYS_PER_WEEK
            + _DAYS_PER_WEEK * (count_weekday_occurrences(time) - 1) / 2
        )

    # Each weekday contributes the sum of squares of n centred times spaced one week apart.
    occurrences = [
        len(range(weekday, num_days, _DAYS_PER_WEEK))
        for weekday in range(_DAYS_PER_WEEK)
    ]
    time_sum_sq = sum(_DAYS_PER_WEEK**2 * n * (n * n - 1) / 12 for n in occurrences)

    time, sales = F.col("time"), F.col("sales")
    weekday_sums = F.array(
        *(
            F.sum(F.when(time % _DAYS_PER_WEEK == weekday, sales).otherwise(0))
            for weekday in range(_DAYS_PER_WEEK)
        )
    )
    fits = (
        daily_sales.filter(F.lit(num_days >= 2 * _DAYS_PER_WEEK))
        .withColumn("time", F.datediff("day", F.lit(first_day)))
        .groupBy("item_category")
        .agg(
            (F.sum(centre_by_weekday(time) * sales) / time_sum_sq).alias("slope"),
            weekday_sums.alias("weekday_sums"),
        )
    )
    weekday_mean = F.get(
        "weekday_sums", time % _DAYS_PER_WEEK
    ) / count_weekday_occurrences(time)
    return fits.withColumn(
        "time",
        F.explode(F.sequence(F.lit(num_days), F.lit(num_days + horizon_days - 1))),
    ).select(
        "item_category",
        F.date_add(F.lit(first_day), time).alias("forecast_date"),
        (weekday_mean + F.col("slope") * centre_by_weekday(time)).alias(
            "forecast_sales"
        ),
    )
