"""Profiling of raw input, to catch data quality issues before they reach the reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.functions.columns import as_column
from tillroll.functions.missing import is_finite, is_present
from tillroll.functions.periods import (
    GRAINS,
    calendar_date,
    month_label,
    period_start,
    seconds_between,
)
from tillroll.functions.text_forms import iso_timestamp
from tillroll.operators.quantiles import exact_quantiles
from tillroll.scratch import checkpoint


def monthly_column_profile(df: DataFrame) -> DataFrame:
    """Count rows, missing values and distinct non-missing values for each month and column.

    Spark expands each row once per distinct aggregate. User and timestamp repeat within a checkout, and the other
    columns repeat per item, so the two column groups are pre-aggregated separately.
    """
    checkout_fields = [
        field for field in df.schema if field.name in ("user_id", "transaction_date")
    ]
    item_fields = [field for field in df.schema if field not in checkout_fields]
    return reduce(
        DataFrame.union,
        (
            _monthly_profile(df, fields)
            for fields in (checkout_fields, item_fields)
            if fields
        ),
    )


def date_text_profile(df: DataFrame) -> DataFrame:
    """Count rows per distinct date string and add its parsed timestamp and period starts (null if unparseable)."""
    parsed_df = (
        df.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.col("transaction_date").alias("date_text"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("parsed_at", iso_timestamp(F.col("date_text")))
    )
    period_starts = {
        f"{GRAINS[grain]}_start": period_start("parsed_at", grain) for grain in "WMQY"
    }
    return parsed_df.withColumns(
        {"calendar_date": calendar_date("parsed_at"), **period_starts}
    )


def approx_price_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Approximate the quantiles of each category's finite prices, with relative rank error at most ``rank_error``."""
    approx_prices = F.percentile_approx(
        "item_price", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    categories_df = (
        df.filter(F.col("item_category").isNotNull() & is_finite("item_price"))
        .groupBy("item_category")
        .agg(F.count("*").alias("row_count"), approx_prices.alias("approx_price"))
        .withColumn("pct", F.lit(list(percentiles)))
    )
    quantiles_df = categories_df.select(
        "item_category", "row_count", F.inline(F.arrays_zip("pct", "approx_price"))
    )
    return quantiles_df.select("item_category", "pct", "row_count", "approx_price")


def late_arrival_report(
    deliveries_df: DataFrame, late_after_seconds: int = 86_400
) -> DataFrame:
    """Summarise the delay in seconds from purchase to each record's first arrival, by arrival date.

    ``closed_month_count`` counts purchases that arrived after their month ended and would change its reports.
    """
    first_arrivals_df = deliveries_df.groupBy("record_id").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.min_by("transaction_date", "arrived_at").alias("bought_at"),
    )
    delays_df = checkpoint(
        first_arrivals_df.filter(F.col("bought_at").isNotNull()).select(
            calendar_date("first_arrival").alias("arrival_date"),
            seconds_between("bought_at", "first_arrival").cast("double").alias("delay"),
            (calendar_date("bought_at") < period_start("first_arrival", "M")).alias(
                "month_closed"
            ),
        )
    )
    daily_df = delays_df.groupBy("arrival_date").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("delay") < 0).alias("early_count"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_count"),
        F.count_if("month_closed").alias("closed_month_count"),
        F.max("delay").alias("max_delay"),
    )
    return daily_df.join(
        exact_quantiles(delays_df, "delay", [0.5], ["arrival_date"]), "arrival_date"
    ).select(
        *daily_df.drop("max_delay").columns,
        F.col("quantiles")[0].alias("median_delay"),
        "max_delay",
    )


def _monthly_profile(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    month = period_start("transaction_date", "M").alias("_month")
    line_count = F.col("_lines")
    counts_df = df.groupBy(month, *(as_column(field.name) for field in fields)).agg(
        F.count("*").alias("_lines")
    )
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.sum(line_count).alias("row_count"),
            F.sum(F.when(is_present(field), 0).otherwise(line_count)).alias(
                "missing_count"
            ),
            F.count_distinct(F.when(is_present(field), as_column(field.name))).alias(
                "distinct_count"
            ),
        )
        for field in fields
    ]
    label = F.coalesce(month_label("_month"), F.lit("undated")).alias("month_label")
    return (
        counts_df.groupBy("_month")
        .agg(F.array(*profiles).alias("profiles"))
        .select(label, F.inline("profiles"))
    )
