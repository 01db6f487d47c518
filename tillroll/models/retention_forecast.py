"""Forecast the retention of recent cohorts from the decline of older cohorts (the chain-ladder method)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import percent


def retention_forecast(matrix: DataFrame) -> DataFrame:
    """Forecast the missing cells of the ``retention_matrix`` triangle and return only those cells.

    A period's development factor is the ratio of its retained users to the previous period's, both summed over the
    cohorts that have reached it. Each cohort's latest count is multiplied by the factors of its future periods.
    """
    cohort_window = Window.partitionBy("cohort").orderBy("period")
    factors = (
        matrix.withColumn(
            "retained_before", F.lag("retained_users").over(cohort_window)
        )
        .groupBy("period")
        .agg(
            F.coalesce(
                F.try_divide(F.sum("retained_users"), F.sum("retained_before")),
                F.lit(0.0),
            ).alias("factor")
        )
    )
    latest = matrix.groupBy("cohort", "cohort_size").agg(
        F.max("period").alias("last_period"),
        F.max_by("retained_users", "period").alias("last_count"),
    )
    [(max_period,)] = matrix.agg(F.max("period")).collect()
    horizon = F.lit(max_period).cast("long")
    future_periods = latest.filter(F.col("last_period") < horizon).withColumn(
        "period", F.explode(F.sequence(F.col("last_period") + 1, horizon))
    )
    # The factors are small enough to broadcast: one row per calendar period.
    return (
        future_periods.join(F.broadcast(factors), "period")
        .withColumn(
            "expected_users",
            F.col("last_count") * F.product("factor").over(cohort_window),
        )
        .select("cohort", "period", "cohort_size", "expected_users")
        .withColumn("expected_rate", percent("expected_users", "cohort_size"))
    )
