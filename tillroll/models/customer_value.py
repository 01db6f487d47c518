"""Forecast each user's remaining lifetime value from their purchase history and their cohort's retention.

    remaining value = expected active months * expected spend per active month

A cohort's future active months come from the pooled retention curve, scaled by the cohort's observed retention
relative to that curve. They are allocated to its users in proportion to recent activity. A user's monthly spend
is their own average, shrunk towards the cohort median when they have few active months.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.functions.periods import periods_between
from tillroll.operators.cohorts import monthly_user_spend, retention_matrix, with_cohort
from tillroll.scratch import checkpoint

# Half-life of an active month's contribution to a user's recent activity.
_HALF_LIFE_MONTHS = 3
# Expected returning user-months at which a cohort's own retention has the same weight as the pooled curve.
_RETENTION_PRIOR_WEIGHT = 50
# Active months at which a user's own monthly spend has the same weight as their cohort's.
_COHORT_SPEND_PRIOR_WEIGHT = 2
# Upper bound on the month-over-month retention factor when extrapolating beyond the observed curve.
_MAX_DECAY_FACTOR = 0.99


def customer_value_forecast(
    transactions: DataFrame, horizon_months: float = math.inf
) -> DataFrame:
    """Forecast each user's ``remaining_value`` and its two factors over ``horizon_months`` (unbounded by default).

    The last month of ``transactions`` should be complete.
    """
    user_months = checkpoint(with_cohort(monthly_user_spend(transactions)))
    [(last_month,)] = user_months.agg(F.max("active_in")).collect()
    months_ago = periods_between("active_in", F.lit(last_month), "M")
    users = checkpoint(
        user_months.groupBy("user_id", "cohort").agg(
            money_sum().cast("double").alias("total_spent"),
            F.count("*").alias("active_months"),
            F.sum(F.pow(0.5, months_ago / _HALF_LIFE_MONTHS)).alias("activity"),
        )
    )
    # Use the median so that an outlier such as a guest account does not inflate its whole cohort's forecast.
    median_spend = F.percentile_approx(
        F.col("total_spent") / F.col("active_months"), 0.5
    )
    cohorts = (
        users.groupBy("cohort")
        .agg(
            F.sum("activity").alias("cohort_activity"),
            median_spend.alias("cohort_spend"),
        )
        .join(
            _forecast_active_months(retention_matrix(user_months), horizon_months),
            "cohort",
        )
    )
    activity_share = F.col("activity") / F.col("cohort_activity")
    smoothed_spend = (
        F.col("total_spent") + _COHORT_SPEND_PRIOR_WEIGHT * F.col("cohort_spend")
    ) / (F.col("active_months") + _COHORT_SPEND_PRIOR_WEIGHT)
    # There is only one cohort per calendar month, so the table is small enough to broadcast.
    return (
        users.join(F.broadcast(cohorts), "cohort")
        .select(
            "user_id",
            "cohort",
            "total_spent",
            F.least(
                F.col("months_ahead") * activity_share, F.lit(horizon_months)
            ).alias("expected_active_months"),
            F.greatest(smoothed_spend, F.lit(0.0)).alias("expected_monthly_spend"),
        )
        .withColumn(
            "remaining_value",
            F.col("expected_active_months") * F.col("expected_monthly_spend"),
        )
    )


def _forecast_active_months(matrix: DataFrame, horizon_months: float) -> DataFrame:
    """Forecast the future active user-months of each cohort in a ``retention_matrix``."""
    pooled = sorted(
        matrix.groupBy("period")
        .agg(F.sum("retained_users"), F.sum("cohort_size"))
        .collect()
    )
    retained = [row[1] for row in pooled]
    sizes = [row[2] for row in pooled]
    curve, (tail_rate, decay) = [
        count / size for _, count, size in pooled
    ], _fit_retention_tail(retained, sizes)

    def forecast_months_after(age: int) -> float:
        observed = sum(
            rate
            for period, rate in enumerate(curve)
            if age < period <= age + horizon_months
        )
        tail_periods = max(age + horizon_months + 1 - len(curve), 0)
        return observed + tail_rate * (1 - decay**tail_periods) / (1 - decay)

    ages = range(len(pooled))
    expected_past = F.lit([float(sum(curve[1 : age + 1])) for age in ages]).cast(
        "array<double>"
    )
    expected_future = F.lit([float(forecast_months_after(age)) for age in ages]).cast(
        "array<double>"
    )

    size = F.col("cohort_size")
    age = F.max("period").cast("int")
    repeat_months = F.sum("retained_users") - size
    scale = (repeat_months + _RETENTION_PRIOR_WEIGHT) / (
        size * F.get(expected_past, age) + _RETENTION_PRIOR_WEIGHT
    )
    return matrix.groupBy("cohort", size).agg(
        (size * scale * F.get(expected_future, age)).alias("months_ahead")
    )


def _fit_retention_tail(
    retained: Sequence[int], sizes: Sequence[int]
) -> tuple[float, float]:
    """Estimate the retention rate in the first unobserved period and its monthly decay factor from then on.

    The tail decays exponentially at the rate observed between the first and second halves of the curve.
    """
    periods = range(1, len(sizes))
    if len(periods) < 2:
        return (
            retained[1] / sizes[1] * _MAX_DECAY_FACTOR if periods else 0.0
        ), _MAX_DECAY_FACTOR

    def average_over(half: range) -> tuple[float, float]:
        total = sum(sizes[period] for period in half)
        return (
            sum(period * sizes[period] for period in half) / total,
            sum(retained[period] for period in half) / total,
        )

    (t1, rate1), (t2, rate2) = average_over(periods[: len(periods) // 2]), average_over(
        periods[len(periods) // 2 :]
    )
    decay = (
        min(math.pow(rate2 / rate1, 1 / (t2 - t1)), _MAX_DECAY_FACTOR)
        if rate1
        else _MAX_DECAY_FACTOR
    )
    return rate2 * decay ** (len(sizes) - t2), decay
