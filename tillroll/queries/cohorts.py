"""Cohort retention queries over the cleansed history, including intermediate steps and variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import periods
from tillroll.operators import cohorts
from tillroll.queries.inputs import (
    PURCHASE_SELECT_LIST,
    WITH_SALES,
    WITH_SEGMENTS,
    cleansed_sales,
    history,
    retention_sql,
    cohort_rows_sql,
)


def calendar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar date of the purchase to each history row."""
    return history(spark, data_dir).withColumn(
        "calendar_date", periods.calendar_date("transaction_date")
    )


CALENDAR_DATE_SQL = (
    "SELECT *, transaction_date::DATE AS calendar_date FROM raw_transactions"
)


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's timestamp with its period start date at every grain."""
    start_cols = {
        f"{unit}_start": periods.period_start("transaction_date", grain)
        for grain, unit in periods.GRAINS.items()
    }
    return history(spark, data_dir).select("transaction_date").withColumns(start_cols)


PERIOD_START_SQL = f"""
SELECT transaction_date,
       {", ".join(f"date_trunc('{unit}', transaction_date)::DATE AS {unit}_start" for unit in periods.GRAINS.values())}
FROM raw_transactions"""


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's first purchase timestamp to each cleansed row."""
    return cohorts.with_first_purchase(
        cleansed_sales(spark, data_dir).drop("total_amount")
    )


FIRST_PURCHASE_SQL = f"{WITH_SALES} SELECT {PURCHASE_SELECT_LIST}, first_purchase FROM ({cohort_rows_sql()})"


def period_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cleansed row, count the period boundaries crossed since the user's first purchase, at every grain."""
    timestamp_cols = ("first_purchase", "transaction_date")
    offset_cols = {
        f"{unit}s_since": periods.periods_between(*timestamp_cols, grain)
        for grain, unit in periods.GRAINS.items()
    }
    return (
        first_purchase(spark, data_dir)
        .select("user_id", *timestamp_cols)
        .withColumns(offset_cols)
    )


PERIOD_OFFSET_SQL = f"""
SELECT user_id, first_purchase, transaction_date, date_diff('day', first_purchase, transaction_date) AS days_since,
       date_diff('day', date_trunc('week', first_purchase), transaction_date) // 7 AS weeks_since,
       date_diff('month', first_purchase, transaction_date) AS months_since,
       date_diff('quarter', first_purchase, transaction_date) AS quarters_since,
       date_diff('year', first_purchase, transaction_date) AS years_since
FROM ({FIRST_PURCHASE_SQL})"""


def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's first purchase, monthly cohort and months since first purchase to each cleansed row."""
    return cohorts.assign_cohorts(cleansed_sales(spark, data_dir).drop("total_amount"))


COHORT_ASSIGNMENT_SQL = (
    f"{WITH_SALES} SELECT * EXCLUDE (amount) FROM ({cohort_rows_sql()})"
)


def user_period_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items per user and month since first purchase."""
    return cohorts.purchase_counts(cleansed_sales(spark, data_dir))


USER_PERIOD_PURCHASES_SQL = f"""{WITH_SALES}
SELECT cohort, period, user_id, count(*) AS purchase_count FROM ({cohort_rows_sql()}) GROUP BY ALL"""


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the month of their first purchase."""
    return cohorts.cohort_sizes(cleansed_sales(spark, data_dir))


COHORT_SIZES_SQL = f"""{WITH_SALES}
SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM ({cohort_rows_sql()}) GROUP BY ALL"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each monthly cohort that makes a purchase in each subsequent month."""
    return cohorts.cohort_retention(cleansed_sales(spark, data_dir))


COHORT_RETENTION_SQL = f"{WITH_SALES} {retention_sql(cohort_rows_sql())}"


def retained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each cohort who make a purchase in each subsequent month."""
    return cohorts.retained_users(
        cohorts.aggregate_user_periods(cleansed_sales(spark, data_dir))
    )


RETAINED_USERS_SQL = (
    f"SELECT cohort, period, retained_users FROM ({COHORT_RETENTION_SQL})"
)


def cohort_size_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join retained user counts per cohort and month with separately computed cohort sizes."""
    sales_df = cleansed_sales(spark, data_dir)
    return cohorts.join_cohort_sizes(
        cohorts.retained_users(cohorts.aggregate_user_periods(sales_df)),
        cohorts.cohort_sizes(sales_df),
    )


COHORT_SIZE_JOIN_SQL = (
    f"SELECT * EXCLUDE (retention_rate) FROM ({COHORT_RETENTION_SQL})"
)


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded retention percentage per cohort and month."""
    return cohort_retention(spark, data_dir).select(
        "cohort", "period", "retention_rate"
    )


RETENTION_RATE_SQL = (
    f"SELECT cohort, period, retention_rate FROM ({COHORT_RETENTION_SQL})"
)

_OTHER_GRAINS = ("D", "W", "Q", "Y")


def cohort_retention_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention at daily, weekly, quarterly and yearly grains."""
    return cohorts.retention_at_grains(cleansed_sales(spark, data_dir), _OTHER_GRAINS)


COHORT_RETENTION_GRAINS_SQL = WITH_SALES + " UNION ALL ".join(
    f" SELECT '{grain}' AS grain, * FROM ({retention_sql(cohort_rows_sql(unit=periods.GRAINS[grain]))})"
    for grain in _OTHER_GRAINS
)


def fiscal_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    grains: Sequence[str] = ("W-SAT", "Q-JAN", "Y-JUN"),
) -> DataFrame:
    """Compute retention at fiscal grains: by default, weeks ending on Saturday, fiscal quarters and fiscal years."""
    return cohorts.retention_at_grains(cleansed_sales(spark, data_dir), grains)


_FISCAL_OFFSETS = {
    "W-SAT": ("week", "6 DAY"),
    "Q-JAN": ("quarter", "1 MONTH"),
    "Y-JUN": ("year", "6 MONTH"),
}
_SHIFTED_SALES = (
    "(SELECT user_id, transaction_date - INTERVAL {} AS transaction_date FROM sales)"
)
FISCAL_COHORT_RETENTION_SQL = WITH_SALES + " UNION ALL ".join(
    f""" SELECT '{grain}' AS grain, * REPLACE ((cohort + INTERVAL {offset})::DATE AS cohort)
         FROM ({retention_sql(cohort_rows_sql(_SHIFTED_SALES.format(offset), unit))})"""
    for grain, (unit, offset) in _FISCAL_OFFSETS.items()
)


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention quickly, using a single shuffle by user.

    Once each user's active months are collected, counting users is cheaper than sketching, so the counts are exact.
    """
    return cohorts.retention_from_active_months(
        cohorts.collect_active_months(cleansed_sales(spark, data_dir))
    )


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each spend segment (low, medium and high)."""
    return cohorts.retention_by_segment(cleansed_sales(spark, data_dir))


RETENTION_BY_SEGMENT_SQL = f"""{WITH_SEGMENTS}
{retention_sql(cohort_rows_sql("sales JOIN labelled USING (user_id)"), "segment")}"""


def retention_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by first purchase category, to show which categories attract loyal customers."""
    return cohorts.retention_by_first_category(cleansed_sales(spark, data_dir))


RETENTION_BY_FIRST_CATEGORY_SQL = f"""{WITH_SALES},
    opened AS (
        SELECT *, first(item_category) OVER (PARTITION BY user_id ORDER BY transaction_date, item_category)
                  AS first_category
        FROM sales)
{retention_sql(cohort_rows_sql("opened"), "first_category")}"""


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled retention triangle, including counts of users active in each period or any later one."""
    return cohorts.retention_matrix(
        cohorts.aggregate_user_periods(cleansed_sales(spark, data_dir))
    )


RETENTION_MATRIX_SQL = f"""{WITH_SALES},
    users AS (SELECT user_id, cohort, list(DISTINCT period) AS periods FROM ({cohort_rows_sql()}) GROUP BY ALL),
    lifetimes AS (
        SELECT *, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(transaction_date) FROM sales))))
                  AS period
        FROM users)
SELECT *, retained_users / cohort_size * 100 AS retention_rate, remaining_users / cohort_size * 100 AS remaining_rate
FROM (SELECT cohort, period, count(*) AS cohort_size,
             count(*) FILTER (list_contains(periods, period)) AS retained_users,
             count(*) FILTER (list_max(periods) >= period) AS remaining_users
      FROM lifetimes GROUP BY cohort, period)"""


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's sales per period, cumulative sales and cumulative value per acquired user."""
    return cohorts.cohort_lifetime_value(cleansed_sales(spark, data_dir))


COHORT_LIFETIME_VALUE_SQL = f"""{WITH_SALES}, visits AS ({cohort_rows_sql()})
SELECT cohort, period, cohort_size, round(sum(amount), 6) AS period_sales,
       round(sum(sum(amount)) OVER (PARTITION BY cohort ORDER BY period), 6) AS cumulative_sales,
       cumulative_sales / cohort_size AS value_per_user
FROM visits JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort)
GROUP BY cohort, period, cohort_size"""
