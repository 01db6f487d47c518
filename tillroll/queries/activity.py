"""User activity queries over the cleansed purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import activity
from tillroll.queries.inputs import WITH_SALES, cleansed_sales, create_scratch_folder


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct user counts for each day and its trailing 7-day and 30-day windows."""
    return activity.rolling_active_users(cleansed_sales(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""{WITH_SALES},
    visits AS (SELECT DISTINCT user_id, transaction_date::DATE AS bought_on FROM sales),
    calendar AS (
        SELECT unnest(generate_series(min(bought_on), max(bought_on), INTERVAL 1 DAY))::DATE AS today FROM visits)
SELECT today AS transaction_date, count(DISTINCT user_id) FILTER (bought_on = today) AS users_1_day,
       count(DISTINCT user_id) FILTER (bought_on > today - 7) AS users_7_days, count(DISTINCT user_id) AS users_30_days
FROM calendar LEFT JOIN visits ON bought_on BETWEEN today - 29 AND today GROUP BY today"""


def monthly_user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and returned users per month, and users who lapsed since the previous month."""
    return activity.monthly_user_lifecycle(cleansed_sales(spark, data_dir))


MONTHLY_USER_LIFECYCLE_SQL = f"""{WITH_SALES},
    this AS (
        SELECT *, month_start = min(month_start) OVER (PARTITION BY user_id) AS is_first
        FROM (SELECT DISTINCT user_id, date_trunc('month', transaction_date)::DATE AS month_start FROM sales)),
    before AS (SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM this),
    calendar AS (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM this)
SELECT month_start, count(is_first) AS active_users, count(*) FILTER (is_first) AS new_users,
       count(is_first) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returned_users,
       count(was_active) FILTER (is_first IS NULL) AS lapsed_users
FROM calendar LEFT JOIN (FROM this FULL JOIN before USING (user_id, month_start)) USING (month_start) GROUP BY 1"""


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of days between purchases for each repeat customer."""
    return activity.repurchase_intervals(cleansed_sales(spark, data_dir))


REPURCHASE_INTERVALS_SQL = f"""{WITH_SALES},
    gaps AS (
        SELECT *, (bought_on - lag(bought_on) OVER (PARTITION BY user_id ORDER BY bought_on))::INT AS gap
        FROM (SELECT DISTINCT user_id, transaction_date::DATE AS bought_on FROM sales))
SELECT user_id, count(*) + 1 AS purchase_days, arg_min(gap, bought_on) AS first_gap, avg(gap) AS mean_gap,
       median(gap) AS median_gap, max(gap) AS max_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY user_id"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day and estimate distinct users for all periods from the sketches alone."""
    sketch_table = create_scratch_folder(spark).table("daily_user_sketches")
    sketch_table.replace(activity.daily_user_sketches(cleansed_sales(spark, data_dir)))
    return activity.approx_active_users(sketch_table.read())
