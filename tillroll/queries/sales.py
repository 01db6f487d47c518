"""Sales aggregations over the cleansed history by user, day, category and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, sales, series, spending
from tillroll.queries.inputs import PURCHASE_SELECT_LIST, WITH_SALES, cleansed_sales


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed rows with ``total_amount``, as written to the target table."""
    return cleansed_sales(spark, data_dir)


LINE_TOTAL_SQL = (
    f"{WITH_SALES} SELECT {PURCHASE_SELECT_LIST}, amount AS total_amount FROM sales"
)


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per user."""
    return sales.user_spend(cleansed_sales(spark, data_dir))


USER_SPEND_SQL = f"{WITH_SALES} SELECT user_id, round(sum(amount), 6) AS total_spent FROM sales GROUP BY 1"


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals used by the sales chart. Days without sales are omitted."""
    return sales.daily_sales(cleansed_sales(spark, data_dir))


DAILY_SALES_SQL = f"""{WITH_SALES}
SELECT transaction_date::DATE AS transaction_date, round(sum(amount), 6) AS total_sales FROM sales GROUP BY 1"""


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per category."""
    return sales.category_sales(cleansed_sales(spark, data_dir))


CATEGORY_SALES_SQL = f"{WITH_SALES} SELECT item_category, round(sum(amount), 6) AS total_amount FROM sales GROUP BY 1"


def sort_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories sorted by sales in descending order."""
    return sales.sort_by_sales(category_sales(spark, data_dir))


SORT_BY_SALES_SQL = f"{CATEGORY_SALES_SQL} ORDER BY total_amount DESC, item_category"


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by sales."""
    return sales.top_categories(cleansed_sales(spark, data_dir))


TOP_CATEGORIES_SQL = f"{SORT_BY_SALES_SQL} LIMIT 3"

_WITH_SERIES = f"""
WITH daily AS ({DAILY_SALES_SQL}),
    calendar AS (
        SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
               AS transaction_date
        FROM daily),
    series AS (
        SELECT transaction_date, coalesce(total_sales, 0) AS total_sales
        FROM calendar LEFT JOIN daily USING (transaction_date))"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with 7-day and 28-day moving averages and a running total."""
    return series.sales_trend(daily_sales(spark, data_dir))


DAILY_SALES_TREND_SQL = f"""{_WITH_SERIES}
SELECT *, avg(total_sales) OVER (ORDER BY transaction_date ROWS 6 PRECEDING) AS avg_7_days,
       avg(total_sales) OVER (ORDER BY transaction_date ROWS 27 PRECEDING) AS avg_28_days,
       round(sum(total_sales) OVER (ORDER BY transaction_date), 6) AS running_total
FROM series"""


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in daily sales against a baseline of the preceding 28 days."""
    return series.sales_anomalies(daily_sales(spark, data_dir))


DAILY_SALES_ANOMALIES_SQL = f"""{_WITH_SERIES}
SELECT *, (total_sales - baseline_mean) / nullif(baseline_std, 0) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM (SELECT *, avg(total_sales) OVER earlier AS baseline_mean, stddev_pop(total_sales) OVER earlier AS baseline_std
      FROM series WINDOW earlier AS (ORDER BY transaction_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
      QUALIFY count(*) OVER earlier = 28)"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, units and distinct buyers by month, year and overall, per category and across categories."""
    return sales.sales_rollup(cleansed_sales(spark, data_dir))


SALES_ROLLUP_SQL = f"""{WITH_SALES}
SELECT period_label, item_category, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       round(sum(amount), 6) AS total_amount, count(DISTINCT user_id) AS buyers
FROM (SELECT *, unnest([strftime(transaction_date, '%Y-%m'), strftime(transaction_date, '%Y'), 'all']) AS period_label
      FROM sales)
GROUP BY period_label, ROLLUP (item_category)"""


def monthly_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories within each month, including their sales share and the previous month's total and rank."""
    return sales.monthly_category_ranking(cleansed_sales(spark, data_dir))


MONTHLY_CATEGORY_RANKING_SQL = f"""{WITH_SALES},
    totals AS (
        SELECT date_trunc('month', transaction_date)::DATE AS month_start, item_category,
               round(sum(amount), 6) AS total_amount
        FROM sales GROUP BY ALL),
    ranked AS (
        SELECT *,
            (row_number() OVER (PARTITION BY month_start ORDER BY total_amount DESC, item_category))::INT AS sales_rank,
            total_amount / nullif(round(sum(total_amount) OVER (PARTITION BY month_start), 6), 0) * 100 AS share_pct
        FROM totals)
SELECT this.*, before.total_amount AS previous_amount, before.sales_rank AS previous_rank
FROM ranked this LEFT JOIN ranked before
    ON before.item_category = this.item_category AND before.month_start = this.month_start - INTERVAL 1 MONTH"""


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by sales in each category."""
    return sales.top_items_per_category(cleansed_sales(spark, data_dir))


TOP_ITEMS_PER_CATEGORY_SQL = f"""{WITH_SALES}
SELECT item_category,
       (row_number() OVER (PARTITION BY item_category ORDER BY total_amount DESC, item_id))::INT AS sales_rank,
       item_id, total_amount, units, buyers
FROM (SELECT item_category, item_id, round(sum(amount), 6) AS total_amount, sum(quantity)::BIGINT AS units,
             count(DISTINCT user_id) AS buyers
      FROM sales GROUP BY ALL)
QUALIFY sales_rank <= 3"""


def user_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cumulative spend at each checkout."""
    return spending.user_running_spend(cleansed_sales(spark, data_dir))


USER_RUNNING_SPEND_SQL = f"""{WITH_SALES}
SELECT user_id, transaction_date, row_number() OVER so_far AS checkout_no, round(sum(amount), 6) AS checkout_amount,
       round(sum(sum(amount)) OVER so_far, 6) AS running_spend
FROM sales GROUP BY user_id, transaction_date WINDOW so_far AS (PARTITION BY user_id ORDER BY transaction_date)"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by spend and compute the cumulative share of sales at each rank."""
    return spending.spend_concentration(cleansed_sales(spark, data_dir))


SPEND_CONCENTRATION_SQL = f"""
SELECT *, row_number() OVER so_far AS spend_rank, spend_rank / count(*) OVER () * 100 AS users_pct,
       round(sum(total_spent) OVER so_far, 6) / nullif(round(sum(total_spent) OVER (), 6), 0) * 100 AS sales_pct
FROM ({USER_SPEND_SQL}) WINDOW so_far AS (ORDER BY total_spent DESC, user_id)"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least three checkouts, with their lift."""
    return baskets.items_bought_together(cleansed_sales(spark, data_dir))


ITEMS_BOUGHT_TOGETHER_SQL = f"""{WITH_SALES},
    lines AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS item_count
        FROM (SELECT DISTINCT user_id, transaction_date, item_id FROM sales WHERE quantity > 0))
SELECT *, pair_count * (SELECT count(DISTINCT (user_id, transaction_date)) FROM lines) / (count_a * count_b) AS lift
FROM (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_count,
             a.item_count AS count_a, b.item_count AS count_b
      FROM lines a JOIN lines b USING (user_id, transaction_date) WHERE a.item_id < b.item_id GROUP BY ALL)
WHERE pair_count >= 3"""
