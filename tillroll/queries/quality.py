"""Data quality queries that profile, detect and repair issues that standard cleansing misses or only drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import profiling, repairs, suspects
from tillroll.queries.inputs import IS_COMPLETE, IS_COMPLETE_AND_FINITE, history
from tillroll.schema import PURCHASE_COLUMNS
from tillroll.sources.dataset import read_table

_PRICE_OR_NULL = "if(isnan(item_price), NULL, item_price)"


def monthly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and distinct values in the raw history by month and column."""
    return profiling.monthly_column_profile(history(spark, data_dir))


MONTHLY_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'undated') AS month_label, '{name}' AS column_name,
               count(*) AS row_count, count(*) - count({name}) AS missing_count,
               count(DISTINCT {name}) AS distinct_count
        FROM (SELECT * REPLACE ({_PRICE_OR_NULL} AS item_price) FROM raw_transactions) GROUP BY 1"""
    for name in PURCHASE_COLUMNS
)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per category before cleansing, to help choose outlier thresholds."""
    return profiling.approx_price_quantiles(history(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's arrival delays and the number of purchases that arrived after their month closed."""
    return profiling.late_arrival_report(
        read_table(spark, data_dir, "transaction_feed")
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH firsts AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(transaction_date)) / 1e6 AS delay FROM transaction_feed
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at) = 1)
SELECT arrived_at::DATE AS arrival_date, count(*) AS record_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 86400) AS late_count,
       count(*) FILTER (transaction_date < date_trunc('month', arrived_at)) AS closed_month_count,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM firsts WHERE transaction_date IS NOT NULL GROUP BY 1"""


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category, which the global check misses in low-priced categories."""
    return suspects.category_price_outliers(history(spark, data_dir))


CATEGORY_PRICE_OUTLIERS_SQL = f"""
SELECT *, (item_price - avg(item_price) OVER category) / stddev_pop(item_price) OVER category AS z_score
FROM raw_transactions WHERE {IS_COMPLETE_AND_FINITE} WINDOW category AS (PARTITION BY item_category)
QUALIFY min(item_price) OVER category < max(item_price) OVER category AND abs(round(z_score, 6)) > 3"""


def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: prices that differ from the item's median by more than a factor of five."""
    return suspects.item_price_outliers(history(spark, data_dir))


ITEM_PRICE_OUTLIERS_SQL = f"""
SELECT *, item_price / median_price AS price_ratio
FROM (SELECT *, median(item_price) OVER (PARTITION BY item_id) AS median_price FROM raw_transactions WHERE {IS_COMPLETE_AND_FINITE})
WHERE median_price > 0 AND round(price_ratio, 6) NOT BETWEEN 0.2 AND 5"""


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchase lines resubmitted within a minute."""
    return suspects.double_submissions(history(spark, data_dir))


_DUPLICATE_KEY_COLUMNS = "user_id, item_id, item_category, item_price, quantity"
DOUBLE_SUBMISSIONS_SQL = f"""
WITH paused AS (
        SELECT *, transaction_date - INTERVAL 60 SECOND
                  > lag(transaction_date) OVER (PARTITION BY {_DUPLICATE_KEY_COLUMNS} ORDER BY transaction_date) AS starts_burst
        FROM raw_transactions WHERE {IS_COMPLETE}),
    bursts AS (
        SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY {_DUPLICATE_KEY_COLUMNS} ORDER BY transaction_date) AS burst
        FROM paused)
SELECT {_DUPLICATE_KEY_COLUMNS}, min(transaction_date) AS first_at, max(transaction_date) AS last_at, count(*) AS row_count
FROM bursts GROUP BY {_DUPLICATE_KEY_COLUMNS}, burst HAVING count(*) > 1"""


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows missing a category or price, with values imputed from other rows for the same item."""
    return repairs.fill_missing_values(history(spark, data_dir))


FILL_MISSING_VALUES_SQL = f"""
WITH categories AS (
        SELECT item_id, item_category AS usual FROM raw_transactions WHERE item_category IS NOT NULL
        GROUP BY item_id, item_category
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, item_category) = 1),
    prices AS (
        SELECT item_id, median(item_price) AS middle FROM raw_transactions WHERE isfinite(item_price) GROUP BY 1),
    lines AS (SELECT *, item_category AS category, {_PRICE_OR_NULL} AS price FROM raw_transactions)
SELECT user_id, item_id, coalesce(category, usual) AS item_category, coalesce(price, middle) AS item_price,
       quantity, transaction_date, category IS NULL AND usual IS NOT NULL AS category_filled,
       price IS NULL AND middle IS NOT NULL AS price_filled
FROM lines LEFT JOIN categories USING (item_id) LEFT JOIN prices USING (item_id)
WHERE category IS NULL OR price IS NULL"""


def merge_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a category to its canonical label."""
    return repairs.merge_category_spellings(history(spark, data_dir))


MERGE_CATEGORY_SPELLINGS_SQL = r"""
SELECT item_category, row_count,
       first(item_category) OVER (PARTITION BY plain ORDER BY row_count DESC, item_category) AS canonical_category,
       count(*) OVER (PARTITION BY plain) AS spelling_count
FROM (SELECT item_category, count(*) AS row_count,
             trim(regexp_replace(lower(nfc_normalize(item_category)), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS plain
      FROM raw_transactions WHERE item_category IS NOT NULL GROUP BY item_category)"""
