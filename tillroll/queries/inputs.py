"""Shared query inputs, as DataFrames and as equivalent DuckDB common table expressions (CTEs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleansing import cleanse
from tillroll.operators.sales import with_line_total
from tillroll.schema import PURCHASE_COLUMNS
from tillroll.scratch import scratch_path
from tillroll.sources.dataset import read_table
from tillroll.sources.tables import TableFolder


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase history, typed but not cleansed."""
    return read_table(spark, data_dir, "raw_transactions")


def cleansed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed history with a ``total_amount`` column. This is the input to every analysis."""
    return with_line_total(cleanse(history(spark, data_dir)))


def create_scratch_folder(spark: SparkSession) -> TableFolder:
    """Return an empty scratch folder for one query's tables."""
    return TableFolder(spark, scratch_path(spark, "query"))


PURCHASE_SELECT_LIST = ", ".join(PURCHASE_COLUMNS)
IS_COMPLETE = " AND ".join(
    [*(f"{column} IS NOT NULL" for column in PURCHASE_COLUMNS), "NOT isnan(item_price)"]
)
IS_COMPLETE_AND_FINITE = f"{IS_COMPLETE} AND isfinite(item_price)"


def statistics_sql(source: str, column: str) -> str:
    """Build a query for a column's ``mean`` and ``std``. Both are null if any value is null or non-finite."""
    finite_expr = f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"
    return f"""
        SELECT CASE WHEN count({finite_expr}) = count(*) THEN avg({finite_expr}) END AS mean,
               CASE WHEN count({finite_expr}) = count(*) THEN stddev_pop({finite_expr}) END AS std
        FROM {source}"""


def within_threshold_sql(column: str, stats_cte: str, threshold: float = 3) -> str:
    """Build a z-score filter predicate for ``column``, where ``stats_cte`` names a ``statistics_sql`` CTE."""
    return f"abs({column} - (SELECT mean FROM {stats_cte})) <= (SELECT {threshold} * nullif(std, 0) FROM {stats_cte})"


def outlier_ctes_sql(source: str, cte_name: str, threshold: float = 3) -> str:
    """Build CTEs that remove price outliers, then quantity outliers, from ``source``. The last is ``cte_name``."""
    return f"""
    {cte_name}_price AS ({statistics_sql(source, "item_price")}),
    {cte_name}_half AS (SELECT * FROM {source} WHERE {within_threshold_sql("item_price", f"{cte_name}_price", threshold)}),
    {cte_name}_quantity AS ({statistics_sql(f"{cte_name}_half", "quantity")}),
    {cte_name} AS (SELECT * FROM {cte_name}_half WHERE {within_threshold_sql("quantity", f"{cte_name}_quantity", threshold)})"""


def segment_sql(
    spend_expr: str, low_cutoff: str = "low_cut", high_cutoff: str = "high_cut"
) -> str:
    """Build a CASE expression that maps ``spend_expr`` to a spend segment."""
    return f"""CASE WHEN {spend_expr} <= {low_cutoff} THEN 'low_spenders' WHEN {spend_expr} > {high_cutoff} THEN 'high_spenders'
                    ELSE 'medium_spenders' END"""


def cohort_rows_sql(source: str = "sales", unit: str = "month") -> str:
    """Build a query that adds each user's ``first_purchase`` and ``cohort`` and each row's ``period`` to ``source``."""
    start_expr = f"date_trunc('{unit}', transaction_date)"
    period_expr = (
        f"date_diff('day', cohort, {start_expr}) // 7"
        if unit == "week"
        else f"date_diff('{unit}', cohort, {start_expr})"
    )
    return f"""
        SELECT *, date_trunc('{unit}', first_purchase)::DATE AS cohort, {period_expr} AS period
        FROM (SELECT *, min(transaction_date) OVER (PARTITION BY user_id) AS first_purchase FROM {source})"""


def retention_sql(cohort_query: str, dimension: str = "") -> str:
    """Build a retention query over a ``cohort_rows_sql`` query, optionally grouped by an extra ``dimension`` column."""
    group_cols = f"{dimension}, cohort" if dimension else "cohort"
    return f"""
        SELECT {group_cols}, period, retained_users, cohort_size, retained_users / cohort_size * 100 AS retention_rate
        FROM (SELECT {group_cols}, period, count(DISTINCT user_id) AS retained_users FROM ({cohort_query}) GROUP BY ALL)
        JOIN (SELECT {group_cols}, count(DISTINCT user_id) AS cohort_size FROM ({cohort_query}) GROUP BY ALL) USING ({group_cols})"""


def reports_sql(source_query: str) -> str:
    """Build a query that removes outliers and unions all five reports. ``source_query`` must return complete rows."""
    return f"""
    WITH seen AS ({source_query}), {outlier_ctes_sql("seen", "cleansed")},
        sales AS (SELECT *, item_price * quantity AS amount FROM cleansed),
        totals AS (
            SELECT *, quantile_cont(total, 0.33) OVER () AS low_cut, quantile_cont(total, 0.66) OVER () AS high_cut
            FROM (SELECT user_id::VARCHAR AS entry, round(sum(amount), 6) AS total FROM sales GROUP BY 1))
    SELECT 'customer_segments' AS report, entry, total AS report_value, {segment_sql("total")} AS segment FROM totals
    UNION ALL SELECT 'user_spend', entry, total, NULL FROM totals
    UNION ALL SELECT 'daily_sales', transaction_date::DATE::VARCHAR, round(sum(amount), 6), NULL FROM sales GROUP BY 2
    UNION ALL (SELECT 'top_categories', item_category, round(sum(amount), 6), NULL FROM sales
               GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 3)
    UNION ALL SELECT 'cohort_retention', cohort || '/' || period, retention_rate, NULL
              FROM ({retention_sql(cohort_rows_sql())})"""


WITH_SALES = f"""
WITH complete AS (SELECT * FROM raw_transactions WHERE {IS_COMPLETE}),
    {outlier_ctes_sql("complete", "cleansed")},
    sales AS (SELECT *, item_price * quantity AS amount FROM cleansed)"""

WITH_SEGMENTS = f"""{WITH_SALES},
    totals AS (SELECT user_id, round(sum(amount), 6) AS total_amount FROM sales GROUP BY ALL),
    cuts AS (
        SELECT quantile_cont(total_amount, 0.33) AS low_cut, quantile_cont(total_amount, 0.66) AS high_cut FROM totals),
    segments AS (
        SELECT *, (SELECT low_cut FROM cuts) AS low_cut, (SELECT high_cut FROM cuts) AS high_cut FROM totals),
    labelled AS (SELECT *, {segment_sql("total_amount")} AS segment FROM segments)"""

WITHIN_HISTORY_BOUNDS = f"{IS_COMPLETE} AND {within_threshold_sql('item_price', 'cleansed_price')} AND {within_threshold_sql('quantity', 'cleansed_quantity')}"

OUTLIER_REASON_COLUMNS = f"""
    CASE WHEN {within_threshold_sql("item_price", "cleansed_price")} THEN 'quantity_outlier' ELSE 'price_outlier' END AS reason,
    CASE WHEN {within_threshold_sql("item_price", "cleansed_price")}
         THEN (SELECT (quantity - mean) / nullif(std, 0) FROM cleansed_quantity)
         ELSE (SELECT (item_price - mean) / nullif(std, 0) FROM cleansed_price) END AS z_score"""

LATEST_DELIVERIES = """
    SELECT * FROM transaction_feed QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at DESC) = 1"""
