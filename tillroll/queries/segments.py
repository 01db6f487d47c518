"""Customer segmentation by spend over the cleansed history, including its intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import segments
from tillroll.queries.inputs import (
    WITH_SALES,
    WITH_SEGMENTS,
    cleansed_sales,
    segment_sql,
)
from tillroll.scratch import create_small_dataframe


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users as low, medium or high spenders using the exact 0.33 and 0.66 quantiles of total spend."""
    return segments.customer_segments(cleansed_sales(spark, data_dir))


CUSTOMER_SEGMENTS_SQL = (
    f"{WITH_SEGMENTS} SELECT user_id, total_amount, segment FROM labelled"
)


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's segment without the spend column."""
    return customer_segments(spark, data_dir).select("user_id", "segment")


SEGMENT_PROJECTION_SQL = f"{WITH_SEGMENTS} SELECT user_id, segment FROM labelled"


def spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two spend thresholds that separate the segments."""
    thresholds = segments.compute_spend_thresholds(
        segments.user_totals(cleansed_sales(spark, data_dir))
    )
    return create_small_dataframe(
        spark, [thresholds], "low_cut double, high_cut double"
    )


SPEND_QUANTILES_SQL = f"{WITH_SEGMENTS} SELECT * FROM cuts"


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's segment with the total spend and the two thresholds used to assign it."""
    totals_df = segments.user_totals(cleansed_sales(spark, data_dir))
    return segments.assign_segments_by_thresholds(
        totals_df, *segments.compute_spend_thresholds(totals_df)
    )


THRESHOLD_LABEL_SQL = f"{WITH_SEGMENTS} SELECT user_id, total_amount, segment, low_cut, high_cut FROM labelled"


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments using approximate quantiles and include the thresholds in the result."""
    return segments.approx_customer_segments(cleansed_sales(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's thresholds, user count and share of sales."""
    return segments.segment_summary(cleansed_sales(spark, data_dir))


SEGMENT_SUMMARY_SQL = f"""{WITH_SEGMENTS}
SELECT segment,
       CASE segment WHEN 'medium_spenders' THEN low_cut WHEN 'high_spenders' THEN high_cut END AS lower_cut,
       CASE segment WHEN 'low_spenders' THEN low_cut WHEN 'medium_spenders' THEN high_cut END AS upper_cut,
       count(*) AS user_count, round(sum(total_amount), 6) AS total_amount, avg(total_amount) AS mean_spend,
       min(total_amount) AS min_spend, max(total_amount) AS max_spend,
       round(sum(total_amount), 6) / (SELECT nullif(round(sum(total_amount), 6), 0) FROM totals) * 100 AS sales_pct
FROM labelled GROUP BY segment, low_cut, high_cut"""


def segment_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by spend for each segment."""
    return segments.segment_top_categories(cleansed_sales(spark, data_dir))


SEGMENT_TOP_CATEGORIES_SQL = f"""{WITH_SEGMENTS}
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY total_amount DESC, item_category))::INT AS sales_rank,
       item_category, total_amount, buyers
FROM (SELECT segment, item_category, round(sum(amount), 6) AS total_amount, count(DISTINCT user_id) AS buyers
      FROM sales JOIN labelled USING (user_id) GROUP BY ALL)
QUALIFY sales_rank <= 3"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per quarter-over-quarter segment transition, including transitions to and from inactive."""
    return segments.segment_migration(cleansed_sales(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""{WITH_SALES},
    totals AS (
        SELECT user_id, date_trunc('quarter', transaction_date)::DATE AS quarter_start, round(sum(amount), 6) AS total
        FROM sales GROUP BY ALL),
    cuts AS (
        SELECT quarter_start, quantile_cont(total, 0.33) AS low_cut, quantile_cont(total, 0.66) AS high_cut
        FROM totals GROUP BY ALL),
    this AS (
        SELECT user_id, quarter_start, {segment_sql("total")} AS segment FROM totals JOIN cuts USING (quarter_start)),
    before AS (SELECT user_id, (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, segment FROM this)
SELECT quarter_start, coalesce(before.segment, 'inactive') AS from_segment,
       coalesce(this.segment, 'inactive') AS to_segment, count(*) AS user_count
FROM this FULL JOIN before USING (user_id, quarter_start)
WHERE quarter_start > (SELECT min(quarter_start) FROM cuts) AND quarter_start <= (SELECT max(quarter_start) FROM cuts)
GROUP BY ALL"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user from 1 to 3 on recency, frequency and monetary value (RFM)."""
    return segments.rfm_scores(cleansed_sales(spark, data_dir))


def _rfm_score_sql(metric: str) -> str:
    threshold_checks = (
        f"({metric} > (SELECT quantile_cont({metric}, {q}) FROM users))::INT"
        for q in (0.33, 0.66)
    )
    return f"(1 + {' + '.join(threshold_checks)})"


RFM_SCORES_SQL = f"""{WITH_SALES},
    users AS (
        SELECT user_id,
               ((SELECT max(transaction_date)::DATE FROM sales) - max(transaction_date)::DATE)::INT AS recency_days,
               count(DISTINCT transaction_date::DATE) AS purchase_days, round(sum(amount), 6) AS total_amount
        FROM sales GROUP BY user_id)
SELECT *, 4 - {_rfm_score_sql("recency_days")} AS recency_score, {_rfm_score_sql("purchase_days")} AS frequency_score,
       {_rfm_score_sql("total_amount")} AS monetary_score
FROM users"""
