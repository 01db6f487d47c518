"""Streaming queries that each run until all available rows of a table in the data directory are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.inputs import (
    IS_COMPLETE,
    LATEST_DELIVERIES,
    OUTLIER_REASON_COLUMNS,
    IS_COMPLETE_AND_FINITE,
    PURCHASE_SELECT_LIST,
    WITH_SALES,
    WITHIN_HISTORY_BOUNDS,
    create_scratch_folder,
    history,
    retention_sql,
    segment_sql,
    cohort_rows_sql,
)
from tillroll.sources.dataset import stream_table
from tillroll.streaming.job import OutlierScreeningJob
from tillroll.streaming.retention import StreamingRetention
from tillroll.streaming.sales import StreamingDailySales, StreamingTopCategories
from tillroll.streaming.screening import VersionDeduplicator, OutlierAlerts
from tillroll.streaming.segments import StreamingSegments


def _run_feed_stream(job: OutlierScreeningJob, data_dir: str) -> None:
    job.load_history(history(job.spark, data_dir))
    job.run(stream_table(job.spark, data_dir, "transaction_feed"))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales from the feed, including late-arriving purchases and applying corrections."""
    job = StreamingDailySales(spark, create_scratch_folder(spark).path)
    _run_feed_stream(job, data_dir)
    return job.report.read()


STREAM_DAILY_SALES_SQL = f"""{WITH_SALES}
SELECT transaction_date::DATE AS transaction_date, round(sum(item_price * quantity), 6) AS total_sales,
       count(*) AS record_count
FROM ({LATEST_DELIVERIES}) WHERE {WITHIN_HISTORY_BOUNDS} GROUP BY 1"""


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by sales for each week in the feed."""
    job = StreamingTopCategories(spark, create_scratch_folder(spark).path)
    _run_feed_stream(job, data_dir)
    return job.report.read()


STREAM_TOP_CATEGORIES_SQL = f"""{WITH_SALES}
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY total_amount DESC, item_category))::INT AS sales_rank,
       item_category, total_amount
FROM (SELECT date_trunc('week', transaction_date)::DATE AS week_start, item_category,
             round(sum(item_price * quantity), 6) AS total_amount
      FROM ({LATEST_DELIVERIES}) WHERE {WITHIN_HISTORY_BOUNDS} GROUP BY ALL)
QUALIFY sales_rank <= 3"""


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full history, including outliers, and return each user's total spend and segment."""
    job = StreamingSegments(spark, create_scratch_folder(spark).path)
    job.run(stream_table(spark, data_dir, "raw_transactions"))
    return job.segments.read()


STREAM_CUSTOMER_SEGMENTS_SQL = f"""
WITH totals AS (
    SELECT user_id, round(sum(item_price * quantity), 6) AS total_amount FROM raw_transactions
    WHERE {IS_COMPLETE_AND_FINITE} GROUP BY 1)
SELECT user_id, total_amount, {segment_sql("total_amount")} AS segment
FROM (SELECT *, quantile_cont(total_amount, 0.33) OVER () AS low_cut,
             quantile_cont(total_amount, 0.66) OVER () AS high_cut
      FROM totals)"""


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention from the history and update it incrementally from the feed."""
    job = StreamingRetention(spark, create_scratch_folder(spark).path)
    _run_feed_stream(job, data_dir)
    return job.report.read()


STREAM_COHORT_RETENTION_SQL = f"""{WITH_SALES},
    purchases AS (FROM cleansed UNION ALL SELECT {PURCHASE_SELECT_LIST} FROM transaction_feed WHERE {WITHIN_HISTORY_BOUNDS})
{retention_sql(cohort_rows_sql("purchases"))}"""


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one row per record version, preserving corrections."""
    job = VersionDeduplicator(spark, create_scratch_folder(spark).path)
    job.run(stream_table(spark, data_dir, "transaction_feed"))
    return job.versions.read()


STREAM_DROP_DUPLICATES_SQL = (
    f"SELECT DISTINCT record_id, {PURCHASE_SELECT_LIST} FROM transaction_feed"
)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each delivery whose price or quantity is an outlier relative to historical statistics."""
    job = OutlierAlerts(spark, create_scratch_folder(spark).path)
    _run_feed_stream(job, data_dir)
    return job.alerts.read()


STREAM_OUTLIER_ALERTS_SQL = f"""{WITH_SALES}
SELECT record_id, arrived_at, user_id, item_price, quantity, {OUTLIER_REASON_COLUMNS}
FROM transaction_feed WHERE {IS_COMPLETE} AND ({WITHIN_HISTORY_BOUNDS}) IS NOT TRUE"""
