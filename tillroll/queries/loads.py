"""Incremental load queries. Each writes an initial state, applies new data to it, and returns the result."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.periods import period_start
from tillroll.operators.cleansing import cleanse, drop_missing
from tillroll.operators.sales import with_line_total
from tillroll.plans import appends, month_loads
from tillroll.plans.refresh import DailySalesReport, UserSpendReport
from tillroll.queries.inputs import (
    IS_COMPLETE,
    LATEST_DELIVERIES,
    PURCHASE_SELECT_LIST,
    WITH_SALES,
    WITHIN_HISTORY_BOUNDS,
    create_scratch_folder,
    history,
    outlier_ctes_sql,
)
from tillroll.sources.dataset import read_table

_IN_EXTRACTED_MONTH = """
    date_trunc('month', transaction_date) IN (SELECT date_trunc('month', extract_month) FROM monthly_extracts)"""
_EXTRACTED_ROWS = f"""
    SELECT {PURCHASE_SELECT_LIST} FROM monthly_extracts
    WHERE date_trunc('month', transaction_date) = date_trunc('month', extract_month)"""
_RELOADED_ROWS = f"""
    SELECT * FROM (SELECT * FROM raw_transactions WHERE NOT {_IN_EXTRACTED_MONTH} UNION ALL {_EXTRACTED_ROWS})
    WHERE {IS_COMPLETE}"""

SECOND_LOAD_FROM = date(2024, 2, 15)

_log = logging.getLogger(__name__)


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_extracts")


def _split_feed(
    spark: SparkSession, data_dir: str, second_load_from: date
) -> list[DataFrame]:
    feed_df = read_table(spark, data_dir, "transaction_feed")
    in_first_batch = F.col("arrived_at") < F.lit(second_load_from).cast("timestamp_ntz")
    return [feed_df.filter(in_first_batch), feed_df.filter(~in_first_batch)]


def load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into monthly partitions, overwrite the extracted months, and return the landing table."""
    landing_table = create_scratch_folder(spark).monthly_table("landing")
    month_loads.load_history(history(spark, data_dir), landing_table)
    month_loads.load_extracts(_read_extracts(spark, data_dir), landing_table)
    return landing_table.read()


LOAD_MONTH_SQL = f"SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM ({_RELOADED_ROWS})"


def reconcile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched rows between the history and the extracts, per day of the extracted months."""
    return month_loads.reconcile_extracts(
        history(spark, data_dir), _read_extracts(spark, data_dir)
    )


RECONCILE_EXTRACTS_SQL = f"""
WITH held AS (SELECT * FROM raw_transactions WHERE {_IN_EXTRACTED_MONTH}), fresh AS ({_EXTRACTED_ROWS}),
    sides AS (
        SELECT transaction_date, 'held' AS side FROM held
        UNION ALL SELECT transaction_date, 'fresh' FROM fresh
        UNION ALL SELECT transaction_date, 'both' FROM (FROM held INTERSECT ALL FROM fresh))
SELECT *, stored_rows - matched_rows AS only_stored, extract_rows - matched_rows AS only_extract
FROM (SELECT transaction_date::DATE AS transaction_date, count(*) FILTER (side = 'held') AS stored_rows,
             count(*) FILTER (side = 'fresh') AS extract_rows, count(*) FILTER (side = 'both') AS matched_rows
      FROM sides GROUP BY 1)"""


def sync_cleansed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleansed history, sync it with the extracts, and return the applied inserts and deletes."""
    cleansed_table = create_scratch_folder(spark).monthly_table("cleansed")
    cleansed_table.replace_months(cleanse(history(spark, data_dir)))
    reloaded_df, months = month_loads.preview_extract_load(
        history(spark, data_dir), _read_extracts(spark, data_dir)
    )
    return month_loads.sync_cleansed(reloaded_df, cleansed_table, months)


SYNC_CLEANSED_TABLE_SQL = f"""{WITH_SALES}, reloaded AS ({_RELOADED_ROWS}), {outlier_ctes_sql("reloaded", "wanted")}
SELECT {PURCHASE_SELECT_LIST}, 'insert' AS change_type, count(*) AS copies FROM (FROM wanted EXCEPT ALL FROM cleansed) GROUP BY {PURCHASE_SELECT_LIST}
UNION ALL
SELECT {PURCHASE_SELECT_LIST}, 'delete', count(*) FROM (FROM cleansed EXCEPT ALL FROM wanted) GROUP BY {PURCHASE_SELECT_LIST}"""


def append_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history's complete rows, then append and return only the new rows from the overlapping extracts."""
    table = create_scratch_folder(spark).table("transactions")
    table.append(with_line_total(drop_missing(history(spark, data_dir))))
    return appends.append_new_rows(
        _read_extracts(spark, data_dir).drop("extract_month"), table
    )


APPEND_NEW_ROWS_SQL = f"""
SELECT *, item_price * quantity AS total_amount
FROM (SELECT {PURCHASE_SELECT_LIST} FROM monthly_extracts WHERE {IS_COMPLETE} EXCEPT ALL SELECT * FROM raw_transactions)"""


def append_new_records(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Append the feed in two batches, skipping records that already exist, and return the table."""
    table = create_scratch_folder(spark).table("records")
    for batch_df in _split_feed(spark, data_dir, second_load_from):
        appends.append_new_records(batch_df, table)
    return table.read()


APPEND_NEW_RECORDS_SQL = f"""
SELECT *, item_price * quantity AS total_amount FROM transaction_feed WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at) = 1"""


def upsert_corrected_records(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert the feed in two batches, keeping the latest version of each record, and return the table."""
    table = create_scratch_folder(spark).record_table("records")
    for batch_df in _split_feed(spark, data_dir, second_load_from):
        table.merge(batch_df)
    return with_line_total(table.read())


UPSERT_CORRECTED_RECORDS_SQL = f"""
SELECT *, item_price * quantity AS total_amount FROM ({LATEST_DELIVERIES}) WHERE {IS_COMPLETE}"""


def compact_stored_table(
    spark: SparkSession, data_dir: str, target_file_bytes: int = 256 * 2**20
) -> DataFrame:
    """Append the feed in weekly batches, compact before the last batch, replay the first, and return the table."""
    table = create_scratch_folder(spark).monthly_table("transactions")
    feed_df = with_line_total(
        drop_missing(read_table(spark, data_dir, "transaction_feed"))
    )
    weeks = sorted(
        week
        for (week,) in feed_df.select(period_start("arrived_at", "W"))
        .distinct()
        .collect()
    )
    if not weeks:
        table.append(feed_df)
        return table.read()

    def append_week(week: date) -> None:
        start, end = (
            F.lit(day).cast("timestamp_ntz")
            for day in (week, week + timedelta(weeks=1))
        )
        table.append(
            feed_df.filter(
                (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
            ),
            f"week-{week}",
        )

    for week in weeks[:-1]:
        append_week(week)
    if table.exists():
        _log.info(
            "Compacted %s: %s", table.path, table.compact(target_file_bytes).collect()
        )
    append_week(weeks[-1])
    append_week(weeks[0])
    return table.read()


COMPACT_STORED_TABLE_SQL = f"""
SELECT *, item_price * quantity AS total_amount, date_trunc('month', transaction_date)::DATE AS month_start
FROM transaction_feed WHERE {IS_COMPLETE}"""


def merge_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user spend report from the history, merge in the feed's purchases, and return the result."""
    report = UserSpendReport(create_scratch_folder(spark))
    report.build(history(spark, data_dir))
    report.merge(read_table(spark, data_dir, "transaction_feed"), batch="feed")
    return report.table.read()


MERGE_USER_SPEND_SQL = f"""{WITH_SALES},
    before AS (SELECT user_id, round(sum(amount), 6) AS held FROM sales GROUP BY 1),
    added AS (
        SELECT user_id, sum(item_price * quantity) AS more FROM ({LATEST_DELIVERIES})
        WHERE {WITHIN_HISTORY_BOUNDS} GROUP BY 1)
SELECT user_id, round(coalesce(held, 0) + coalesce(more, 0), 6) AS total_spent,
       CASE WHEN held IS NULL THEN 'inserted' WHEN more IS NULL THEN 'unchanged' ELSE 'updated' END AS change_type
FROM before FULL JOIN added USING (user_id)"""


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales report, refresh the extracted months, and return each day's current and previous total."""
    report = DailySalesReport(create_scratch_folder(spark))
    report.build(history(spark, data_dir))
    return report.refresh(_read_extracts(spark, data_dir))


REFRESH_DAILY_SALES_SQL = f"""{WITH_SALES},
    refreshed AS (
        SELECT * FROM cleansed WHERE NOT {_IN_EXTRACTED_MONTH}
        UNION ALL SELECT * FROM ({_EXTRACTED_ROWS}) WHERE {WITHIN_HISTORY_BOUNDS})
SELECT *
FROM (SELECT transaction_date::DATE AS transaction_date, round(sum(item_price * quantity), 6) AS total_sales
      FROM refreshed GROUP BY 1)
LEFT JOIN (SELECT transaction_date::DATE AS transaction_date, round(sum(amount), 6) AS previous_total
           FROM sales GROUP BY 1) USING (transaction_date)"""
