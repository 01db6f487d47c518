"""Write stages of the ETL job: publishing reports and storing enriched rows."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators.cleansing import drop_missing
from tillroll.operators.sales import with_line_total
from tillroll.plans import reports
from tillroll.plans.backfill import RUN_MONTH_COLUMN, backfill_reports
from tillroll.plans.monthly_run import ResumableRun, run_etl
from tillroll.queries.cleansing import CLEANSE_MARKETPLACE_SQL
from tillroll.queries.inputs import (
    IS_COMPLETE,
    cleansed_sales,
    create_scratch_folder,
    history,
    reports_sql,
)
from tillroll.queries.sales import LINE_TOTAL_SQL
from tillroll.sources.database import SqlDatabase, embedded_database
from tillroll.sources.dataset import read_table

# The key columns and primary metric column of each report.
_REPORT_COLUMNS = {
    "user_spend": (["user_id"], "total_spent"),
    "daily_sales": (["transaction_date"], "total_sales"),
    "top_categories": (["item_category"], "total_amount"),
    "customer_segments": (["user_id"], "total_amount"),
    "cohort_retention": (["cohort", "period"], "retention_rate"),
}


def union_reports(
    report_dfs: Mapping[str, DataFrame], *leading_columns: Column | str
) -> DataFrame:
    """Union the five reports into a common schema, with any ``leading_columns`` first."""
    projected_dfs = [
        report_dfs[name].select(
            *leading_columns,
            F.lit(name).alias("report"),
            F.concat_ws("/", *key_columns).alias("entry"),
            F.col(metric_column).alias("report_value"),
            (F.col("segment") if "segment" in report_dfs[name].columns else F.lit(None))
            .cast("string")
            .alias("segment"),
        )
        for name, (key_columns, metric_column) in _REPORT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, projected_dfs)


def _control_totals(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy("report").agg(
        F.count("*").alias("row_count"), money_sum("report_value").alias("value_sum")
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports as tables, then read them back and return their union."""
    folder = create_scratch_folder(spark)
    reports.publish_reports(cleansed_sales(spark, data_dir), folder)
    return union_reports(
        {name: folder.table(name).read() for name in reports.REPORT_NAMES}
    )


PUBLISH_REPORTS_SQL = reports_sql(f"SELECT * FROM raw_transactions WHERE {IS_COMPLETE}")


def backfill_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five reports as of each past month end, then read them back and return their union."""
    folder = create_scratch_folder(spark)
    backfill_reports(history(spark, data_dir), folder)
    return union_reports(
        {
            name: folder.divided_table(name, RUN_MONTH_COLUMN).read()
            for name in reports.REPORT_NAMES
        },
        RUN_MONTH_COLUMN,
    )


_RUN_INPUT_ROWS = f"SELECT * FROM raw_transactions WHERE {IS_COMPLETE} AND date_trunc('month', transaction_date) <= run_month"
BACKFILL_MONTHLY_REPORTS_SQL = f"""
SELECT *
FROM (SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS run_month FROM raw_transactions WHERE {IS_COMPLETE}),
     LATERAL ({reports_sql(_RUN_INPUT_ROWS)})"""


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports, and return the row count and control total of each stored table."""
    return _control_totals(publish_reports(spark, data_dir))


REPORT_TABLES_SQL = f"""
SELECT report, count(*) AS row_count, round(sum(report_value), 6) AS value_sum
FROM ({PUBLISH_REPORTS_SQL}) GROUP BY report"""


def analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five reports without publishing them, and return the row count and control total of each."""
    return _control_totals(
        union_reports(reports.analyze(cleansed_sales(spark, data_dir)))
    )


ANALYZE_SQL = REPORT_TABLES_SQL


def marketplace_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the marketplace source and return the target table.

    The source has string IDs, decimal prices, string dates and extra columns.
    """
    folder = create_scratch_folder(spark)
    run_etl(
        read_table(spark, data_dir, "marketplace_transactions"),
        folder,
        folder.table("transactions"),
    )
    return folder.table("transactions").read()


MARKETPLACE_ETL_RUN_SQL = f"""
SELECT *, (item_price::DECIMAL(33, 2) * quantity)::DECIMAL(33, 2) AS total_amount FROM ({CLEANSE_MARKETPLACE_SQL})"""


def resume_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop after cleansing, fail before commit, resume to completion, then rerun.

    Returns the target table, which contains exactly the rows of a single uninterrupted run.
    """
    folder = create_scratch_folder(spark)
    read_source = partial(history, spark, data_dir)
    target = folder.table("transactions")
    create_run = partial(
        ResumableRun, spark, f"{folder.path}/runs", "drill", read_source, folder, target
    )
    create_run().run(until="cleanse")
    with suppress(InterruptedError):
        create_run(before_commit=_simulate_interruption).run()
    create_run().run()
    create_run().run()
    return target.read()


def _simulate_interruption(written: DataFrame) -> None:
    raise InterruptedError("Stopped with all rows written and none of them visible")


RESUME_ETL_RUN_SQL = LINE_TOTAL_SQL


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched history to a new Parquet table and read the full table back."""
    table = create_scratch_folder(spark).table("transactions")
    table.append(cleansed_sales(spark, data_dir))
    return table.read()


TABLE_SCAN_SQL = LINE_TOTAL_SQL


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append complete rows from the history, then from the extracts. Overlapping rows are not deduplicated."""
    table = create_scratch_folder(spark).table("transactions")
    for source_df in (
        history(spark, data_dir),
        read_table(spark, data_dir, "monthly_extracts").drop("extract_month"),
    ):
        table.append(with_line_total(drop_missing(source_df)))
    return table.read()


TABLE_APPEND_SQL = f"""
SELECT *, item_price * quantity AS total_amount
FROM (SELECT * FROM raw_transactions UNION ALL SELECT * EXCLUDE (extract_month) FROM monthly_extracts)
WHERE {IS_COMPLETE}"""


def append_to_sql_table(
    spark: SparkSession,
    data_dir: str,
    database: SqlDatabase | None = None,
    split_date: date = date(2024, 1, 1),
) -> DataFrame:
    """Append the enriched extracts to the database table ``transactions`` in two batches and read it back.

    If ``database`` is omitted, a new embedded database is used, which is only accessible from a local session.
    """
    table = (database or embedded_database(spark)).table("transactions")
    enriched_df = with_line_total(
        drop_missing(read_table(spark, data_dir, "monthly_extracts"))
    )
    is_first_batch = F.col("extract_month") < split_date
    table.append(enriched_df.filter(is_first_batch))
    table.append(enriched_df.filter(~is_first_batch))
    return table.read()


APPEND_TO_SQL_TABLE_SQL = f"SELECT *, item_price * quantity AS total_amount FROM monthly_extracts WHERE {IS_COMPLETE}"
