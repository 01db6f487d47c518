"""Load, cleanse and analyze e-commerce transactions with Apache Spark."""

from tillroll.operators.cleansing import CleansingRules, cleanse
from tillroll.operators.cohorts import cohort_retention
from tillroll.operators.outliers import OutlierBounds, remove_outliers
from tillroll.operators.sales import (
    daily_sales,
    top_categories,
    user_spend,
    with_line_total,
)
from tillroll.operators.segments import customer_segments
from tillroll.plans.backfill import backfill_reports
from tillroll.plans.monthly_run import ResumableRun, run_etl, run_monthly
from tillroll.plans.reports import analyze, publish_reports
from tillroll.session import build_session
from tillroll.sources.csv_export import extract_csv
from tillroll.sources.divided import MonthlyTable
from tillroll.sources.tables import ParquetTable, TableFolder, open_table

__all__ = [
    "CleansingRules",
    "MonthlyTable",
    "OutlierBounds",
    "ParquetTable",
    "ResumableRun",
    "TableFolder",
    "analyze",
    "build_session",
    "backfill_reports",
    "cleanse",
    "cohort_retention",
    "customer_segments",
    "daily_sales",
    "extract_csv",
    "open_table",
    "publish_reports",
    "remove_outliers",
    "run_etl",
    "run_monthly",
    "top_categories",
    "user_spend",
    "with_line_total",
]
