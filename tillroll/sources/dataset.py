"""Schemas and readers for the eight purchase source tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PURCHASE_DDL = (
    "user_id bigint, item_id bigint, item_category string, item_price double, quantity bigint, "
    "transaction_date timestamp_ntz"
)
_LINE_DDL = "file_id bigint, line_no bigint, line string"
_UPLOAD_DDL = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, content string"
)

TABLE_SCHEMAS = {
    "raw_transactions": _PURCHASE_DDL,
    "export_lines": _LINE_DDL,
    "inbox_lines": f"{_LINE_DDL}, arrived_at timestamp_ntz",
    "branch_files": _UPLOAD_DDL,
    "later_branch_files": _UPLOAD_DDL,
    "monthly_extracts": f"extract_month date, {_PURCHASE_DDL}",
    "transaction_feed": f"record_id bigint, arrived_at timestamp_ntz, {_PURCHASE_DDL}",
    "marketplace_transactions": (
        "user_id string, item_id string, item_category string, item_price decimal(12,2), quantity bigint, "
        "transaction_date string, sales_channel string, order_note string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table stored as either a single Parquet file or a directory of files."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table as a streaming DataFrame."""
    # The streaming file source rejects a single file path, but accepts a glob that matches one file.
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )
