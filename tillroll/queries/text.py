"""Queries over raw text input: inbox lines, uploaded files and mixed-format date strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text_forms import MISSING_MARKERS
from tillroll.operators.cleansing import drop_missing, parse_dates
from tillroll.operators.profiling import date_text_profile
from tillroll.plans.file_loads import load_inbox_lines, load_uploads
from tillroll.queries.inputs import (
    IS_COMPLETE,
    PURCHASE_SELECT_LIST,
    create_scratch_folder,
)
from tillroll.schema import PURCHASE_COLUMNS
from tillroll.sources.dataset import read_table
from tillroll.sources.uploads import infer_upload_schemas, validate_uploads

MISSING_MARKERS_LITERAL = str(list(MISSING_MARKERS))
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DAY = r"\d{4}-\d\d-\d\d"
_TIME = rf"[ T]{_TIME_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?"


def parse_csv_fields_sql(record_expr: str) -> str:
    """Build a SQL expression that splits a CSV record into unquoted fields, or yields null on malformed quoting."""
    return f"""CASE WHEN regexp_full_match({record_expr}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({record_expr} || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def parse_integer_sql(expr: str) -> str:
    """Build a SQL expression that parses an integer, or yields null on invalid input."""
    return rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT)"


def parse_decimal_sql(expr: str) -> str:
    """Build a SQL expression that parses a finite decimal number, or yields null on invalid input."""
    cast_expr = rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"


def parse_iso_date_sql(expr: str) -> str:
    """Build a SQL expression that parses an ISO date as a wall-clock timestamp, or yields null on invalid input."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *{_DAY}({_TIME}(Z|[+-]{_TIME_PATTERN})?)? *')
        AND ltrim({expr}) NOT LIKE '0000%' THEN TRY_CAST(regexp_extract({expr}, '{_DAY}({_TIME})?') AS TIMESTAMP) END"""


def _parse_purchase_sql(header_expr: str) -> str:
    def field_sql(name: str) -> str:
        return f"fields[list_position({header_expr}, '{name}')]"

    return f"""{parse_integer_sql(field_sql("user_id"))} AS user_id, {parse_integer_sql(field_sql("item_id"))} AS item_id,
        {field_sql("item_category")} AS item_category, {parse_decimal_sql(field_sql("item_price"))} AS item_price,
        {parse_integer_sql(field_sql("quantity"))} AS quantity, {parse_iso_date_sql(field_sql("transaction_date"))} AS transaction_date"""


MARKETPLACE_ROWS = f"""
    SELECT * REPLACE ({parse_iso_date_sql("transaction_date")} AS transaction_date) FROM marketplace_transactions
    WHERE {IS_COMPLETE} AND sales_channel IS NOT NULL AND order_note IS NOT NULL"""

WITH_VALIDATED_LINES = f"""
WITH split AS (SELECT *, {parse_csv_fields_sql("line")} AS fields FROM inbox_lines WHERE line_no <> 1 AND line <> ''),
    typed AS (SELECT *, {_parse_purchase_sql(str(list(PURCHASE_COLUMNS)))} FROM split),
    checked AS (
        SELECT *, CASE WHEN fields IS NULL OR len(fields) <> 6 THEN 'bad_shape'
                       WHEN list_has_any(fields, {MISSING_MARKERS_LITERAL}) THEN 'missing_value'
                       WHEN user_id IS NULL OR item_id IS NULL OR item_price IS NULL OR quantity IS NULL
                       THEN 'bad_number'
                       WHEN transaction_date IS NULL THEN 'bad_date' END AS reason
        FROM typed)"""

_UPLOAD_CTES = rf"""
    files AS (
        SELECT file_id, regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', '') AS body,
               regexp_extract_all(body, '(?:[^"\n]|"[^"]*"?)*\n?') AS ended,
               list_filter(list_transform(ended, lambda r: regexp_replace(r, '\r?\n$', '')), lambda r: r <> '') AS lines
        FROM uploads),
    headers AS (SELECT file_id, len(lines) AS line_count, {parse_csv_fields_sql("lines[1]")} AS header FROM files),
    split AS (
        SELECT file_id, header, {parse_csv_fields_sql("record")} AS fields
        FROM (SELECT file_id, unnest(lines[2:]) AS record FROM files) JOIN headers USING (file_id)),
    records AS (
        SELECT *, len(fields) = len(header) AND NOT list_has_any(fields, {MISSING_MARKERS_LITERAL}) AS complete,
               {_parse_purchase_sql("header")}
        FROM split),
    statuses AS (
        SELECT file_id, header, CASE
            WHEN line_count = 0 THEN 'empty'
            WHEN header IS NULL OR file_id IN (SELECT file_id FROM records WHERE fields IS NULL) THEN 'bad_quotes'
            WHEN NOT list_has_all(header, {list(PURCHASE_COLUMNS)}) OR list_unique(header) < len(header)
            THEN 'bad_header'
            WHEN file_id IN (SELECT file_id FROM records r WHERE len(fields) > len(r.header)) THEN 'extra_fields'
            WHEN file_id IN (SELECT file_id FROM records WHERE complete AND NOT ({IS_COMPLETE})) THEN 'bad_value'
            ELSE 'ok' END AS file_status
        FROM headers)"""
_WITH_UPLOADS = f"WITH uploads AS (FROM branch_files), {_UPLOAD_CTES}"
_LOADED_COLUMNS = f"""{PURCHASE_SELECT_LIST}, fields[list_position(header, 'sales_channel')] AS sales_channel,
       fields[list_position(header, 'order_note')] AS order_note, item_price * quantity AS total_amount"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete marketplace rows with dates parsed as timestamps. An unparseable date fails the query."""
    return parse_dates(
        drop_missing(read_table(spark, data_dir, "marketplace_transactions"))
    )


PARSE_TIMESTAMP_SQL = MARKETPLACE_ROWS


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct marketplace date string into a timestamp and calendar periods (null if unparseable)."""
    return date_text_profile(read_table(spark, data_dir, "marketplace_transactions"))


PARSE_TRANSACTION_DATES_SQL = f"""
SELECT *, parsed_at::DATE AS calendar_date,
       date_trunc('week', parsed_at)::DATE AS week_start, date_trunc('month', parsed_at)::DATE AS month_start,
       date_trunc('quarter', parsed_at)::DATE AS quarter_start, date_trunc('year', parsed_at)::DATE AS year_start
FROM (SELECT transaction_date AS date_text, count(*) AS row_count, {parse_iso_date_sql("transaction_date")} AS parsed_at
      FROM marketplace_transactions WHERE transaction_date IS NOT NULL GROUP BY transaction_date)"""


def quarantine_inbox_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid inbox lines and return the quarantined lines with their rejection reasons."""
    folder = create_scratch_folder(spark)
    lines_df = read_table(spark, data_dir, "inbox_lines").drop("arrived_at")
    load_inbox_lines(lines_df, folder.table("accepted"), folder.table("quarantine"))
    return folder.table("quarantine").read()


QUARANTINE_INBOX_LINES_SQL = f"""{WITH_VALIDATED_LINES}
SELECT file_id, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""


def validate_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each uploaded file: ``ok`` or the reason it would be rejected."""
    return validate_uploads(read_table(spark, data_dir, "branch_files"))


VALIDATE_BRANCH_FILES_SQL = f"""{_WITH_UPLOADS}
SELECT file_id, file_status,
       CASE WHEN file_status = 'ok' THEN count(fields) END AS record_count,
       CASE WHEN file_status = 'ok' THEN count(*) FILTER (complete) END AS complete_count
FROM statuses LEFT JOIN records USING (file_id) GROUP BY file_id, file_status"""


def load_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and load valid uploads, record rejected files with a reason, and return the loaded purchases."""
    folder = create_scratch_folder(spark)
    load_uploads(
        read_table(spark, data_dir, "branch_files"),
        folder.table("transactions"),
        folder.table("refused"),
    )
    return folder.table("transactions").read()


LOAD_BRANCH_FILES_SQL = f"""{_WITH_UPLOADS},
    originals AS (
        SELECT file_id FROM branch_files
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY arrived_at, file_id) = 1)
SELECT file_id, {_LOADED_COLUMNS}
FROM records JOIN originals USING (file_id)
WHERE complete AND file_id IN (SELECT file_id FROM statuses WHERE file_status = 'ok')"""


def load_branch_files_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches of uploads, deduplicating files by content across batches, and return the target table."""
    target_table, rejected_table, digest_table = map(
        create_scratch_folder(spark).table, ("transactions", "refused", "digests")
    )
    for batch_no, name in enumerate(("branch_files", "later_branch_files"), start=1):
        load_uploads(
            read_table(spark, data_dir, name),
            target_table,
            rejected_table,
            digest_table,
            name,
            {"batch_no": batch_no},
        )
    return target_table.read()


LOAD_BRANCH_FILES_AGAIN_SQL = f"""
WITH uploads AS (
        SELECT * REPLACE (batch_no || '/' || file_id AS file_id), file_id AS own_id
        FROM (SELECT 1 AS batch_no, * FROM branch_files UNION ALL SELECT 2, * FROM later_branch_files)
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY batch_no, arrived_at, own_id) = 1),
    {_UPLOAD_CTES}
SELECT batch_no, own_id AS file_id, {_LOADED_COLUMNS}
FROM records JOIN uploads USING (file_id)
WHERE complete AND records.file_id IN (SELECT file_id FROM statuses WHERE file_status = 'ok')"""


def infer_branch_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and data types of each well-formed upload to help detect schema drift."""
    return infer_upload_schemas(read_table(spark, data_dir, "branch_files"))


INFER_BRANCH_SCHEMAS_SQL = f"""{_WITH_UPLOADS},
    named AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
        FROM statuses WHERE file_status IN ('ok', 'bad_value')),
    cells AS (
        SELECT named.*, fields IS NOT NULL AS has_record,
               CASE WHEN NOT list_contains({MISSING_MARKERS_LITERAL}, fields[column_no]) THEN fields[column_no] END AS cell
        FROM named LEFT JOIN split USING (file_id))
SELECT file_id, column_no, column_name, count(*) FILTER (has_record AND cell IS NULL) AS missing_count,
       CASE count(cell) WHEN 0 THEN 'empty' WHEN count({parse_integer_sql("cell")}) THEN 'whole'
            WHEN count({parse_decimal_sql("cell")}) THEN 'decimal' WHEN count({parse_iso_date_sql("cell")}) THEN 'date'
            ELSE 'text' END AS inferred_type
FROM cells GROUP BY ALL"""
