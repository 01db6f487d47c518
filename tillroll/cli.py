"""Command-line interface for scheduled jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.cleansing import CleansingRules
from tillroll.operators.outliers import DEFAULT_THRESHOLD
from tillroll.plans import appends, month_loads
from tillroll.plans.backfill import backfill_reports
from tillroll.plans.file_loads import load_uploads
from tillroll.plans.incremental_run import run_incremental
from tillroll.plans.monthly_run import ResumableRun, run_monthly
from tillroll.schema import (
    DELIVERY_SCHEMA,
    EXPORT_SCHEMA,
    PURCHASE_SCHEMA,
    with_string_ids,
)
from tillroll.session import build_session
from tillroll.sources.csv_export import extract_csv, write_csv
from tillroll.sources.database import SqlDatabase
from tillroll.sources.divided import PartitionedTable, MonthlyTable
from tillroll.sources.records import RecordTable
from tillroll.sources.tables import Table, TableFolder, open_table
from tillroll.sources.uploads import read_uploads
from tillroll.streaming.ingest import InboxIngest
from tillroll.streaming.job import OutlierScreeningJob, read_parquet_stream
from tillroll.streaming.retention import StreamingRetention
from tillroll.streaming.sales import StreamingDailySales, StreamingTopCategories
from tillroll.streaming.screening import VersionDeduplicator, OutlierAlerts
from tillroll.streaming.segments import StreamingSegments

_JDBC_CONF_PREFIX = "spark.tillroll.jdbc."
_TABLE_HELP = f"path of a Parquet table, or sql:NAME for a table of the database in {_JDBC_CONF_PREFIX}url"
_STREAMING_JOBS = {
    "daily-sales": (StreamingDailySales, DELIVERY_SCHEMA),
    "top-categories": (StreamingTopCategories, DELIVERY_SCHEMA),
    "segments": (StreamingSegments, PURCHASE_SCHEMA),
    "retention": (StreamingRetention, DELIVERY_SCHEMA),
    "versions": (VersionDeduplicator, DELIVERY_SCHEMA),
    "alerts": (OutlierAlerts, DELIVERY_SCHEMA),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, building a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tillroll").setLevel(logging.INFO)
    options.command(spark or build_session(), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cleanse a CSV export, publish the five reports and append the enriched rows to a table."""
    target = _table(spark, options.table)
    rules = _build_cleansing_rules(options)
    schema = _schema(options, EXPORT_SCHEMA)
    if options.run_name is None:
        run_monthly(spark, options.export, options.reports, target, rules, schema)
        return
    runs_path = options.runs or f"{options.reports}/_runs"
    reports = TableFolder(spark, options.reports)
    read_source = partial(extract_csv, spark, options.export, schema)
    ResumableRun(
        spark, runs_path, options.run_name, read_source, reports, target, rules
    ).run()


def _run_incremental(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new CSV files from an inbox, then rebuild the reports from all ingested data."""
    schema = _schema(options, PURCHASE_SCHEMA)
    ingest = InboxIngest(
        spark, options.folder, schema, keep_rejected=True, require_header=True
    )
    run_incremental(
        options.inbox,
        ingest,
        TableFolder(spark, options.reports),
        _build_cleansing_rules(options),
    )


def _load_month(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite one monthly partition of a landing table from a CSV extract."""
    extract = extract_csv(spark, options.extract, _schema(options, EXPORT_SCHEMA))
    month_loads.load_month(extract, options.month, MonthlyTable(spark, options.landing))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the five reports from a purchases table, as of each past month end."""
    purchases = _table(spark, options.table).read()
    reports = TableFolder(spark, options.reports)
    backfill_reports(
        purchases, reports, options.first, options.last, _build_cleansing_rules(options)
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in a table partitioned by month, and print file and row counts before and after."""
    table = open_table(spark, options.table)
    if not isinstance(table, PartitionedTable):
        raise SystemExit(f"{options.table} is not divided by month")
    print(table.compact(options.file_mb * 2**20).toPandas().to_string(index=False))


def _load_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV files with varying headers. Each file loads in full or not at all, and at most once."""
    uploads = read_uploads(spark, options.uploads)
    job_tables = TableFolder(spark, options.folder)
    load_uploads(
        uploads,
        _table(spark, options.table),
        job_tables.table("refused"),
        job_tables.table("digests"),
        options.run_name,
    )


def _append_records(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append delivered records that are not already in the target table."""
    appends.append_new_records(
        spark.read.parquet(options.deliveries), _table(spark, options.table)
    )


def _upsert_records(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert deliveries into a table that exposes the latest version of each record."""
    RecordTable(spark, options.records).merge(spark.read.parquet(options.deliveries))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the unprocessed Parquet files in a folder."""
    job_class, schema = _STREAMING_JOBS[options.job]
    job = job_class(spark, options.folder)
    if options.history and isinstance(job, OutlierScreeningJob):
        job.load_history(spark.read.parquet(options.history))
    job.run(read_parquet_stream(spark, options.feed, schema))


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a table, such as daily sales for a chart, to a new folder of CSV files with headers."""
    write_csv(_table(spark, options.table).read(), options.to)


def _table(spark: SparkSession, name: str) -> Table | RecordTable:
    if not name.startswith("sql:"):
        return open_table(spark, name)
    # Read connection details from the Spark config to keep passwords off the command line.
    conf_items = spark.conf.getAll.items()
    jdbc_options = {
        key.removeprefix(_JDBC_CONF_PREFIX): value
        for key, value in conf_items
        if key.startswith(_JDBC_CONF_PREFIX)
    }
    if "url" not in jdbc_options:
        raise SystemExit(f"Set {_JDBC_CONF_PREFIX}url to use {name}")
    return SqlDatabase(spark, jdbc_options.pop("url"), jdbc_options).table(
        name.removeprefix("sql:")
    )


def _schema(options: argparse.Namespace, default_schema: StructType) -> StructType:
    return with_string_ids(default_schema) if options.text_ids else default_schema


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_cleansing_rules(options: argparse.Namespace) -> CleansingRules:
    return CleansingRules(
        options.threshold,
        drop_duplicates=options.drop_duplicates,
        date_format=options.date_format,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        for option, help_text in required_options.items():
            command_parser.add_argument(f"--{option}", required=True, help=help_text)
        return command_parser

    csv_help = "folder of headed CSV files"
    parquet_help = "folder of Parquet files"
    reports_help = "folder for the report tables"
    job_folder_help = "folder for the job's own tables"

    run_parser = add_command(
        "run", _run, export=csv_help, reports=reports_help, table=_TABLE_HELP
    )
    run_parser.add_argument(
        "--run-name",
        help="makes the run resumable, and safe to trigger again under this name",
    )
    run_parser.add_argument(
        "--runs",
        help="folder for the stages of named runs (default: _runs in the report folder)",
    )
    incremental_parser = add_command(
        "run-incremental",
        _run_incremental,
        inbox=csv_help,
        folder=job_folder_help,
        reports=reports_help,
    )
    backfill_parser = add_command(
        "backfill", _backfill, table=_TABLE_HELP, reports=reports_help
    )
    backfill_parser.add_argument(
        "--first",
        type=_month,
        default=date.min,
        help="the first month to report, as yyyy-MM",
    )
    backfill_parser.add_argument(
        "--last",
        type=_month,
        default=date.max,
        help="the last month to report, as yyyy-MM",
    )
    for subparser in (run_parser, incremental_parser, backfill_parser):
        subparser.add_argument(
            "--threshold",
            type=float,
            default=DEFAULT_THRESHOLD,
            help="largest z-score to keep",
        )
        subparser.add_argument(
            "--drop-duplicates",
            action="store_true",
            help="keep one of each set of equal rows",
        )
        subparser.add_argument(
            "--date-format",
            help="Spark datetime pattern, if the dates are not ISO 8601",
        )

    load_month_parser = add_command(
        "load-month", _load_month, extract=csv_help, landing="path of the landing table"
    )
    load_month_parser.add_argument(
        "--month", required=True, type=_month, help="the month, as yyyy-MM"
    )
    for subparser in (run_parser, incremental_parser, load_month_parser):
        subparser.add_argument(
            "--text-ids", action="store_true", help="keep user and item ids as text"
        )

    compact_parser = add_command(
        "compact", _compact, table="path of a table that is divided by month"
    )
    compact_parser.add_argument(
        "--file-mb", type=int, default=256, help="size of the files to aim for"
    )
    uploads_parser = add_command(
        "load-uploads",
        _load_uploads,
        uploads=csv_help,
        table=_TABLE_HELP,
        folder=job_folder_help,
    )
    uploads_parser.add_argument(
        "--run-name", help="makes it safe to repeat a load that failed halfway"
    )
    add_command(
        "append-records", _append_records, deliveries=parquet_help, table=_TABLE_HELP
    )
    add_command(
        "upsert-records",
        _upsert_records,
        deliveries=parquet_help,
        records="path of the record table",
    )
    add_command("export", _export, table=_TABLE_HELP, to="folder to create")

    stream_parser = add_command(
        "stream", _stream, feed=parquet_help, folder=job_folder_help
    )
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--history",
        help=f"{parquet_help} with the purchases that set the outlier bounds, on a first run",
    )
    return parser
