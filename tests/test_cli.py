"""Tests for each CLI command."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest

from tests.comparing import assert_same_rows
from tests.datasets import (
    SAMPLE_PURCHASES,
    as_csv,
    deliveries,
    make_delivery,
    line,
    purchases,
    with_amount,
    write_csv_files,
)
from tests.faults import stopped_before_publishing
from tillroll import TableFolder
from tillroll.cli import main

FEED = [make_delivery(1, "2024-01-02"), make_delivery(1, "2024-01-03", price=7.0)]


@pytest.fixture
def command(spark, folder, tmp_path):
    """Return a CLI runner that expands ``{csv}``, ``{feed}``, ``{history}`` and ``{out}`` to test directories."""
    paths = {
        "csv": write_csv_files(tmp_path / "csv", a=as_csv(SAMPLE_PURCHASES)),
        "out": folder.path,
    }
    for name, df in (
        ("feed", deliveries(spark, FEED)),
        ("history", purchases(spark, SAMPLE_PURCHASES)),
    ):
        paths[name] = str(tmp_path / name)
        df.write.parquet(paths[name])
    return lambda command_line: main(
        [arg.format(**paths) for arg in command_line.split()], spark
    )


def test_run_and_export(spark, command, folder):
    command("run --export {csv} --reports {out} --table {out}/stored --drop-duplicates")
    assert_same_rows(folder.table("stored").read(), with_amount(set(SAMPLE_PURCHASES)))
    command("export --table {out}/daily_sales --to {out}/chart")
    assert spark.read.csv(f"{folder.path}/chart", header=True).first().asDict() == {
        "transaction_date": "2024-01-07",
        "total_sales": "100.0",
    }


def test_run_incremental(command, folder):
    command("run-incremental --inbox {csv} --folder {out}/ingest --reports {out}")
    assert folder.table("top_categories").read().first() == ("Games", 100.0)


def test_load_month_and_load_uploads(command, folder):
    command("load-month --extract {csv} --month 2024-03 --landing {out}/landing")
    assert folder.monthly_table("landing").read().collect() == [
        (*SAMPLE_PURCHASES[3], date(2024, 3, 1))
    ]
    for rejected_count in (0, 1):
        command("load-uploads --uploads {csv} --table {out}/stored --folder {out}")
        assert [
            folder.table(name).read().count() for name in ("stored", "refused")
        ] == [len(SAMPLE_PURCHASES), rejected_count]


def test_append_and_upsert_records(command, folder):
    command("append-records --deliveries {feed} --table {out}/first")
    command("upsert-records --deliveries {feed} --records {out}/latest")
    assert_same_rows(folder.table("first").read(), with_amount(FEED[:1]))
    assert_same_rows(folder.record_table("latest").read(), FEED[1:])


def test_stream(spark, command, folder):
    command("stream daily-sales --feed {feed} --folder {out}/daily --history {history}")
    command("stream daily-sales --feed {feed} --folder {out}/daily")
    assert TableFolder(spark, f"{folder.path}/daily").table(
        "report"
    ).read().collect() == [(date(2024, 1, 1), 7.0, 1)]


def test_named_run_resumes_from_checkpoints_stored_with_reports(command, folder):
    command_line = (
        "run --export {csv} --reports {out} --table {out}/stored --run-name 2024-03"
    )
    with stopped_before_publishing(folder.table("stored").path):
        command(command_line)
    # A new process would get a different temp directory, so resuming must not depend on it.
    with mock.patch("tillroll.scratch.shared_folder", side_effect=AssertionError):
        command(command_line)
    assert_same_rows(folder.table("stored").read(), with_amount(SAMPLE_PURCHASES))


def test_export_reads_current_snapshot_of_monthly_and_record_tables(
    spark, command, folder, tmp_path
):
    for month in ("2024-02", "2024-03", "2024-03"):
        command(
            f"load-month --extract {{csv}} --month {month} --landing {{out}}/landing"
        )
    deliveries(spark, [make_delivery(1, "2024-01-04", price=8.0)]).write.parquet(
        str(tmp_path / "more")
    )
    for feed in ("{feed}", tmp_path / "more"):
        command(f"upsert-records --deliveries {feed} --records {{out}}/latest")
    for table, expected_prices in (
        ("landing", ["10.0", "30.0", "5.0"]),
        ("latest", ["8.0"]),
    ):
        command(f"export --table {{out}}/{table} --to {{out}}/{table}-csv")
        exported_df = spark.read.csv(f"{folder.path}/{table}-csv", header=True)
        assert (
            sorted(row.item_price for row in exported_df.collect()) == expected_prices
        )


def test_scheduled_jobs_accept_text_ids(command, folder, tmp_path):
    user_ids = ["017", "17", "17.0", "u17 "]
    csv_dir = write_csv_files(
        tmp_path / "ids",
        a=as_csv(
            line(user_id, "i", "a", n + 1.0, n) for n, user_id in enumerate(user_ids)
        ),
    )
    command(
        f"run --text-ids --export {csv_dir} --reports {{out}}/plain --table {{out}}/stored"
    )
    command(
        f"run --text-ids --export {csv_dir} --reports {{out}}/named --table {{out}}/stored --run-name again"
    )
    command(
        f"run-incremental --text-ids --inbox {csv_dir} --folder {{out}}/ingest --reports {{out}}/incremental"
    )
    command(
        f"load-month --text-ids --extract {csv_dir} --month 2024-01 --landing {{out}}/landing"
    )
    tables = [
        folder.table(f"{run}/user_spend") for run in ("plain", "named", "incremental")
    ]
    for table in (*tables, folder.monthly_table("landing")):
        assert sorted(row.user_id for row in table.read().collect()) == user_ids


def test_compact_and_backfill(spark, command, folder, capsys):
    for _ in range(2):
        folder.monthly_table("landing").append(purchases(spark, SAMPLE_PURCHASES))
    command("compact --table {out}/landing")
    assert capsys.readouterr().out.splitlines()[1].split() == [
        "2024-01-01",
        "2",
        "10",
        "1",
        "10",
    ]
    command("backfill --table {out}/landing --reports {out} --first 2024-02")
    top_category_df = (
        folder.divided_table("top_categories", "run_month")
        .read()
        .filter("item_category = 'Games'")
    )
    assert_same_rows(
        top_category_df, [(date(2024, month, 1), "Games", 200) for month in (2, 3)]
    )
