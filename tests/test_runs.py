"""End-to-end tests for standard, resumable and incremental ETL runs."""

from __future__ import annotations

import math
from datetime import date
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.datasets import (
    CSV_HEADER,
    SAMPLE_PURCHASES,
    as_csv,
    line,
    purchases,
    with_amount,
    write_csv_files,
)
from tests.faults import (
    INJECTED_FAILURE_MESSAGE,
    with_failing_task,
    stopped_before_publishing,
)
from tillroll import (
    ResumableRun,
    analyze,
    cleanse,
    run_etl,
    run_monthly,
    with_line_total,
)
from tillroll.plans.incremental_run import run_incremental
from tillroll.plans.reports import REPORT_NAMES
from tillroll.sources.folders import Folder
from tillroll.sources.tables import write_concurrently
from tillroll.streaming.ingest import InboxIngest


def assert_reports_match(spark, report_store, rows):
    for name, expected_df in analyze(
        with_line_total(cleanse(purchases(spark, rows)))
    ).items():
        assert report_store.table(name).read().dtypes == expected_df.dtypes
        assert_same_rows(report_store.table(name).read(), expected_df)


def test_second_run_appends_transactions_and_overwrites_reports(
    spark, folder, tmp_path
):
    target = folder.table("transactions")
    for name, rows in (
        ("january", SAMPLE_PURCHASES),
        ("february", SAMPLE_PURCHASES[:5]),
    ):
        run_monthly(
            spark,
            write_csv_files(tmp_path / name, a=as_csv(rows[:3]), b=as_csv(rows[3:])),
            folder.path,
            target,
        )
    assert_same_rows(
        target.read(), with_amount(SAMPLE_PURCHASES + SAMPLE_PURCHASES[:5])
    )
    assert_reports_match(spark, folder, SAMPLE_PURCHASES[:5])

    files = sorted(folder.table("daily_sales").read().inputFiles())
    days = [
        day
        for path in files
        for day in pq.read_table(path)["transaction_date"].to_pylist()
    ]
    assert days == sorted({row[5].date() for row in SAMPLE_PURCHASES[:5]})


def test_empty_export_creates_empty_tables_with_expected_schema(
    spark, folder, tmp_path
):
    run_monthly(
        spark,
        write_csv_files(tmp_path / "export", a=CSV_HEADER),
        folder.path,
        folder.table("transactions"),
    )
    assert (
        folder.table("transactions").read().dtypes
        == with_line_total(purchases(spark, [])).dtypes
    )
    for name, report_df in analyze(
        with_line_total(purchases(spark, SAMPLE_PURCHASES))
    ).items():
        assert (
            folder.table(name).read().dtypes,
            folder.table(name).read().count(),
        ) == (report_df.dtypes, 0)


def test_unparseable_date_fails_run_before_any_table_is_written(
    spark, folder, tmp_path
):
    export_dir = write_csv_files(
        tmp_path / "export",
        a=as_csv([*SAMPLE_PURCHASES, (*SAMPLE_PURCHASES[0][:5], "31/12/2023")]),
    )
    with pytest.raises(Exception, match="Unreadable transaction_date"):
        run_monthly(spark, export_dir, folder.path, folder.table("transactions"))
    assert not any(
        folder.table(name).exists() for name in (*REPORT_NAMES, "transactions")
    )


@pytest.mark.parametrize("failing", ["top_categories", "transactions"])
def test_failure_before_commit_leaves_target_unchanged(spark, folder, failing):
    target = folder.table("transactions")
    target.append(with_line_total(purchases(spark, SAMPLE_PURCHASES[:1])))
    with stopped_before_publishing(folder.table(failing).path):
        run_etl(purchases(spark, SAMPLE_PURCHASES), folder, target)
    assert_same_rows(target.read(), with_amount(SAMPLE_PURCHASES[:1]))


def test_retry_with_different_input_keeps_reports_consistent_with_target(spark, folder):
    target = folder.table("transactions")
    with stopped_before_publishing(target.path):
        run_etl(
            purchases(spark, SAMPLE_PURCHASES[:5]), folder, target, run_name="2024-03"
        )
    for rows in (SAMPLE_PURCHASES, SAMPLE_PURCHASES[:4]):
        run_etl(purchases(spark, rows), folder, target, run_name="2024-03")
    assert_same_rows(target.read(), with_amount(SAMPLE_PURCHASES))
    assert_reports_match(spark, folder, SAMPLE_PURCHASES)


def test_write_concurrently_commits_nothing_if_any_write_fails(spark, folder):
    df = purchases(spark, SAMPLE_PURCHASES)
    writes = [
        partial(folder.table("good").replace, df),
        partial(folder.table("bad").replace, with_failing_task(df)),
    ]
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_concurrently(spark, writes)
    assert not folder.table("good").exists()


def test_resumed_run_skips_completed_stages_and_writes_exactly_once(
    spark, folder, tmp_path
):
    source = mock.Mock(return_value=purchases(spark, SAMPLE_PURCHASES))
    target = folder.table("transactions")

    def make_run(run_name="2024-03"):
        return ResumableRun(spark, tmp_path / "runs", run_name, source, folder, target)

    assert make_run().run(until="cleanse") == ["extract", "cleanse"]
    with stopped_before_publishing(target.path):
        make_run().run()
    assert make_run().finished_stages() == ["extract", "cleanse", "transform"]
    assert not target.exists()

    with mock.patch(
        "tillroll.sources.folders.Folder.make_folder", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            make_run().run()
    assert [make_run().run(), make_run().run()] == [["store"], []]
    assert source.call_count == 1
    assert_same_rows(target.read(), with_amount(SAMPLE_PURCHASES))
    assert_reports_match(spark, folder, SAMPLE_PURCHASES)

    make_run("2024-04").run()
    assert_same_rows(target.read(), with_amount(SAMPLE_PURCHASES * 2))


def interrupt_before_commit(make_run):
    with pytest.raises(InterruptedError):
        make_run(before_commit=mock.Mock(side_effect=InterruptedError)).run()


# Synthetic rows, deliberately corrupted.
INCOMPLETE_ROWS = [
    line(user=None),
    line(category=None),
    line(price=math.nan),
    line(when=None),
]


@pytest.mark.parametrize(
    "complete", [SAMPLE_PURCHASES * 2, []], ids=["repeated", "empty"]
)
def test_resumed_run_validates_and_commits_staged_files(
    spark, folder, tmp_path, complete
):
    source = partial(purchases, spark, complete + INCOMPLETE_ROWS)
    target = folder.table("transactions")
    make_run = partial(
        ResumableRun, spark, tmp_path / "runs", "2024-03", source, folder, target
    )
    interrupt_before_commit(make_run)
    staged_files = {file.name for file in Path(target.path).rglob("*.parquet")}
    interrupt_before_commit(make_run)
    assert not target.exists()

    validated_rows = []
    assert make_run(
        before_commit=lambda df: validated_rows.extend(df.collect())
    ).run() == ["store"]
    assert {file.name for file in Path(target.path).rglob("*.parquet")} == staged_files
    assert_same_rows(validated_rows, with_amount(complete))
    assert_same_rows(target.read(), with_amount(complete))


def test_resumed_run_reuses_only_its_own_complete_set_of_staged_files(
    spark, folder, tmp_path
):
    target = folder.table("transactions")
    make_march_run, make_april_run = (
        partial(
            ResumableRun,
            spark,
            tmp_path / "runs",
            run_name,
            partial(purchases, spark, rows),
            folder,
            target,
        )
        for run_name, rows in (
            ("2024-03", SAMPLE_PURCHASES),
            ("2024-04", SAMPLE_PURCHASES[:5]),
        )
    )
    interrupt_before_commit(make_march_run)
    max(Path(target.path).rglob("*.parquet")).unlink()
    interrupt_before_commit(make_april_run)

    make_march_run().run()
    assert_same_rows(target.read(), with_amount(SAMPLE_PURCHASES))
    make_april_run().run()
    assert_same_rows(
        target.read(), with_amount(SAMPLE_PURCHASES + SAMPLE_PURCHASES[:5])
    )


def test_partially_failed_append_is_rewritten_on_retry(spark, folder, tmp_path):
    df = purchases(spark, SAMPLE_PURCHASES)
    target = folder.table("transactions")
    journal = Folder(spark, tmp_path / "journal")
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        target.append_resumably(with_failing_task(df), "2024-03", journal)
    assert [target.append_resumably(df, "2024-03", journal) for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_rows(target.read(), SAMPLE_PURCHASES)


def test_incremental_run_ingests_only_new_files_but_recomputes_outliers_over_all_rows(
    spark, folder, tmp_path
):
    ingest = InboxIngest(spark, tmp_path / "ingest", keep_rejected=True)
    inbox = write_csv_files(tmp_path / "inbox")
    high_price_row = line(price=900.0, when="2023-06-01")

    def run_and_get_daily_sales():
        run_incremental(inbox, ingest, folder)
        return dict(folder.table("daily_sales").read().collect())

    assert run_and_get_daily_sales() == {}
    write_csv_files(
        tmp_path / "inbox",
        a=as_csv([*SAMPLE_PURCHASES * 3, high_price_row]) + "transfer complete\n",
    )
    assert date(2023, 6, 1) not in run_and_get_daily_sales()

    new_rows = [line(price=800.0 + n) for n in range(8)]
    write_csv_files(tmp_path / "inbox", a=as_csv([line(user=666)]), b=as_csv(new_rows))
    daily_sales = run_and_get_daily_sales()
    assert daily_sales[date(2023, 6, 1)] == 900
    assert run_and_get_daily_sales() == daily_sales
    assert_same_rows(ingest.read(), [*SAMPLE_PURCHASES * 3, high_price_row, *new_rows])
    assert_same_rows(
        ingest.quarantine.read(),
        [(f"file:{inbox}/a.csv", "transfer complete", "bad_shape")],
    )
    assert_reports_match(
        spark, folder, [*SAMPLE_PURCHASES * 3, high_price_row, *new_rows]
    )
