"""Tests for the streaming jobs, including out-of-order input, failures between writes and restarts."""

from __future__ import annotations

import math
import os
import random
import struct
import time
from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import (
    CSV_HEADER,
    SAMPLE_PURCHASES,
    as_csv,
    deliveries,
    make_delivery,
    purchases,
    write_csv_files,
)
from tests.faults import stopped_before_publishing
from tillroll import open_table
from tillroll.queries import streams
from tillroll.queries.inputs import history
from tillroll.sources import divided
from tillroll.sources.dataset import TABLE_SCHEMAS
from tillroll.streaming.ingest import InboxIngest
from tillroll.streaming.job import OutlierScreeningJob, read_parquet_stream
from tillroll.streaming.retention import StreamingRetention
from tillroll.streaming.sales import StreamingDailySales, StreamingTopCategories
from tillroll.streaming.screening import VersionDeduplicator, OutlierAlerts
from tillroll.streaming.segments import StreamingSegments

EXPECTED_OUTPUT_BY_JOB = {
    StreamingDailySales: ("report", streams.STREAM_DAILY_SALES_SQL),
    StreamingTopCategories: ("report", streams.STREAM_TOP_CATEGORIES_SQL),
    StreamingSegments: ("segments", streams.STREAM_CUSTOMER_SEGMENTS_SQL),
    StreamingRetention: ("report", streams.STREAM_COHORT_RETENTION_SQL),
    VersionDeduplicator: ("versions", streams.STREAM_DROP_DUPLICATES_SQL),
    OutlierAlerts: ("alerts", streams.STREAM_OUTLIER_ALERTS_SQL),
}


@pytest.mark.parametrize(
    ("kind", "stop_at"),
    [
        (StreamingDailySales, "records"),
        (StreamingDailySales, "totals"),
        (StreamingTopCategories, "report"),
        (StreamingSegments, "spend"),
        (StreamingSegments, "segments"),
        (StreamingRetention, "report"),
        (VersionDeduplicator, "versions"),
        (OutlierAlerts, "passed"),
    ],
)
def test_processes_rows_exactly_once_across_failures_and_replays(
    spark, awkward_data, tmp_path, kind, stop_at
):
    source = "raw_transactions" if kind is StreamingSegments else "transaction_feed"
    table = pq.read_table(Path(awkward_data, f"{source}.parquet"))
    feed_dir = tmp_path / "feed"
    job_dir = tmp_path / "job"
    shuffled_indices = random.Random(2).sample(range(len(table)), len(table))
    feed_dir.mkdir()

    def write_chunks_and_run(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                table.take(shuffled_indices[chunk_id::4]),
                feed_dir / f"{chunk_id}.parquet",
            )
        job = kind(spark, job_dir)
        if isinstance(job, OutlierScreeningJob):
            job.load_history(history(spark, awkward_data))
        job.run(
            read_parquet_stream(
                spark, feed_dir, TABLE_SCHEMAS[source], files_per_batch=1
            )
        )
        return job

    write_chunks_and_run(0)
    with stopped_before_publishing(f"{job_dir}/{stop_at}"):
        write_chunks_and_run(1)
    write_chunks_and_run()
    # Simulate a crash after all writes but before the checkpoint commit, so Spark replays a completed micro-batch.
    for commit in (job_dir / "_checkpoint" / "commits").glob("*1*"):
        commit.unlink()
    job = write_chunks_and_run(2, 3)

    output_table, sql = EXPECTED_OUTPUT_BY_JOB[kind]
    assert_matches_sql(job.folder.table(output_table).read(), sql, awkward_data)


def write_batch_and_run(spark, job, feed_dir, *rows):
    deliveries(spark, rows).write.mode("append").parquet(str(feed_dir))
    job.run(read_parquet_stream(spark, feed_dir))


def test_correction_retracts_previous_version_across_days(spark, tmp_path):
    job = StreamingDailySales(spark, tmp_path / "job")
    feed_dir = tmp_path / "feed"
    job.load_history(purchases(spark, SAMPLE_PURCHASES))
    write_batch_and_run(
        spark,
        job,
        feed_dir,
        make_delivery(1, "2024-01-02"),
        make_delivery(2, "2024-01-02"),
        make_delivery(3, "2024-01-02"),
    )
    assert job.report.read().collect() == [(date(2024, 1, 1), 30.0, 3)]

    backdated = make_delivery(1, "2024-01-03", price=7.0, when="2020-05-05")
    incomplete = make_delivery(2, "2024-01-03", item=None)
    write_batch_and_run(
        spark,
        job,
        feed_dir,
        backdated,
        incomplete,
        make_delivery(3, "2024-01-03", price=5000.0),
    )
    write_batch_and_run(spark, job, feed_dir, make_delivery(2, "2024-01-01"), backdated)
    assert job.report.read().collect() == [(date(2020, 5, 5), 7.0, 1)]


def test_late_purchase_reassigns_user_and_removes_stale_cohort_rows(spark, tmp_path):
    job = StreamingRetention(spark, tmp_path / "job")
    job.load_history(purchases(spark, SAMPLE_PURCHASES))
    write_batch_and_run(
        spark,
        job,
        tmp_path / "feed",
        make_delivery(1, "2024-04-01", user=3, when="2023-12-31"),
    )
    other_cohorts = [
        row for row in job.report.read().collect() if row.cohort != date(2024, 1, 1)
    ]
    assert_same_rows(
        other_cohorts, [(date(2023, 12, 1), period, 1, 1, 100.0) for period in (0, 2)]
    )


def test_micro_batch_cost_does_not_grow_with_table_size(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    job = StreamingDailySales(spark, tmp_path / "job", span=500, buckets=1000)
    scan_stats = []
    job.load_history(purchases(spark, SAMPLE_PURCHASES))
    rows_with_keys = divided.rows_with_keys

    def capture_scan_stats(stored_df, batch_df, key):
        files = [uri.removeprefix("file://") for uri in stored_df.inputFiles()]
        scan_stats.append(
            (sum(pq.read_metadata(path).num_rows for path in files), len(files))
        )
        return rows_with_keys(stored_df, batch_df, key)

    def store_batch(batch_id: int, record_ids, event_time: str) -> None:
        rows = [
            make_delivery(
                n, f"2024-03-01 00:{batch_id:02d}", user=n + 10, when=event_time
            )
            for n in record_ids
        ]
        job.store(job.prepare(deliveries(spark, rows)), batch_id)

    store_batch(0, range(10_000), "2000-01-01")
    with mock.patch.object(divided, "rows_with_keys", capture_scan_stats):
        for batch_id in range(1, 21):
            oldest_ids, new_ids = range(5), range(
                9_900 + 100 * batch_id, 10_000 + 100 * batch_id
            )
            store_batch(batch_id, [*oldest_ids, *new_ids], f"{2000 + batch_id}-01-01")
    assert len(scan_stats) == 20 and all(
        row_count < 1_200 and file_count <= 14 for row_count, file_count in scan_stats
    )

    records_table = open_table(spark, f"{job.folder.path}/records")
    assert (
        max(
            Counter(
                Path(uri).parent.name for uri in records_table.read().inputFiles()
            ).values()
        )
        <= 8
    )
    assert [row.record_count for row in sorted(job.report.read().collect())] == [
        9_995,
        *[100] * 19,
        105,
    ]


def test_micro_batch_with_sparse_user_ids_updates_state_only_for_those_users(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    job = StreamingRetention(spark, tmp_path / "job")
    feed_dir = tmp_path / "feed"
    initial_rows = [
        make_delivery(n, "2000-01-01", user=n + 10, when="2000-01-01")
        for n in range(10_000)
    ]
    job.load_history(
        deliveries(spark, initial_rows)
        .drop("record_id", "arrived_at")
        .unionByName(purchases(spark, SAMPLE_PURCHASES * 500))
    )
    feed_dir.mkdir()
    for batch_num in range(1, 21):
        sparse_ids, new_ids = range(batch_num, 10_000, 2_000), range(
            9_900 + 100 * batch_num, 10_000 + 100 * batch_num
        )
        rows = [
            make_delivery(
                n, "2024-03-01", user=n + 10, when=f"{2000 + batch_num}-01-01"
            )
            for n in [*sparse_ids, *new_ids]
        ]
        pq.write_table(
            deliveries(spark, rows).toArrow(), feed_dir / f"{batch_num}.parquet"
        )

    query = job.start(read_parquet_stream(spark, feed_dir, files_per_batch=1))
    query.awaitTermination()
    later_batches = query.recentProgress[1:]
    assert [batch.numInputRows for batch in later_batches] == [105] * 19
    assert {
        state.numRowsUpdated
        for batch in later_batches
        for state in batch.stateOperators
    } == {105}
    first_cohort_df = job.report.read().filter("year(cohort) = 2000")
    assert [row.retained_users for row in sorted(first_cohort_df.collect())] == [
        10_000,
        *[5] * 20,
    ]


def test_repeat_purchases_count_user_once_per_month_without_growing_state(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    job = StreamingRetention(spark, tmp_path / "job")
    feed_dir = tmp_path / "feed"
    job.load_history(purchases(spark, SAMPLE_PURCHASES))
    feed_dir.mkdir()
    for day in (1, 2, 3):
        rows = [
            make_delivery(n, "2025-06-01", user=99, when=f"2025-05-0{day} 12:{n:02d}")
            for n in range(60)
        ]
        pq.write_table(deliveries(spark, rows).toArrow(), feed_dir / f"{day}.parquet")
    query = job.start(read_parquet_stream(spark, feed_dir, files_per_batch=1))
    query.awaitTermination()
    assert {
        state.numRowsUpdated
        for batch in query.recentProgress[1:]
        for state in batch.stateOperators
    } == {0}
    assert job.report.read().filter("year(cohort) = 2025").collect() == [
        (date(2025, 5, 1), 0, 1, 1, 100.0)
    ]


@pytest.mark.parametrize("require_header", [False, True])
def test_ingest_skips_first_line_and_reports_unexpected_headers(
    spark, tmp_path, configure, require_header
):
    configure("spark.sql.files.maxPartitionBytes", 100)
    record = as_csv(SAMPLE_PURCHASES).splitlines()[1]
    swapped_header = CSV_HEADER.replace("user_id,item_id", "item_id,user_id")
    headers = {
        "usual": f"\N{BYTE ORDER MARK}{CSV_HEADER}\r",
        "parseable": record,
        "swapped": swapped_header,
        "blank": "",
    }
    ingest = InboxIngest(
        spark, tmp_path / "job", keep_rejected=True, require_header=require_header
    )
    ingest.run(
        ingest.watch(
            write_csv_files(
                tmp_path / "in",
                **{
                    name: as_csv(SAMPLE_PURCHASES, header)
                    for name, header in headers.items()
                },
            )
        )
    )
    assert_same_rows(ingest.read(), SAMPLE_PURCHASES * (1 if require_header else 4))
    assert_same_rows(
        ingest.quarantine.read().select("reason"),
        [("bad_header",)] * 3 * len(SAMPLE_PURCHASES) * require_header,
    )
    del headers["usual"]
    assert {
        Path(file).stem: header for file, header in ingest.odd_headers.read().collect()
    } == headers


def test_deduplicates_by_value_not_bit_pattern(spark, tmp_path):
    job = VersionDeduplicator(spark, tmp_path / "job")
    feed_dir = tmp_path / "feed"
    [noncanonical_nan] = struct.unpack(">d", bytes.fromhex("fff8000000000001"))
    for arrived_at, prices in (
        ("2024-01-01", (math.nan, 0.0, None)),
        ("2031-01-01", (noncanonical_nan, -0.0, None, 1.0)),
    ):
        write_batch_and_run(
            spark,
            job,
            feed_dir,
            *(make_delivery(1, arrived_at, price=price) for price in prices),
        )
    assert_same_rows(
        job.versions.read().select("item_price"), [(math.nan,), (0.0,), (None,), (1.0,)]
    )


def test_outlier_alerts_classify_every_complete_delivery_using_initial_history(
    spark, tmp_path
):
    OutlierAlerts(spark, tmp_path / "job").load_history(
        purchases(spark, SAMPLE_PURCHASES)
    )
    job = OutlierAlerts(spark, tmp_path / "job")
    job.load_history(purchases(spark, []))
    inlier = make_delivery(1, "2024-04-01")
    price_and_quantity_outlier = make_delivery(
        2, "2024-04-01", price=-900.0, quantity=50
    )
    quantity_outlier = make_delivery(3, "2024-04-01", quantity=50)
    incomplete = make_delivery(4, "2024-04-01", user=None, quantity=50)
    write_batch_and_run(
        spark,
        job,
        tmp_path / "feed",
        inlier,
        price_and_quantity_outlier,
        price_and_quantity_outlier,
        quantity_outlier,
        incomplete,
    )
    alerts = [
        (row.record_id, row.reason, row.z_score > 0)
        for row in job.alerts.read().collect()
    ]
    assert sorted(alerts) == [(2, "price_outlier", False)] * 2 + [
        (3, "quantity_outlier", True)
    ]
    assert_same_rows(job.passed.read(), [inlier])


def test_ingests_late_file_with_old_modification_time(spark, tmp_path):
    ingest = InboxIngest(spark, tmp_path / "job")
    inbox_dir = tmp_path / "inbox"
    ingest.run(
        ingest.watch(write_csv_files(inbox_dir, june=as_csv(SAMPLE_PURCHASES[:3])))
    )
    write_csv_files(inbox_dir, may=as_csv(SAMPLE_PURCHASES[3:]))
    two_months_ago = time.time() - 60 * 86_400
    os.utime(inbox_dir / "may.csv", (two_months_ago, two_months_ago))
    for _ in range(2):
        ingest.run(ingest.watch(inbox_dir))
        assert_same_rows(ingest.read(), SAMPLE_PURCHASES)


def test_job_keeps_running_with_processing_time_trigger(spark, tmp_path):
    job = VersionDeduplicator(spark, tmp_path / "job")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    query = job.start(read_parquet_stream(spark, feed_dir), every="100 milliseconds")
    try:
        for count in (1, 2):
            deliveries(
                spark, [make_delivery(n, "2024-01-01") for n in range(count)]
            ).write.mode("append").parquet(str(feed_dir))
            query.processAllAvailable()
            assert job.versions.read().count() == count
    finally:
        query.stop()
