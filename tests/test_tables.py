"""Tests that Parquet and SQL table loads are atomic, idempotent by load name and lossless."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.datasets import SAMPLE_PURCHASES, line, purchases
from tests.faults import (
    INJECTED_FAILURE_MESSAGE,
    with_failing_task,
    stopped_before_publishing,
)
from tillroll import scratch

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_append_only_table_is_readable_as_plain_parquet(spark, folder):
    table = folder.table("transactions")
    table.append(purchases(spark, SAMPLE_PURCHASES))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.append(with_failing_task(purchases(spark, SAMPLE_PURCHASES)))
    assert_same_rows(spark.read.parquet(table.path).drop("load"), SAMPLE_PURCHASES)


def test_compaction_preserves_rows_and_load_names(spark, folder):
    table = folder.table("transactions")
    for load_name in ("a", "b"):
        table.append(purchases(spark, SAMPLE_PURCHASES), load_name)
    table.compact()
    assert not table.append(purchases(spark, SAMPLE_PURCHASES), "b")
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(table.read(), SAMPLE_PURCHASES * 2)


def test_replace_months_overwrites_or_clears_only_target_partitions(spark, folder):
    table = folder.monthly_table("landing")
    table.replace_months(purchases(spark, SAMPLE_PURCHASES))
    snapshot_df = table.read()
    january_files = {uri for uri in snapshot_df.inputFiles() if "2024-01-01" in uri}

    corrected = line(when="2024-02-29 23:59:59.999999")
    out_of_range = line(when="2024-01-31")
    table.replace_months(purchases(spark, [corrected, out_of_range]), [FEBRUARY, MARCH])
    expected = [(*row, JANUARY) for row in SAMPLE_PURCHASES if row[5].month == 1] + [
        (*corrected, FEBRUARY)
    ]
    assert_same_rows(table.read(), expected)
    assert january_files < set(table.read().inputFiles())
    assert_same_rows(snapshot_df.drop("month_start"), SAMPLE_PURCHASES)


def make_skewed_purchases(spark, row_count: int, tasks: int):
    """Generate purchases with 90% dated in January and the rest spread across the year."""
    month_offset = F.when(F.col("id") % 10 > 0, 0).otherwise(
        F.pmod(F.hash("id"), F.lit(12))
    )
    transaction_date = F.add_months(F.lit(JANUARY), month_offset).cast("timestamp_ntz")
    df = spark.range(row_count, numPartitions=tasks)
    return df.select(
        F.xxhash64("id").alias("user_id"), transaction_date.alias("transaction_date")
    )


def test_unsorted_write_coalesces_small_partitions_and_splits_skewed_partition(
    spark, folder, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    table = folder.monthly_table("landing")
    table.replace_months(make_skewed_purchases(spark, 100_000, tasks=16))
    skewed_file_count, *other_file_counts = (
        size.files for _, size in sorted(table.sizes().items())
    )
    # One small month shares a shuffle partition with the skewed month, so it is split too.
    assert skewed_file_count > 2 and sorted(other_file_counts) == [
        *[1] * 10,
        skewed_file_count,
    ]


def test_compaction_merges_files_to_target_size_and_skips_compacted_partitions(
    spark, folder
):
    table = folder.monthly_table("stored")
    df = make_skewed_purchases(spark, 30_000, tasks=2)
    target_file_bytes = 70_000
    for load_id in range(8):
        is_in_load = (
            F.when(
                F.month("transaction_date") <= 2, F.pmod("user_id", F.lit(8))
            ).otherwise(0)
            == load_id
        )
        table.append(df.filter(is_in_load), f"load-{load_id}")
    march_files = table.read_parts([MARCH]).inputFiles()
    with stopped_before_publishing(table.path):
        table.compact(target_file_bytes)
    assert table.read().count() == 30_000

    report = table.compact(target_file_bytes).collect()
    assert [(row.files_before, row.files_after) for row in report] == [
        (8, 3),
        (8, 1),
        *[(1, 1)] * 10,
    ]
    assert all(row.rows_before == row.rows_after for row in report)
    assert (
        0.8 * target_file_bytes
        < table.sizes()[JANUARY].smallest
        <= table.sizes()[JANUARY].largest
        < 1.2 * target_file_bytes
    )
    assert table.read_parts([MARCH]).inputFiles() == march_files
    assert not table.append(df, "load-3")
    assert_same_rows(table.read().drop("month_start"), df)

    files = set(table.read().inputFiles())
    table.compact(target_file_bytes)
    assert set(table.read().inputFiles()) == files


def test_compaction_shuffles_once_and_writes_without_sorting(
    spark, folder, as_if_large
):
    table = folder.monthly_table("stored")
    df = make_skewed_purchases(spark, 1000, tasks=2)
    for _ in range(2):
        table.append(df)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writes = []

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        writes.append(
            (
                writer._df._jdf.queryExecution().executedPlan().toString(),
                spark.conf.get(conf_key),
            )
        )
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        table.compact()
    [(plan, max_writers)] = writes
    post_scan_plan = plan.partition("FileScan")[0]
    assert "Sort" not in post_scan_plan and post_scan_plan.count("Exchange") == 1
    assert (max_writers, spark.conf.get(conf_key)) == ("2", "0")
    assert_same_rows(table.read().drop("month_start"), df.union(df))


def test_bucketed_table_supports_any_key_and_preserves_initial_layout(spark, folder):
    df = purchases(
        spark,
        [
            line(user, category=str(user))
            for user in (-(2**63), -5, 0, 7, 2**63 - 1, None)
        ],
    )
    for key in ("user_id", "item_category"):
        folder.bucketed_table(key, key, span=2, buckets=5).append(df)
        expected_df = df.filter("user_id <> 0")
        assert_same_rows(
            folder.bucketed_table(key, key).rows_with_keys(expected_df), expected_df
        )


def test_stages_intermediate_results_in_configured_scratch_directory(spark):
    scratch_dir = Path(scratch.shared_folder(spark).removeprefix("file:"))
    staged_df = scratch.stage(purchases(spark, SAMPLE_PURCHASES), "test")
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(scratch_dir)
        for uri in staged_df.inputFiles()
    )
