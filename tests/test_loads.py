"""Tests for the correctness and idempotency of incremental loads."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date
from itertools import permutations

import pytest

from tests.comparing import assert_same_rows
from tests.datasets import SAMPLE_PURCHASES, deliveries, make_delivery, line, purchases
from tests.explaining import run_and_capture_plans
from tests.faults import stopped_before_publishing
from tillroll import CleansingRules, cleanse
from tillroll.plans import month_loads
from tillroll.plans.appends import append_new_records, append_new_rows
from tillroll.plans.refresh import DailySalesReport, UserSpendReport
from tillroll.scratch import create_small_dataframe
from tillroll.sources.dataset import TABLE_SCHEMAS

FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (2, 3, 4))


def make_extracts_df(spark, rows):
    return create_small_dataframe(
        spark, [(month, *row) for month, row in rows], TABLE_SCHEMAS["monthly_extracts"]
    )


BATCHES = (
    [
        make_delivery(1, "2024-01-01"),
        make_delivery(2, "2024-01-01"),
        make_delivery(3, "2024-01-01", item=None),
    ],
    [
        make_delivery(1, "2024-01-02", price=2.0),
        make_delivery(2, "2024-01-02", price=math.nan),
        make_delivery(4, "2024-01-02"),
    ]
    * 2,
    [make_delivery(1, "2024-01-03", price=3.0), make_delivery(3, "2024-01-03")],
)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2], ids=str)
def test_merge_inserts_updates_and_deletes_regardless_of_batch_order(
    spark, folder, order
):
    table = folder.record_table("records")
    for batch_index in (*order, order[0]):
        table.merge(deliveries(spark, BATCHES[batch_index]))
    assert_same_rows(table.read(), [*BATCHES[2], BATCHES[1][2]])


def test_failed_merge_leaves_existing_records_readable(spark, folder):
    table = folder.record_table("records")
    table.merge(deliveries(spark, BATCHES[0]))
    with stopped_before_publishing(table.versions.path):
        table.merge(deliveries(spark, BATCHES[1]))
    assert_same_rows(table.read(), BATCHES[0][:2])


def test_load_month_respects_month_boundaries(spark, folder):
    landing = folder.monthly_table("landing")
    month_loads.load_history(
        purchases(spark, [*SAMPLE_PURCHASES, line(when=None)]), landing
    )
    included_rows = [line(when="2024-02-01"), line(when="2024-02-29 23:59:59.999999")]
    excluded_rows = [
        line(when="2024-01-31 23:59:59.999999"),
        line(when="2024-03-01"),
        line(user=None, when="2024-02-02"),
    ]
    for _ in range(2):
        month_loads.load_month(
            purchases(spark, included_rows + excluded_rows), date(2024, 2, 14), landing
        )
        assert_same_rows(
            landing.read().drop("month_start"),
            [row for row in SAMPLE_PURCHASES if row[5].month != 2] + included_rows,
        )


@pytest.mark.parametrize("names_reloaded_months", [True, False])
def test_sync_applies_new_outlier_bounds_to_months_not_reloaded(
    spark, folder, names_reloaded_months
):
    landing = folder.monthly_table("landing")
    cleansed = folder.monthly_table("cleansed")
    high_price_row = line(price=300.0, when="2023-06-01")
    high_quantity_row = line(quantity=30, when="2023-07-01")
    bulk_orders = [line(quantity=28, when="2024-04-02")] * 6
    month_loads.load_history(
        purchases(
            spark,
            [*SAMPLE_PURCHASES * 4, high_price_row, high_quantity_row, *bulk_orders],
        ),
        landing,
    )
    cleansed.replace_months(cleanse(landing.read()))
    january_files = {
        path for path in cleansed.read().inputFiles() if "2024-01-01" in path
    }

    new_high_price_row = line(price=280.0, when="2024-04-03")
    reloaded_months = month_loads.load_extracts(
        make_extracts_df(spark, [(APRIL, new_high_price_row)] * 5), landing
    )

    def sync():
        return month_loads.sync_cleansed(
            landing.read(), cleansed, reloaded_months if names_reloaded_months else None
        )

    expected = [
        (*high_price_row, "insert", 1),
        (*new_high_price_row, "insert", 5),
        (*high_quantity_row, "delete", 1),
        (*bulk_orders[0], "delete", 6),
    ]
    assert_same_rows(sync(), expected)
    assert_same_rows(cleansed.read(), cleanse(landing.read()))
    assert january_files < set(cleansed.read().inputFiles())
    assert_same_rows(sync(), [])


def test_sync_scans_landing_twice_and_prunes_unaffected_partitions(
    spark, folder, configure
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    landing = folder.monthly_table("landing")
    cleansed = folder.monthly_table("cleansed")
    month_loads.load_history(purchases(spark, SAMPLE_PURCHASES), landing)
    cleansed.replace_months(cleanse(landing.read()))
    reloaded_months = month_loads.load_extracts(
        make_extracts_df(spark, [(MARCH, line(when="2024-03-02"))]), landing
    )

    def sync(*_):
        return month_loads.sync_cleansed(landing.read(), cleansed, reloaded_months)

    _, plans = run_and_capture_plans(sync, spark, folder.path, with_writes=True)
    assert len(re.findall(r"FileScan .*/landing/", "\n".join(plans))) == 2
    [diff_plan] = [plan for plan in plans if "is_fresh" in plan]
    assert re.search(
        r"/cleansed/.*PartitionFilters: \[[^]]*month_start#\d+ = 2024-03-01", diff_plan
    )


@pytest.mark.parametrize(
    ("before", "after", "rules"),
    [
        ([280.0] * 5, [], CleansingRules()),
        ([], [280.0] * 5, CleansingRules()),
        (
            [10.0],
            [280.0, 280.0, 290.0, 310.0],
            CleansingRules(threshold=2.5, drop_duplicates=True),
        ),
        ([10.0], [math.inf], CleansingRules()),
        ([math.inf], [10.0, None, math.nan], CleansingRules()),
    ],
    ids=["narrower", "wider", "without_duplicates", "to_empty", "from_empty"],
)
def test_sync_preserves_unchanged_rows_in_rewritten_partitions(
    spark, folder, before, after, rules
):
    # Synthetic rows, deliberately corrupted.
    incomplete_rows = [
        line(**{name: None})
        for name in ("user", "item", "category", "price", "quantity", "when")
    ]
    unchanged_rows = [
        *SAMPLE_PURCHASES * 4,
        *incomplete_rows,
        *[line(price=300.0, when="2024-01-31 23:59:59.999999")] * 2,
    ]
    old_df, new_df = (
        purchases(
            spark,
            [
                *unchanged_rows,
                *(line(price=price, when="2024-04-03") for price in prices),
            ],
        )
        for prices in (before, after)
    )
    cleansed = folder.monthly_table("cleansed")
    cleansed.replace_months(cleanse(old_df, rules))
    stored_counts = Counter(cleansed.read().drop("month_start").collect())
    expected_counts = Counter(cleanse(new_df, rules).collect())
    inserts = [
        (*row, "insert", count)
        for row, count in (expected_counts - stored_counts).items()
    ]
    deletes = [
        (*row, "delete", count)
        for row, count in (stored_counts - expected_counts).items()
    ]
    assert any(change[5].date() < APRIL for change in inserts + deletes)

    for expected_changes in (inserts + deletes, []):
        assert_same_rows(
            month_loads.sync_cleansed(new_df, cleansed, [date(2024, 4, 17)], rules),
            expected_changes,
        )
        assert_same_rows(
            cleansed.read().drop("month_start"), expected_counts.elements()
        )


def test_user_spend_merge_applies_batch_exactly_once(spark, folder):
    UserSpendReport(folder).build(purchases(spark, SAMPLE_PURCHASES))
    batch_df = deliveries(
        spark,
        [
            make_delivery(1, "2024-04-01", user=1, price=30.0),
            make_delivery(1, "2024-04-02", user=9, price=7.0),
            make_delivery(2, "2024-04-01", user=2, price=0.0),
            make_delivery(3, "2024-04-01", user=3, price=5000.0),
            make_delivery(4, "2024-04-01", user=4, price=1.5),
        ],
    )
    report = UserSpendReport(folder)
    assert [report.merge(batch_df, "april"), report.merge(batch_df, "april")] == [
        True,
        False,
    ]
    expected = [
        (1, 20, "unchanged"),
        (2, 60, "updated"),
        (3, 30, "unchanged"),
        (4, 71.5, "updated"),
    ]
    assert_same_rows(report.table.read(), [*expected, (9, 7, "inserted")])


def test_daily_sales_refresh_overwrites_only_extracted_months(spark, folder):
    DailySalesReport(folder).build(purchases(spark, SAMPLE_PURCHASES))
    extract_rows = [
        (FEBRUARY, line(when="2024-02-01")),
        (FEBRUARY, line(when="2024-01-31")),
        (MARCH, line(price=5000.0, when="2024-03-15")),
        (APRIL, line(when="2024-04-30")),
    ]
    actual = (
        DailySalesReport(folder)
        .refresh(make_extracts_df(spark, extract_rows))
        .collect()
    )
    assert sorted(
        (f"{day:%m-%d}", current_sales, previous_sales)
        for day, current_sales, previous_sales in actual
    ) == [
        ("01-07", 100, 100),
        ("01-08", 10, 10),
        ("01-31", 10, 10),
        ("02-01", 10, 40),
        ("04-30", 10, None),
    ]
