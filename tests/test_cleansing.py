"""Tests for the cleansing stage, its edge cases, and the audit reports on rejected rows."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.errors import PySparkException

from tests import datasets
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import SAMPLE_PURCHASES, parse_ts, line, purchases
from tillroll import CleansingRules, OutlierBounds, cleanse, remove_outliers
from tillroll.operators import audit
from tillroll.operators.moments import compute_moments, value_counts
from tillroll.queries import cleansing, streams
from tillroll.queries.inputs import history
from tillroll.schema import EXPORT_SCHEMA
from tillroll.scratch import create_small_dataframe


def make_double_column_df(spark, values):
    return create_small_dataframe(
        spark,
        [(None if value is None else float(value),) for value in values],
        "x double",
    )


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        pytest.param([10] * 9 + [20], 10, id="a z-score of exactly 3 is kept"),
        pytest.param([1000.01] * 9 + [1000.02], 10, id="also where rounding blurs it"),
        pytest.param(
            [9] * 5 + [11] * 5 + [24], 10, id="the deviation is that of the population"
        ),
        pytest.param([0.1] * 7, 0, id="zero deviation keeps nothing"),
        pytest.param([5], 0, id="nor does a single row"),
        pytest.param([1, 2, math.inf], 0, id="nor does an infinity"),
        pytest.param([1, 2, math.inf, -math.inf], 0, id="nor do both"),
        pytest.param(
            [1, 2, math.nan, None], 2, id="missing values cost only their own rows"
        ),
        pytest.param([], 0, id="no rows"),
    ],
)
def test_zscore_filter(spark, values, kept):
    assert remove_outliers(make_double_column_df(spark, values), ["x"]).count() == kept


def test_keep_constant_retains_rows_with_constant_column(spark):
    purchases_df = purchases(spark, [line(price=price) for price in (1.0, 2.0, 3.0)])
    assert cleanse(purchases_df).count() == 0
    assert cleanse(purchases_df, CleansingRules(keep_constant=True)).count() == 3


@pytest.mark.parametrize("offset", [0, 1e4, 1e12])
def test_moments_are_numerically_stable_for_large_offsets(spark, offset):
    values = [offset + step / 8 for step in (0, 1, 1, 2, 7, 30)]
    [moments] = compute_moments(
        value_counts(make_double_column_df(spark, values), ["x"]), "x"
    )
    assert (moments.mean, moments.std) == pytest.approx(
        (statistics.mean(values), statistics.pstdev(values)), rel=1e-11
    )


def test_quantity_outliers_are_computed_after_price_filter(spark):
    valid_rows = [line(price=10.0 + n % 3, quantity=1 + n % 2) for n in range(30)]
    quantity_outlier = line(quantity=500)
    price_outlier = line(price=9999.0, quantity=100_000)
    assert_same_rows(
        cleanse(purchases(spark, [*valid_rows, quantity_outlier, price_outlier])),
        valid_rows,
    )


def test_duplicates_are_kept_unless_drop_duplicates_is_set(spark):
    assert_same_rows(cleanse(purchases(spark, SAMPLE_PURCHASES)), SAMPLE_PURCHASES)
    assert_same_rows(
        cleanse(
            purchases(spark, SAMPLE_PURCHASES * 2), CleansingRules(drop_duplicates=True)
        ),
        set(SAMPLE_PURCHASES),
    )


def test_drops_rows_with_null_in_extra_column_but_keeps_null_like_strings(spark):
    notes = [None, "", "NA", *"abcde"]
    ddl = f"{purchases(spark, []).schema.toDDL()}, `a.note` string"
    rows = [(*row, note) for row, note in zip(SAMPLE_PURCHASES, notes, strict=True)]
    assert_same_rows(cleanse(create_small_dataframe(spark, rows, ddl)), rows[1:])


def test_unparseable_date_raises_only_for_complete_rows(spark):
    valid_rows = [(*row[:5], str(row[5])) for row in SAMPLE_PURCHASES * 3]
    incomplete = (None, 1, "Books", 10.0, 1, "junk")
    outlier = (1, 1, "Books", 1e6, 1, "junk")
    assert_same_rows(
        cleanse(
            create_small_dataframe(spark, [*valid_rows, incomplete], EXPORT_SCHEMA)
        ),
        SAMPLE_PURCHASES * 3,
    )
    with pytest.raises(PySparkException, match="Unreadable transaction_date: junk"):
        cleanse(create_small_dataframe(spark, [*valid_rows, outlier], EXPORT_SCHEMA))


def test_parses_custom_date_format(spark):
    rows = [*SAMPLE_PURCHASES, line(when="2022-09-11 00:30")]
    raw_df = create_small_dataframe(
        spark,
        [(*row[:5], f"{row[5]:%d/%m/%Y %H.%M.%S}") for row in rows],
        EXPORT_SCHEMA,
    )
    assert_same_rows(
        cleanse(raw_df, CleansingRules(date_format="dd/MM/yyyy HH.mm.ss")), rows
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="item_id, quantity"):
        cleanse(purchases(spark, SAMPLE_PURCHASES).drop("quantity", "item_id"))


@pytest.mark.parametrize("rows", [SAMPLE_PURCHASES, []])
def test_outlier_bounds_round_trip_through_storage(spark, folder, rows):
    bounds = OutlierBounds.fit(purchases(spark, rows), threshold=1)
    folder.table("bounds").replace(bounds.to_frame(spark))
    assert OutlierBounds.from_frame(folder.table("bounds").read()) == bounds


def test_union_of_rejected_and_cleansed_rows_equals_input(spark, awkward_data):
    raw_df = history(spark, awkward_data)
    assert_same_rows(
        audit.rejected_rows(raw_df).select(raw_df.columns).unionByName(cleanse(raw_df)),
        raw_df,
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([*SAMPLE_PURCHASES, line(price=math.inf)], id="infinite price"),
        pytest.param([line(quantity=n) for n in range(4)], id="constant price"),
        pytest.param([line(price=float(n)) for n in range(4)], id="constant quantity"),
    ],
)
def test_reports_handle_zero_or_undefined_stddev(spark, tmp_path, rows):
    data_dir = datasets.write(
        tmp_path,
        {
            "raw_transactions": rows,
            "transaction_feed": [(1, parse_ts("2024-02-01"), *rows[0])],
        },
    )
    assert_matches_sql(
        cleansing.cleansing_funnel(spark, data_dir),
        cleansing.CLEANSING_FUNNEL_SQL,
        data_dir,
    )
    assert_matches_sql(
        cleansing.outlier_threshold_sweep(spark, data_dir),
        cleansing.OUTLIER_THRESHOLD_SWEEP_SQL,
        data_dir,
    )
    assert [
        row.z_score for row in cleansing.rejected_rows(spark, data_dir).collect()
    ] == [None] * len(rows)
    assert [
        row.z_score for row in streams.stream_outlier_alerts(spark, data_dir).collect()
    ] == [None]


def reference_outlier_removal(rows, max_passes):
    def filter_by_zscore(candidates, column_index):
        if not candidates:
            return []
        values = [row[column_index] for row in candidates]
        mean = statistics.mean(values)
        std = statistics.pstdev(values)
        return [
            row
            for row in candidates
            if std and abs(row[column_index] - mean) <= 3 * std
        ]

    log = []
    for pass_number in range(1, max_passes + 1):
        input_rows = rows
        price_inliers = filter_by_zscore(rows, 3)
        rows = filter_by_zscore(price_inliers, 4)
        max_values = [
            max((row[column_index] for row in rows), default=None)
            for column_index in (3, 4)
        ]
        log.append(
            (
                pass_number,
                len(input_rows) - len(price_inliers),
                len(price_inliers) - len(rows),
                len(rows),
                *max_values,
            )
        )
        if len(rows) in (0, len(input_rows)):
            break
    return rows, log


@pytest.mark.parametrize(
    ("tail", "max_passes"),
    [(0.8, 30), (0.8, 2), (4.0, 30)],
    ids=["settles", "is stopped", "empties"],
)
def test_iterative_outlier_removal_matches_reference(spark, tail, max_passes):
    rng = random.Random(1)
    rows = [
        line(
            price=round(rng.lognormvariate(2, 0.7), 2),
            quantity=int(rng.paretovariate(tail)),
        )
        for _ in range(400)
    ]
    invalid_rows = [line(price=math.inf), line(price=math.nan), line(user=None)]
    inliers, log = audit.remove_outliers_iteratively(
        purchases(spark, rows + invalid_rows), max_passes=max_passes
    )
    expected_inliers, expected_log = reference_outlier_removal(rows, max_passes)
    assert len(expected_log) > 1
    assert_same_rows(log, expected_log)
    assert_same_rows(inliers, expected_inliers)
