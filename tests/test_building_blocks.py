"""Tests for quantiles, running sums, joins and item pairs: correctness against brute force and handling of data skew."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import parse_ts, line, purchases
from tests.explaining import count_scanned_rows
from tillroll.operators import baskets as basket_pairs
from tillroll.operators.baskets import items_bought_together
from tillroll.operators.differences import find_new_rows
from tillroll.operators.fan_out import replicate_rows
from tillroll.operators.joins import skew_aware_join, rows_with_keys
from tillroll.operators.quantiles import column_quantiles, exact_quantiles
from tillroll.operators.ranking import running_sums
from tillroll.queries import sales
from tillroll.scratch import create_small_dataframe

FRACTIONS = [0.0, 0.33, 0.5, 0.66, 1.0]


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("values_per_task", [1_000_000, 400, 90])
def test_quantiles_are_exact_for_any_values_per_task(spark, values_per_task):
    rng = random.Random(values_per_task)
    rows = [("hot", rng.gauss(0, 100), rng.choice([1, 1, 4])) for _ in range(900)]
    rows += [("tied", float(rng.randrange(3)), 1) for _ in range(300)]
    rows += [
        ("one", 5.0, 1),
        ("two", 1.0, 1),
        ("two", 2.0, 1),
        ("two", None, 9),
        ("none", None, 1),
        ("hot", 7.0, 800),
    ]
    groups = defaultdict(list)
    for group, value, weight in rows:
        groups[group] += [value] * weight if value is not None else []

    df = create_small_dataframe(spark, rows, "name string, x double, n bigint")
    actual = dict(
        exact_quantiles(df, "x", FRACTIONS, ["name"], "n", values_per_task).collect()
    )
    expected = {
        name: np.quantile(values, FRACTIONS)
        for name, values in groups.items()
        if values
    }
    assert actual == {
        name: pytest.approx(quantiles, rel=1e-12)
        for name, quantiles in expected.items()
    }


def test_quantile_is_interpolated_across_bucket_boundary(spark):
    df = create_small_dataframe(
        spark, [("a", float(n * n)) for n in range(8)], "name string, x double"
    )
    assert exact_quantiles(df, "x", [0.5], ["name"], values_per_task=4).collect() == [
        ("a", [12.5])
    ]


def test_column_quantiles_supports_mixed_types(spark):
    df = create_small_dataframe(
        spark, [(10, 1.0, None), (20, 3.0, None)], "a int, b double, c double"
    )
    assert column_quantiles(df, ["a", "b", "c"], [0.5]) == {
        "a": [15.0],
        "b": [2.0],
        "c": [None],
    }


@pytest.mark.parametrize("by", [[], ["name"]])
def test_running_sums_accumulate_across_partitions(spark, as_if_large, by):
    rng = random.Random(3)
    rows = [
        (rng.choice("abcccccccde"), step, rng.uniform(-5, 9)) for step in range(600)
    ]
    counts, sums, expected = Counter(), Counter(), []
    for name, step, amount in reversed(rows):
        group = name if by else ""
        counts[group] += 1
        sums[group] += amount
        expected.append((name, step, amount, counts[group], sums[group]))

    df = create_small_dataframe(spark, rows, "name string, step int, amount double")
    sum_exprs = {"number": F.lit(1), "total": F.col("amount")}
    assert_same_rows(running_sums(df, [F.desc("step")], sum_exprs, by), expected)


def test_running_sums_split_skewed_group_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(5_000).withColumn("name", F.lit("guest"))
    numbered_df = running_sums(df, ["id"], {"number": F.lit(1)}, ["name"])
    assert (
        max_partition_fraction(numbered_df.filter(F.col("number") == F.col("id") + 1))
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("threshold", ["10MB", "-1", "1k"])
def test_skew_aware_join_matches_plain_join_and_respects_broadcast_threshold(
    spark, configure, how, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = create_small_dataframe(
        spark,
        [(n, n % 7 if n % 3 else 0) for n in range(200)] + [(0, None)],
        "n int, key int",
    )
    lookup_df = (
        df.filter("key <> 5")
        .groupBy("key")
        .agg(F.lit("x" * 500).alias("text"), F.count("*").alias("row_count"))
    )
    joined_df = skew_aware_join(df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, df.join(lookup_df, "key", how).select("n", "key", "text")
    )
    assert ("salt" in joined_df._jdf.queryExecution().executedPlan().toString()) == (
        threshold != "10MB"
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_aware_join_distributes_duplicate_hot_key_rows(
    spark, as_if_large, hot_key
):
    df = spark.range(0, 24_000, numPartitions=48).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = df.groupBy("key").agg(
        F.max("key").alias("fact"), F.count("*").alias("row_count")
    )
    assert (
        max_partition_fraction(skew_aware_join(df, lookup_df, ["key"], "left")) < 0.25
    )


def test_rows_with_keys_handles_duplicate_keys_and_empty_batch(spark):
    stored_df = spark.range(10)
    batch_df = create_small_dataframe(spark, [(2,), (2,), (7,), (99,)], "id bigint")
    assert_same_rows(rows_with_keys(stored_df, batch_df, "id"), [(2,), (7,)])
    assert_same_rows(rows_with_keys(stored_df, batch_df.limit(0), "id"), [])


def test_rows_with_keys_handles_more_sparse_keys_than_range_filters(spark):
    lookup_keys = [-(2**63), *(n**7 for n in range(-150, 150)), 2**63 - 1]
    stored_df = spark.createDataFrame(zip([*lookup_keys, 5, None]), "id bigint")
    batch_df = spark.createDataFrame(zip([*lookup_keys, 6, None]), "id bigint")
    assert (
        sorted(row.id for row in rows_with_keys(stored_df, batch_df, "id").collect())
        == lookup_keys
    )


def test_rows_with_keys_avoids_full_scan_for_mixed_old_and_recent_keys(spark, tmp_path):
    path = str(tmp_path / "stored")
    lookup_keys = [*range(0, 900_000, 90_000), *range(999_500, 1_000_000)]
    spark.range(1_000_000, numPartitions=2).write.option(
        "parquet.page.row.count.limit", 1000
    ).parquet(path)
    matched_df = rows_with_keys(
        spark.read.parquet(path),
        spark.createDataFrame(zip(lookup_keys), "id bigint"),
        "id",
    )
    assert sorted(row.id for row in matched_df.collect()) == lookup_keys
    assert len(lookup_keys) <= count_scanned_rows(matched_df) < 15_000


def test_replicate_rows_distributes_large_count_across_partitions(spark):
    counts = {"none": 0, "one": 1, "bundle": 10_000, "many": 160_001}
    replicated_df = replicate_rows(
        create_small_dataframe(spark, counts.items(), "name string, n bigint"),
        F.col("n"),
        "copy",
    )
    stats_df = replicated_df.groupBy("name").agg(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert_same_rows(
        stats_df, [(name, n, n, 0, n - 1) for name, n in counts.items() if n]
    )
    assert max_partition_fraction(replicated_df) < 0.5


def test_find_new_rows_matches_except_all(spark):
    rng = random.Random(5)
    values = [None, float("nan"), 1.0, 2.0, 3.0]
    rows = [rng.choices(values, k=2) for _ in range(120)]
    stored_df, incoming_df = (
        create_small_dataframe(spark, half, "a double, b double")
        for half in (rows[:60], rows[60:])
    )
    assert_same_rows(
        find_new_rows(stored_df, incoming_df), incoming_df.exceptAll(stored_df)
    )


def make_checkouts_df(spark, baskets):
    start = parse_ts("2024-01-01")
    timestamps = [start + timedelta(microseconds=n) for n in range(len(baskets))]
    rows = [
        line(n % 2, item, when=timestamps[n])
        for n, items in enumerate(baskets)
        for item in items
    ]
    return purchases(
        spark, [*rows, line(0, 999, quantity=-1, when=start), line(7, 1, quantity=0)]
    )


@pytest.mark.parametrize(
    ("min_count", "chunk_size"), [(3, 1000), (3, 4), (2, 9), (1, 4), (4, 1)]
)
def test_item_pairs_match_brute_force_for_any_chunk_size(spark, min_count, chunk_size):
    rng = random.Random(min_count)
    baskets = [
        rng.choices(range(30), k=rng.choice([1, 2, 3, 5, 12, 40])) for _ in range(40)
    ]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_count
    ]
    assert_same_rows(
        items_bought_together(make_checkouts_df(spark, baskets), min_count, chunk_size),
        expected,
    )


def test_item_pairs_for_large_baskets_match_sql_with_aqe_disabled(
    spark, configure, awkward_data
):
    configure("spark.sql.adaptive.enabled", False)
    assert_matches_sql(
        sales.items_bought_together(spark, awkward_data),
        sales.ITEMS_BOUGHT_TOGETHER_SQL,
        awkward_data,
    )


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    baskets = [range(60_000), range(60_000), [1, 2], [2, 3], [3, 70_000]]
    expected = [(1, 2, 3, 3, 4, 3 * 5 / 12), (2, 3, 3, 4, 4, 3 * 5 / 16)]
    assert_same_rows(items_bought_together(make_checkouts_df(spark, baskets)), expected)


def test_large_baskets_sharing_at_most_one_item_generate_no_candidate_pairs(spark):
    indices = range(300)
    rows = [[300 * y + x for x in indices] for y in indices]
    columns = [[300 * y + x for y in indices] for x in indices]
    diagonals = [[300 * y + (x + y) % 300 for y in indices] for x in indices]
    with mock.patch.object(
        basket_pairs, "_add_held_back", side_effect=basket_pairs._add_held_back
    ) as spy:
        assert (
            items_bought_together(
                make_checkouts_df(spark, rows + columns + diagonals)
            ).collect()
            == []
        )
    assert spy.call_args.args[0].filter("item_a <> item_b").count() == 0
