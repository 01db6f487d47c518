"""Tests for best-fit-decreasing sharding, compared with a reference that packs one group at a time."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.search_tree import Treap
from tillroll.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)

SIZES = st.lists(st.integers(1, 40), max_size=60)


def reference_best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    shards = []
    for size in sorted(sizes, reverse=True):
        if candidates := [shard for shard in shards if sum(shard) + size <= capacity]:
            max(candidates, key=sum).append(size)
        else:
            shards.append([size])
    return shards


def collect_and_validate_shards(rows) -> list[list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    return [shards[shard_id] for shard_id in sorted(shards)]


@given(SIZES)
def test_histogram_bin_packing_matches_reference(sizes):
    shards = defaultdict(list)
    for run in best_fit_decreasing(Counter(sizes), 30):
        shards[run.shard] += [run.size] * run.items
    assert list(shards.values()) == reference_best_fit(sizes, 30)


@given(SIZES, st.integers(1, 8))
def test_min_capacity_respects_shard_limit(sizes, max_shards):
    assert (
        len(reference_best_fit(sizes, find_min_capacity(Counter(sizes), max_shards)))
        <= max_shards
    )


def test_treap_stays_balanced_with_sorted_inserts():
    tree = Treap()
    for key in range(0, 20_000, 2):
        tree.add((key,))
    assert [tree.pop_ceiling((lower_bound,)) for lower_bound in (7, 8, -5, 19_999)] == [
        (8,),
        (10,),
        (0,),
        None,
    ]


def test_query_produces_balanced_shards(spark, medium_data):
    documents_df = queries.read_corpus_table(spark, medium_data).withColumn(
        "bytes", F.col("text").cast("binary")
    )
    rows = (
        queries.document_shards(spark, medium_data)
        .join(documents_df, "doc_id")
        .collect()
    )
    assert all(
        (row.size, row.text_crc32) == (len(row.bytes) + 8, zlib.crc32(row.bytes))
        for row in rows
    )
    sizes = [
        sum(row.size for row in shard) for shard in collect_and_validate_shards(rows)
    ]
    assert len(rows) == 1000 and len(sizes) == 24 and max(sizes) < 1.02 * min(sizes)


def test_hot_key_gets_own_shard_and_other_shards_stay_balanced(spark, as_if_large):
    texts = [
        generate_text(0 if doc_id % 3 == 0 else doc_id, 10) for doc_id in range(900)
    ]
    sharded_df = assign_shards(
        make_documents(spark, texts), F.length("text"), "text", shards=6
    )
    hot_size, *other_sizes = [
        sum(len(row.text) for row in shard)
        for shard in collect_and_validate_shards(sharded_df.collect())
    ]
    assert (
        hot_size == 300 * len(texts[0])
        and len(other_sizes) == 5
        and max(other_sizes) < 1.05 * min(other_sizes)
    )


def test_equal_sized_rows_fill_shards_up_to_capacity(spark, as_if_large):
    df = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    shards = collect_and_validate_shards(
        assign_shards(df, F.lit(10), "text", capacity=79).collect()
    )
    assert list(map(len, shards)) == [*[7] * 714, 2]


def test_assigns_and_writes_edge_case_rows_with_fixed_capacity(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (None, "no id"),
        (None, "no id"),
        (50, "x" * 1_000_000),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, rows), "Shard"),
        F.length("text"),
        "text",
        capacity=50,
    )
    shards = collect_and_validate_shards(sharded_df.collect())
    assert sum(map(len, shards)) == len(rows) and len(shards) == 5
    assert all(sum(len(row.text or "") for row in shard) <= 50 for shard in shards[1:])
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_extra_columns_unchanged(spark.read.parquet(str(tmp_path / "shards")))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 5


def test_handles_empty_input_and_rejects_conflicting_options(spark):
    assert (
        assign_shards(
            make_documents(spark, []), F.length("text"), "text", shards=3
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(
            make_documents(spark, []), F.length("text"), "text", shards=3, capacity=10
        )
