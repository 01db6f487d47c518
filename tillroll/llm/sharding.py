"""Corpus sharding by best-fit-decreasing bin packing, keeping each document group in a single shard.

Groups are processed in descending size order. Each is assigned to the shard with the least free space that still fits
it, looked up in a balanced tree. Groups of equal size are interchangeable, so the plan is built from a size histogram
and Spark then assigns the groups. Individual documents and groups are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.llm.expressions import columns_except
from tillroll.llm.ranks import (
    assign_items_to_runs,
    with_salted_row_number,
    size_histogram,
)
from tillroll.llm.search_tree import Treap
from tillroll.operators.joins import skew_aware_join
from tillroll.scratch import create_small_dataframe, stage

# Relative tolerance at which the search for the minimum capacity stops.
_CAPACITY_TOLERANCE = 1e-4
_GROUPS_PER_BLOCK = 1024


class ShardRun(NamedTuple):
    """An assignment of ``items`` groups of equal ``size`` to one ``shard``, starting at offset ``taken``."""

    size: int
    taken: int
    items: int
    shard: int


def assign_shards(
    df: DataFrame,
    size: ColumnOrName,
    group_key: ColumnOrName,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both consecutive and zero-based.

    Pass either ``capacity``, to pack into few shards of at most that size, or ``shards``, to find the minimum capacity
    for that shard count and get nearly equal sizes. Rows with the same ``group_key`` share a shard. A group that
    exceeds the capacity gets a dedicated shard, and some shards stay empty if there are few groups.

    Null keys form a regular group, and sizes that are null or below 1 count as 1. Ties are broken by hash. Duplicate
    rows and null ids get their own slots. All columns are shuffled, so pass only ids, sizes and digests if the text is
    not needed. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    members = df.select(
        as_column(id_column).alias("id"),
        F.greatest(as_column(size).cast("bigint"), F.lit(1)).alias("size"),
        # A hash collision is harmless: the two groups just share a shard.
        F.xxhash64(as_column(group_key)).alias("group"),
        F.struct(*map(as_column, columns_except(df, ["shard", "slot"]))).alias("row"),
    )
    members = stage(members, "shard-members")
    groups = members.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("row_count")
    )
    groups = stage(groups, "shard-groups")

    histogram = size_histogram(groups)
    plan = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    runs = create_small_dataframe(
        df.sparkSession, plan, "size bigint, taken bigint, items bigint, shard int"
    )
    group_assignments = assign_items_to_runs(groups, runs, ["group"], _GROUPS_PER_BLOCK)
    sharded = skew_aware_join(
        members, group_assignments.select("group", "shard", "row_count"), ["group"]
    )
    return with_salted_row_number(sharded, "shard", ["id", "group"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, in slot order. Large shards are written by multiple tasks."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[ShardRun]:
    """Pack groups into shards, given a histogram of group sizes. Ties go to the lowest shard index."""
    free_space_tree = Treap()
    runs = []
    shard_count = 0
    for size in sorted(histogram, reverse=True):
        offset = 0
        while offset < histogram[size]:
            free_space, shard = free_space_tree.pop_ceiling((size,)) or (
                max(capacity, size),
                shard_count,
            )
            # The best-fit shard remains the best fit as long as another group of this size fits.
            run_length = min(histogram[size] - offset, free_space // size)
            runs.append(ShardRun(size, offset, run_length, shard))
            free_space_tree.add((free_space - run_length * size, shard))
            offset = offset + run_length
            shard_count = max(shard_count, shard + 1)
    return runs


def find_min_capacity(histogram: Mapping[int, int], shards: int) -> int:
    """Find the minimum capacity that fits all groups into ``shards``, searching up from the balanced shard size."""

    def fits(capacity: int) -> bool:
        return all(
            run.shard < shards for run in best_fit_decreasing(histogram, capacity)
        )

    high = _balanced_shard_size(histogram, shards)
    step = tolerance = math.ceil(high * _CAPACITY_TOLERANCE)
    low = high - 1
    while not fits(high):
        low, high, step = high, high + step, 2 * step
    while high - low > tolerance:
        mid = (low + high) // 2
        low, high = (low, mid) if fits(mid) else (mid, high)
    return high


def _balanced_shard_size(histogram: Mapping[int, int], shards: int) -> int:
    """Return the mean shard size, excluding groups that exceed it and their dedicated shards."""
    total = sum(size * count for size, count in histogram.items())
    for size in sorted(histogram, reverse=True):
        if size * shards <= total:
            break
        total = total - size * histogram[size]
        shards = shards - histogram[size]
    return max(1, -(-total // shards))
