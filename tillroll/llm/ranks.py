"""Skew-resistant row numbering within groups, and assignment of rows to packing runs by row number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import get_shuffle_partitions


def with_salted_row_number(
    df: DataFrame, key: str, id_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per non-null ``key``, in a deterministic hash-based order.

    Each group is salted into buckets by the hash of ``id_columns``. Buckets are numbered in parallel, each offset by
    the cumulative row count of the preceding buckets. ``df`` is read twice.
    """
    salted = df.withColumn(
        "slice",
        F.pmod(F.xxhash64(*id_columns), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("slice")) - F.col(
        "count"
    )
    offsets = (
        salted.groupBy(key, "slice")
        .count()
        .select(key, "slice", offset.alias(output_column))
    )
    row_num = F.row_number().over(Window.partitionBy(key, "slice").orderBy(*id_columns))
    return (
        salted.join(offsets, [key, "slice"])
        .withColumn(output_column, F.col(output_column) + row_num - 1)
        .drop("slice")
    )


def size_histogram(items: DataFrame) -> dict[int, int]:
    """Count items by ``size``. Sizes that sum to T have fewer than sqrt(2T) distinct values."""
    counts = items.groupBy("size").count().toArrow()
    return dict(
        zip(counts["size"].to_pylist(), counts["count"].to_pylist(), strict=True)
    )


def assign_items_to_runs(
    items: DataFrame,
    runs: DataFrame,
    id_columns: Sequence[str],
    items_per_block: int | None = None,
) -> DataFrame:
    """Join each item to its assigned run and add its index within that run as ``number``.

    Items of equal size are interchangeable, so packing is planned from the size histogram alone. Each run covers
    ``items`` items of its ``size``, starting at offset ``taken``. If a size can have many runs, set ``items_per_block``
    to join each block of items only to the runs that overlap it, which also reduces skew on frequent sizes.
    """
    numbered = with_salted_row_number(items, "size", id_columns, "number")
    join_keys = ["size"]
    if items_per_block:
        blocks = F.expr(
            f"sequence(taken DIV {items_per_block}, (taken + items - 1) DIV {items_per_block})"
        )
        numbered = numbered.withColumn("block", F.expr(f"number DIV {items_per_block}"))
        runs = runs.withColumn("block", F.explode(blocks))
        join_keys = ["size", "block"]
    joined = numbered.join(runs, join_keys).withColumn(
        "number", F.col("number") - F.col("taken")
    )
    return joined.filter("number >= 0 AND number < items").drop(
        "taken", "items", "block"
    )
