"""Rankings and running sums that avoid moving a whole table or a large group into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.scratch import checkpoint, create_small_dataframe


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    top_n: int,
    rank_col: str = "sales_rank",
) -> DataFrame:
    """Return the ``top_n`` rows per group, ranked from 1. Spark applies the limit per partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)


def range_partition(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Split ``df`` into range partitions of roughly equal size and add the partition ID as ``slice``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across later passes.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return checkpoint(partitioned_df.withColumn("slice", F.spark_partition_id()))


def running_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    exprs: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums within each group of ``by``, or over the whole table. Group keys must not be null.

    ``exprs`` maps each output column to the expression to sum; ``lit(1)`` gives row numbers. The table is
    range-partitioned, so a large group can span several partitions. Only a partition's last group can continue into
    the next, so just one subtotal per partition is carried forward as an offset. ``df`` is read twice.
    """
    partitioned_df = range_partition(df, [*by, *order_by])
    subtotals_df = partitioned_df.groupBy("slice", *by).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    last_groups_df = (
        top_per_group(subtotals_df, ["slice"], [F.desc(key) for key in by], 1)
        if by
        else subtotals_df
    )
    last_subtotals = sorted(last_groups_df.collect())
    offsets: dict[tuple, list] = {}
    for subtotal, next_subtotal in pairwise(last_subtotals):
        group_key = [subtotal[key] for key in by]
        current_offsets = offsets.get((subtotal["slice"], *group_key), [0] * len(exprs))
        offsets[(next_subtotal["slice"], *group_key)] = [
            offset + subtotal[name]
            for offset, name in zip(current_offsets, exprs, strict=True)
        ]
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [(*key, *sums) for key, sums in offsets.items()],
        subtotals_df.schema,
    )

    running_window = (
        Window.partitionBy(*by, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.coalesce(name, F.lit(0)) + F.sum(expr).over(running_window)
        for name, expr in exprs.items()
    }
    # Partition by ID for one task per range; hash partitioning would give some tasks several ranges and others none.
    repartitioned_df = partitioned_df.repartitionById(
        last_subtotals[-1]["slice"] + 1 if last_subtotals else 1, "slice"
    )
    return (
        repartitioned_df.join(F.broadcast(offsets_df), ["slice", *by], "left")
        .withColumns(running_totals)
        .drop("slice")
    )
