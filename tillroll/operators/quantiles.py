"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task. Large groups are therefore range-partitioned
first, and each partition that contains no target rank is collapsed into a single weighted value. This preserves the
values at the target ranks, so the result stays exact while using far less memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import range_partition
from tillroll.scratch import checkpoint

VALUES_PER_TASK = 250_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str],
    weight: str | None = None,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group with a ``quantiles`` array, linearly interpolated at rank ``probability * (n - 1)``.

    ``weight`` names an optional frequency column. Null values are skipped, and group keys must
    not be null. ``df`` is read more than once, so it should be checkpointed.
    """
    frequency = F.col(weight) if weight else F.lit(1).cast("long")
    values_df = df.select(
        *by, F.col(column).cast("double").alias("value"), frequency.alias("weight")
    )
    values_df = values_df.filter(F.col("value").isNotNull())
    if values_df.count() > values_per_task:
        values_df = checkpoint(
            values_df.groupBy(*by, "value").agg(F.sum("weight").alias("weight"))
        )
        [(total_values, max_group_size)] = (
            values_df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).collect()
        )
        if max_group_size > values_per_task:
            # A target rank falls in one partition or between two, so at most two per quantile remain uncollapsed.
            values_df = _collapse_unneeded_partitions(
                values_df,
                probabilities,
                by,
                math.ceil(2 * len(probabilities) * total_values / values_per_task),
            )
    return values_df.groupBy(*by).agg(
        F.percentile("value", list(probabilities), F.col("weight")).alias("quantiles")
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return exact quantiles keyed by column name. Each quantile is None if the column has no non-null values."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    quantiles_by_column = dict(
        exact_quantiles(unpivoted_df, "value", probabilities, ["column_name"]).collect()
    )
    return {
        name: quantiles_by_column.get(name, [None] * len(probabilities))
        for name in columns
    }


def _collapse_unneeded_partitions(
    values_df: DataFrame,
    probabilities: Sequence[float],
    by: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    partitioned_df = range_partition(values_df, [*by, "value"], num_partitions)
    group_window = Window.partitionBy(*by)
    summary_df = (
        partitioned_df.groupBy(*by, "slice")
        .agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
        .withColumn("end", F.sum("weight").over(group_window.orderBy("slice")))
        .withColumn("last_position", F.sum("weight").over(group_window) - 1)
    )
    has_target_rank = F.lit(False)
    for probability in probabilities:
        rank = F.col("last_position") * probability
        has_target_rank |= (F.ceil(rank) >= F.col("end") - F.col("weight")) & (
            F.floor(rank) < F.col("end")
        )
    uncollapsed_df = partitioned_df.join(
        summary_df.filter(has_target_rank), [*by, "slice"], "left_semi"
    )
    return uncollapsed_df.select(values_df.columns).unionByName(
        summary_df.filter(~has_target_rank).select(values_df.columns)
    )
