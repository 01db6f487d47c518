"""Spend segments with boundaries found by clustering rather than fixed quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import (
    SPEND_SEGMENTS,
    nearest_centroid,
    label_by_thresholds,
)
from tillroll.functions.money import log_scale
from tillroll.operators.moments import value_counts
from tillroll.operators.segments import compute_spend_thresholds, user_totals


def natural_spend_segments(transactions: DataFrame, max_passes: int = 50) -> DataFrame:
    """Refine the quantile segments by k-means on log spend; ``centre`` is the mean log spend of a user's segment.

    Each iteration is one aggregation over the distinct totals, which at scale are far fewer than the users. A segment
    that starts empty is omitted, and one that becomes empty later keeps its centroid.
    """
    users = user_totals(transactions)
    point = F.array(log_scale("total_amount"))
    spend_counts = value_counts(users, ["total_amount"]).withColumn("point", point)
    size = F.sum("row_count")
    mean = F.sum(F.col("row_count") * F.col("point")[0]) / size

    label = label_by_thresholds(
        "total_amount", compute_spend_thresholds(users), range(len(SPEND_SEGMENTS))
    )
    centroids: dict[int, float] = {}
    sizes: dict[int, int] = {}
    for _ in range(max_passes):
        stats = spend_counts.groupBy(label).agg(size, mean).collect()
        # Segments are contiguous spend ranges, so unchanged sizes mean that no user was reassigned.
        previous_sizes = sizes
        sizes = {index: count for index, count, _ in stats}
        if sizes == previous_sizes:
            break
        centroids |= {index: centroid for index, _, centroid in stats}
        label = nearest_centroid(
            "point", {index: [centroid] for index, centroid in centroids.items()}
        )["number"]
    centroid_array = F.lit(
        [centroids.get(index) for index in range(len(SPEND_SEGMENTS))]
    ).cast("array<double>")
    segment = F.get(F.lit(list(SPEND_SEGMENTS)), label)
    centroid = F.get(centroid_array, label)
    return (
        users.withColumn("point", point)
        .withColumns({"segment": segment, "centre": centroid})
        .drop("point")
    )
