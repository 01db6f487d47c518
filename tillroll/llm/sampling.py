"""Train/test splitting and sampling of labelled documents for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column


def is_held_out(doc_id: ColumnOrName = "doc_id", folds: int = 5) -> Column:
    """Hold out one in ``folds`` documents by CRC32, so other tools can reproduce the split. Null ids return false."""
    return F.coalesce(
        F.crc32(as_column(doc_id).cast("string")) % folds == 0, F.lit(False)
    )


def sample_labelled_examples(
    examples: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``max_rows`` labelled examples, adding their ``label`` and the sampling key ``draw``.

    Both inputs need an ``id``, and ``labels`` also needs a low-cardinality ``label``; rows where either is null are
    ignored. Examples are deduplicated by id, keeping the first in sort order. Ids are sampled by hash, so the result
    does not depend on partitioning. With ``balanced``, classes are sampled equally until their rows are exhausted.
    Only the sampled examples are shuffled.
    """
    labels = labels.select("id", "label").dropna()
    label_counts = labels.groupBy("label").count().collect()
    population_size = F.lit(sum(count for _, count in label_counts))
    if balanced and label_counts:
        population_size = F.create_map(
            *(F.lit(value) for count in label_counts for value in count)
        )[F.col("label")]
    # The draw is a row's expected rank in its population, so nearly all rows can be filtered out before sorting.
    candidates = labels.withColumn(
        "draw", (F.xxhash64("id") / 2.0**64 + 0.5) * population_size
    )
    sampled = (
        candidates.filter(F.col("draw") <= 2 * max_rows)
        .distinct()
        .orderBy("draw", "id", "label")
        .limit(max_rows)
    )
    joined = examples.select("id", F.struct("*").alias("example")).join(
        F.broadcast(sampled), "id"
    )
    deduplicated = joined.groupBy("id", "label", "draw").agg(
        F.min("example").alias("example")
    )
    return deduplicated.select("example.*", "label", "draw")
