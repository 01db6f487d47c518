"""Cluster customers into four groups by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import nearest_centroid
from tillroll.functions.money import log_scale
from tillroll.operators.quantiles import column_quantiles
from tillroll.scratch import checkpoint, create_small_dataframe

RFM_COLUMNS = ("recency_days", "purchase_days", "total_amount")
_NUM_CLUSTERS = 4


@dataclass(frozen=True)
class CustomerClusters:
    """K-means on the log-scaled, standardised ``rfm_measures``.

    The clusters are initialised by splitting users at the medians of recency and spend. No iteration can increase
    the within-cluster variance, so the result is reproducible and at least as compact as that split.
    """

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(
        cls, users: DataFrame, min_stable_fraction: float = 0.99, max_passes: int = 1000
    ) -> CustomerClusters:
        """Run k-means until ``min_stable_fraction`` of the users are nearest to the mean of their own cluster.

        Raises ``RuntimeError`` if the centroids do not converge within ``max_passes`` iterations.
        """
        log_features = [log_scale(name) for name in RFM_COLUMNS]
        stddev_exprs = [
            F.when(F.min(col) < F.max(col), F.stddev_pop(col)).otherwise(0.0)
            for col in log_features
        ]
        [(means, stddevs)] = users.agg(
            F.array(*map(F.avg, log_features)), F.array(*stddev_exprs)
        ).collect()
        model = cls(means, stddevs)
        medians = column_quantiles(users, ["recency_days", "total_amount"], [0.5])
        is_lapsed, is_high_spend = (
            (F.col(name) > median).cast("int") for name, [median] in medians.items()
        )
        points = checkpoint(
            users.select(
                model._point().alias("point"),
                (2 * is_lapsed + is_high_spend).alias("start"),
            )
        )
        return replace(
            model, centres=_fit_kmeans(points, min_stable_fraction, max_passes)
        )

    def assign(self, users: DataFrame) -> DataFrame:
        """Add ``cluster_no`` to ``rfm_measures``, including for users not seen in training."""
        cluster_no = (
            _assign_cluster(self.centres)["number"]
            if self.centres
            else F.lit(None).cast("int")
        )
        return (
            users.withColumn("point", self._point())
            .withColumn("cluster_no", cluster_no)
            .drop("point")
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per cluster, with its centroid and the scaling parameters."""
        rows = [
            (index, centroid, self.means, self.deviations)
            for index, centroid in enumerate(self.centres)
        ]
        schema = "cluster_no int, centre array<double>, means array<double>, deviations array<double>"
        return create_small_dataframe(spark, rows, schema)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> CustomerClusters:
        """Load a model from the output of ``to_frame``."""
        clusters = sorted(model_df.collect())
        if not clusters:
            return cls([0.0] * len(RFM_COLUMNS), [0.0] * len(RFM_COLUMNS))
        return cls(
            clusters[0]["means"],
            clusters[0]["deviations"],
            [cluster["centre"] for cluster in clusters],
        )

    def _point(self) -> Column:
        feature_stats = zip(RFM_COLUMNS, self.means, self.deviations, strict=True)
        return F.array(
            *(
                (log_scale(name) - mean) / std if std else F.lit(0.0)
                for name, mean, std in feature_stats
            )
        )


def _fit_kmeans(
    points: DataFrame, min_stable_fraction: float, max_passes: int
) -> list[list[float]]:
    """Run Lloyd's algorithm. One aggregation per iteration updates the centroids and checks the previous assignment."""
    mean = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(RFM_COLUMNS)))
    ).alias("mean")
    previous_label = label = F.col("start")
    centroids, candidate = [], None
    for _ in range(max_passes):
        counts = F.count("*").alias("users"), F.count_if(label == previous_label).alias(
            "stayed"
        )
        stats = sorted(points.groupBy(label).agg(mean, *counts).collect())
        if not stats:
            return []
        if candidate and sum(row.stayed for row in stats) >= min_stable_fraction * sum(
            row.users for row in stats
        ):
            return candidate
        candidate = centroids if len(centroids) == len(stats) else None
        centroids = _reseed_empty_clusters([row.mean for row in stats], points)
        previous_label = label
        label = _assign_cluster(centroids)["number"]
    raise RuntimeError(f"The clusters have not settled in {max_passes} passes")


def _assign_cluster(centroids: Sequence[Sequence[float]]) -> Column:
    return nearest_centroid("point", dict(enumerate(centroids)))


def _reseed_empty_clusters(
    centroids: list[list[float]], points: DataFrame
) -> list[list[float]]:
    """Reseed each empty cluster at the point farthest from its nearest centroid, unless that distance is zero."""
    while len(centroids) < _NUM_CLUSTERS:
        [((distance, farthest),)] = points.agg(
            F.max(F.struct(_assign_cluster(centroids)["distance"], "point"))
        ).collect()
        # The mean of identical points can differ from them by a floating-point rounding error.
        if distance < 1e-24:
            break
        centroids = [*centroids, farthest]
    return centroids
