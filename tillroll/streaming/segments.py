"""Per-user spend totals and segments, updated from a stream of purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleansing import drop_missing_and_infinite
from tillroll.operators.sales import user_spend, with_line_total
from tillroll.operators.segments import assign_spend_segments
from tillroll.streaming.job import StreamingJob, append_stateful_batch


class StreamingSegments(StreamingJob):
    """Sums spend per user in Spark's state store and assigns every user a segment at the end of each run.

    Outliers are kept, since table-wide statistics are not yet available. A micro-batch writes only the users it
    changed, and the latest row per user takes precedence. Publishing compacts the spend table to one row per user.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.segments = self.folder.table("segments")
        self._spend = self.folder.table("spend")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return user_spend(
            with_line_total(drop_missing_and_infinite(stream_df)), "total_amount"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_stateful_batch(
            self._spend,
            batch_df.withColumn("batch_no", F.lit(batch_id).cast("long")),
            batch_id,
        )

    def spend(self) -> DataFrame:
        """Return each user's current total and the ID of the micro-batch that last updated it."""
        latest_values = [
            F.max_by("total_amount", "batch_no").alias("total_amount"),
            F.max("batch_no").alias("batch_no"),
        ]
        return self._spend.read().groupBy("user_id").agg(*latest_values)

    def publish(self) -> None:
        """Overwrite ``segments`` while the stream is stopped. Thresholds are recomputed, so any user may be reassigned."""
        if self._spend.exists():
            self._spend.replace(self.spend())
            self.segments.replace(
                assign_spend_segments(self._spend.read().drop("batch_no"))
            )

    def run(self, stream_df: DataFrame) -> None:
        super().run(stream_df)
        self.publish()
