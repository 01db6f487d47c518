"""Row-level streaming checks: deduplication and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleansing import drop_missing
from tillroll.streaming.job import (
    OutlierScreeningJob,
    StreamingJob,
    append_stateful_batch,
    get_batch_load_name,
)


class VersionDeduplicator(StreamingJob):
    """Appends each version of a record to ``versions`` once, no matter how often or how late it is redelivered.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregation combines duplicates
    before the shuffle, so this job tracks the first and last micro-batch of each version and treats it as new when
    they match. There is no watermark, because duplicates must be detected however late they arrive.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = self.folder.table("versions")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        payload_df = stream_df.drop("arrived_at")
        # In a stream this is the micro-batch timestamp, which Spark logs and reuses on replay.
        timestamped_df = payload_df.withColumn("batch_time", F.current_timestamp())
        return timestamped_df.groupBy(*payload_df.columns).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_stateful_batch(
            self.versions, batch_df.filter("is_new").drop("is_new"), batch_id
        )


class OutlierAlerts(OutlierScreeningJob):
    """Routes complete records to ``alerts`` or ``passed`` using fixed outlier bounds computed from the history."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = self.folder.table("alerts")
        self.passed = self.folder.table("passed")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_missing(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        diagnostics = [
            self.bounds.reason().alias("reason"),
            self.bounds.z_score().alias("z_score"),
        ]
        outliers_df = batch_df.filter(~self.bounds.passes())
        alerts_df = outliers_df.select(
            "record_id", "arrived_at", "user_id", "item_price", "quantity", *diagnostics
        )
        self.alerts.append(alerts_df, get_batch_load_name(batch_id))
        self.passed.append(
            batch_df.filter(self.bounds.passes()), get_batch_load_name(batch_id)
        )
