"""A keyed table that exposes the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleansing import drop_missing
from tillroll.operators.deliveries import latest_deliveries
from tillroll.scratch import checkpoint
from tillroll.sources.divided import BucketedTable

RECORD_KEY = "record_id"


class RecordTable:
    """A table that supports upserts and deletes by ``record_id`` without rewriting unchanged records.

    Each incoming version newer than the stored one is appended to ``versions``, with the previous version in
    ``replaced``, so aggregates can be updated incrementally. A merge reads only the buckets containing its keys,
    and compacts a bucket after several appends to drop superseded versions.

    A record whose latest version is incomplete is treated as deleted. That version is kept as a tombstone, so a
    late-arriving older version cannot restore the record.
    """

    def __init__(self, spark: SparkSession, path: str, **bucket_options: int):
        self.versions = BucketedTable(spark, path, RECORD_KEY, **bucket_options)

    def merge(self, updates_df: DataFrame, load_name: str | None = None) -> None:
        """Merge a batch atomically. Merges are idempotent, and batches may arrive in any order."""
        if self.versions.has_load(load_name):
            return
        if not self.versions.exists():
            self.versions.append(_build_initial_versions(updates_df), load_name)
            return
        latest_df = checkpoint(latest_deliveries(updates_df))
        stored_df = latest_deliveries(
            self.versions.rows_with_keys(latest_df).drop("replaced")
        )
        previous_df = stored_df.select(
            RECORD_KEY, F.struct(*latest_df.drop(RECORD_KEY).columns).alias("replaced")
        )
        is_newer = F.col("replaced").isNull() | (
            F.col("arrived_at") > F.col("replaced.arrived_at")
        )
        self.versions.append(
            latest_df.join(previous_df, RECORD_KEY, "left").filter(is_newer), load_name
        )
        self.versions.fold(
            lambda versions_df: _build_initial_versions(versions_df.drop("replaced"))
        )

    def read(self) -> DataFrame:
        """Return the latest version of each record, excluding deleted records."""
        versions_df = self.versions.read().drop(self.versions.column)
        superseded_df = versions_df.select(RECORD_KEY, "replaced.arrived_at").filter(
            F.col("arrived_at").isNotNull()
        )
        return drop_missing(versions_df.drop("replaced")).join(
            superseded_df, [RECORD_KEY, "arrived_at"], "left_anti"
        )

    def changes(self, load_name: str) -> DataFrame:
        """Return the named merge's changelog, with ``sign`` 1 for added purchases and -1 for retracted ones."""
        merged_df = self.versions.read(load_name)
        columns = merged_df.schema["replaced"].dataType.fieldNames()
        addition = F.struct(*columns, F.lit(1).alias("sign"))
        retraction = F.struct(
            *(F.col("replaced")[name].alias(name) for name in columns),
            F.lit(-1).alias("sign"),
        )
        return drop_missing(
            merged_df.select(RECORD_KEY, F.inline(F.array(addition, retraction)))
        )


def _build_initial_versions(df: DataFrame) -> DataFrame:
    """Return the latest version of each record, with ``replaced`` set to null."""
    latest_df = latest_deliveries(df)
    return latest_df.withColumn(
        "replaced", F.lit(None).cast(latest_df.drop(RECORD_KEY).schema)
    )
