"""Base classes and helpers for streaming jobs: table storage, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.cleansing import (
    DEFAULT_RULES,
    CleansingRules,
    cleanse_with_bounds,
)
from tillroll.operators.outliers import OutlierBounds
from tillroll.schema import DELIVERY_SCHEMA
from tillroll.sources.tables import ParquetTable, TableFolder


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = DELIVERY_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in a folder. ``files_per_batch`` limits the size of each micro-batch."""
    return (
        spark.readStream.schema(schema)
        .options(**file_source_options(files_per_batch))
        .parquet(str(path))
    )


def file_source_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file source options. The default ``maxFileAge`` would skip files over a week older than the newest."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


class StreamingJob(ABC):
    """Base class for a streaming job that updates the tables in one folder.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Writes are idempotent: each
    load is named after the batch ID, so completed writes are skipped and the rest are applied. The folder also holds
    the stream's checkpoint, because batch IDs are only meaningful within it. Each job needs its own folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = TableFolder(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame, where Spark can maintain state."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a background query that runs until caught up, or indefinitely with e.g. ``every='1 minute'``."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder.path}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def run(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class OutlierScreeningJob(StreamingJob):
    """Base class for jobs that check incoming records against outlier bounds computed from historical data.

    The bounds are persisted with the job, so results stay consistent after a restart even if the history has grown.
    """

    def load_history(
        self, history_df: DataFrame, rules: CleansingRules = DEFAULT_RULES
    ) -> None:
        """Compute the bounds and initial state from raw historical data. Subsequent calls are no-ops."""
        bounds_table = self.folder.table("bounds")
        if not bounds_table.exists():
            cleansed_df, self.bounds = cleanse_with_bounds(history_df, rules)
            self.start_from(cleansed_df)
            bounds_table.replace(self.bounds.to_frame(self.spark))

    def start_from(self, cleansed_df: DataFrame) -> None:
        """Persist any additional initial state the job needs from the cleansed history."""

    @cached_property
    def bounds(self) -> OutlierBounds:
        """The outlier bounds persisted by ``load_history``."""
        return OutlierBounds.from_frame(self.folder.table("bounds").read())


def get_batch_load_name(batch_id: int) -> str:
    """Return the load name under which a micro-batch is written to a table."""
    return f"batch-{batch_id}"


def append_stateful_batch(
    table: ParquetTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch of a stateful stream, or only rebuild its state if it was already written."""
    if not table.append(batch_df, get_batch_load_name(batch_id)):
        rebuild_state(batch_df)


def rebuild_state(batch_df: DataFrame) -> None:
    """Run a replayed, already written micro-batch through the no-op sink, since Spark needs its state updates."""
    batch_df.write.format("noop").mode("append").save()
