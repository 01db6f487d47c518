"""Helpers for materializing intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tillroll/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that later actions avoid recomputation and see consistent values."""
    shared_folder(rows.sparkSession)
    # A checkpoint shares expression IDs with its source, which can break a join of the two. toDF assigns new IDs.
    return rows.checkpoint().toDF(*rows.columns)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet, whose compressed columnar format suits line-level data."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each job ends instead of waiting for garbage collection.

    A chain of staged steps then needs only as much executor disk as its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of statistics or model parameters, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    record_dicts = [
        dict(zip(schema.fieldNames(), record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )
