"""Helpers for running NumPy and tokenizer code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.scratch import scratch_path
from tillroll.sources.folders import Folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 2 * 2**20
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length."""
    _configure_session(spark)
    return F.arrow_udf(func, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to executors and releasing memory afterwards."""

    @wraps(func)
    def apply_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    _configure_session(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def iter_python_values(values: pa.Array) -> Iterator:
    """Convert Arrow values to Python objects lazily, to avoid holding a batch of texts in memory twice."""
    return (value.as_py() for value in values)


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Default to small Arrow batches, since both the JVM and Python buffer them, and ship the package to executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _MAX_ARROW_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package as a zip so executors need not install it. Skipped if it was submitted as an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, scratch_path(spark, "code"))
    zip_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(folder.uri(zip_name))
    _contexts_with_package.add(sc)
