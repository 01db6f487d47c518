"""Repartitioning helpers that parallelise work which is expensive relative to its input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.session import get_shuffle_partitions

_ROWS_PER_CHUNK = 10_000


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, indexed from 0 in ``index_col``. Large counts are chunked across tasks."""
    chunk_starts = F.sequence(F.lit(0), num_copies - 1, F.lit(_ROWS_PER_CHUNK))
    chunks_df = df.filter(num_copies > 0).withColumn(index_col, F.explode(chunk_starts))
    # Chunks are tiny until exploded; an explicit partition count prevents AQE from coalescing them.
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *map(as_column, chunks_df.columns)
    )
    chunk_end = F.least(F.col(index_col) + _ROWS_PER_CHUNK, num_copies) - 1
    return repartitioned_df.withColumn(
        index_col, F.explode(F.sequence(F.col(index_col), chunk_end))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has fewer partitions than there are cores. Use before expensive parsing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
