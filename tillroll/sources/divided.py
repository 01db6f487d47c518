"""Partitioned Parquet tables that let jobs read, overwrite or compact individual partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillroll.functions.columns import as_column
from tillroll.functions.periods import period_start
from tillroll.operators.joins import rows_with_keys
from tillroll.scratch import create_small_dataframe
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import Folder
from tillroll.sources.loads import BeforeCommit, BaseParquetTable

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class PartitionSize(NamedTuple):
    """Size statistics for a partition. ``smallest`` and ``largest`` are file sizes in bytes."""

    files: int
    rows: int
    bytes: int
    smallest: int
    largest: int

    def files_wanted(self, file_bytes: int) -> int:
        """Return the number of equally sized files that best matches the target file size."""
        return min(max(round(self.bytes / file_bytes), 1), self.rows)

    def is_compact(self, file_bytes: int) -> bool:
        """Return whether there is one small file, or all files are within 50% of the target or cannot be split."""
        if self.files == self.files_wanted(file_bytes) in (1, self.rows):
            return True
        return (
            self.files_wanted(file_bytes) > 1
            and file_bytes / 2 <= self.smallest <= self.largest <= file_bytes * 1.5
        )


class PartitionedTable(BaseParquetTable):
    """A table partitioned by ``column``, which must hold non-null dates or numbers.

    Each load stores the current partition-to-loads mapping, so opening the table stays fast as its history grows.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def append(
        self,
        df: DataFrame,
        load_name: str | None = None,
        before_commit: BeforeCommit | None = None,
    ) -> bool:
        """Append ``df`` atomically, creating the table if it does not exist."""
        return self._write(self._arranged(df), load_name, before_commit, replaced=())

    def replace(
        self,
        df: DataFrame,
        load_name: str | None = None,
        before_commit: BeforeCommit | None = None,
    ) -> bool:
        """Overwrite the entire table with ``df``."""
        return self._write(
            self._arranged(df), load_name, before_commit, replaced=self._parts()
        )

    def replace_parts(
        self,
        df: DataFrame,
        parts: Iterable | None = None,
        before_commit: BeforeCommit | None = None,
    ) -> None:
        """Atomically overwrite the partitions in ``parts`` with the matching rows of ``df``, which may empty them.

        If ``parts`` is omitted, overwrite every partition present in ``df``. Other partitions are not rewritten.
        """
        parts = parts if parts is None else list(parts)
        partition_col = F.col(self.column)
        filtered_df = self._arranged(df).filter(
            partition_col.isNotNull() if parts is None else partition_col.isin(parts)
        )
        self._write(filtered_df, None, before_commit, replaced=parts)

    def read(self, load_name: str | None = None) -> DataFrame:
        """Read the table, or only the rows written by the named load. Supports partition pruning."""
        if load_name is None:
            return self.read_parts(self._parts())
        [folder] = [load.folder for load in self._loads() if load.name == load_name]
        return self._scan(
            [
                f"{folder}/{self.column}={partition}"
                for partition in self._parts_in(self._folder / folder)
            ]
        )

    def read_parts(self, parts: Iterable) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._scan(self._folders_of(parts))

    def sizes(self) -> dict[date | int, PartitionSize]:
        """Return size statistics for each partition."""
        file_size = F.col("file_bytes")
        aggregations = [
            F.count("*"),
            F.sum("count"),
            F.sum(file_size),
            F.min(file_size),
            F.max(file_size),
        ]
        file_stats_df = (
            self._with_files(self._parts()).groupBy("part", "file", file_size).count()
        )
        return {
            partition: PartitionSize(*stats)
            for partition, *stats in file_stats_df.groupBy("part")
            .agg(*aggregations)
            .collect()
        }

    def compact(self, file_bytes: int = 256 * 2**20) -> DataFrame:
        """Rewrite partitions that need compaction into files of approximately ``file_bytes`` bytes.

        Return every partition's file and row counts before and after. Data is unchanged and load names stay reserved.
        """
        sizes_before = sizes_after = self.sizes()
        # Small files shrink when merged, so a partition's true size is only known after the first pass.
        for _ in range(2):
            to_compact = {
                partition: size
                for partition, size in sizes_after.items()
                if not size.is_compact(file_bytes)
            }
            if to_compact:
                self._rewrite(to_compact, file_bytes)
                sizes_after = self.sizes()
        report = [
            (partition, *sizes_before[partition][:2], *sizes_after[partition][:2])
            for partition in sorted(sizes_before)
        ]
        counts_ddl = "files_before bigint, rows_before bigint, files_after bigint, rows_after bigint"
        return create_small_dataframe(
            self.spark, report, f"{self.column} {self._part_type()}, {counts_ddl}"
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance to write one file per table partition, unless Spark splits an oversized shuffle partition."""
        return self._with_part(df).hint("rebalance", self.column)

    def _settings(self) -> dict:
        return {"column": self.column}

    def _write(
        self,
        df: DataFrame,
        load_name: str | None,
        before_commit: BeforeCommit | None,
        replaced: Iterable | None,
    ) -> bool:
        if self.has_load(load_name):
            return False
        self._require_same_columns(df)
        with self._new_load("parts", load_name, df.schema) as pending_load:
            df.write.partitionBy(self.column).parquet(pending_load.path)
            written_partitions = self._parts_in(pending_load.path)
            replaced_partitions = set(
                written_partitions if replaced is None else map(str, replaced)
            )
            partition_loads = {
                partition: loads
                for partition, loads in self._parts().items()
                if partition not in replaced_partitions
            }
            partition_loads |= {
                partition: [*partition_loads.get(partition, []), pending_load.folder]
                for partition in written_partitions
            }
            pending_load.notes.update(self._settings(), parts=partition_loads)
            if before_commit:
                before_commit(
                    self.spark.read.schema(df.schema).parquet(pending_load.path)
                )
        return True

    def _rewrite(self, sizes: dict[date | int, PartitionSize], file_bytes: int) -> None:
        """Split each partition into equal row ranges in storage order, and write each range in a separate task.

        Tasks stream rows to their files, so memory use does not grow with the range. Blocks of rows that were read
        together stay contiguous and ordered, but the blocks themselves are written in arrival order.
        """
        file_counts = [size.files_wanted(file_bytes) for size in sizes.values()]
        plan = zip(
            sizes,
            (size.rows for size in sizes.values()),
            file_counts,
            accumulate([0, *file_counts]),
            strict=False,
        )
        plan = create_small_dataframe(
            self.spark,
            plan,
            f"part {self._part_type()}, rows bigint, files bigint, first_task bigint",
        )
        df = self._with_files(sizes)
        row_offset = F.sum("count").over(
            Window.partitionBy("part").orderBy("file")
        ) - F.col("count")
        offsets_df = (
            df.groupBy("part", "file")
            .count()
            .withColumn("earlier", row_offset)
            .join(F.broadcast(plan), "part")
        )
        task_id = F.expr("int(first_task + (earlier + row_index) * files DIV rows)")
        assigned_df = df.join(F.broadcast(offsets_df), ["part", "file"]).select(
            "row", task_id.alias("task")
        )
        with _defer_partition_sort(self.spark):
            self._write(
                assigned_df.repartitionById(sum(file_counts), "task").select("row.*"),
                None,
                None,
                replaced=sizes,
            )

    def _with_files(self, parts: Iterable) -> DataFrame:
        metadata_fields = {
            "file": "file_path",
            "file_bytes": "file_size",
            "row_index": "row_index",
        }
        return self._scan(self._folders_of(parts)).select(
            F.struct("*").alias("row"),
            F.col(self.column).alias("part"),
            *(
                F.col("_metadata")[field].alias(name)
                for name, field in metadata_fields.items()
            ),
        )

    def _parts(self) -> dict[str, list[str]]:
        return self.notes().get("parts", {})

    def _parts_in(self, path: str) -> list[str]:
        prefix = f"{self.column}="
        return [
            name.removeprefix(prefix)
            for name in Folder(self.spark, path).names()
            if name.startswith(prefix)
        ]

    def _part_type(self) -> str:
        return self._schema()[self.column].dataType.simpleString()

    def _folders_of(self, parts: Iterable) -> list[str]:
        partition_loads = self._parts()
        return [
            f"{load_folder}/{self.column}={partition}"
            for partition in parts
            for load_folder in partition_loads.get(str(partition), [])
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self._schema()
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(self._folder / folder for folder in folders))
        return df.select(*map(as_column, schema.fieldNames()))


class MonthlyTable(PartitionedTable):
    """A table partitioned by ``month_start``, which is derived from ``transaction_date``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "month_start")

    def replace_months(
        self, df: DataFrame, months: Iterable[date] | None = None
    ) -> None:
        """Overwrite monthly partitions using ``replace_parts``. Any date within a month identifies that month."""
        self.replace_parts(
            df, months if months is None else [day.replace(day=1) for day in months]
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, period_start("transaction_date", "M"))


class BucketedTable(PartitionedTable):
    """A table bucketed by ``key``, so a small batch of keys can be looked up without a full scan.

    Ranges of ``span`` consecutive integers share a bucket, so new IDs are colocated and a late correction touches only
    one extra bucket. Other key types are hashed. ``buckets`` defaults to four per shuffle partition, with a minimum of
    64. The first load fixes both ``span`` and ``buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        span: int = 2**14,
        buckets: int | None = None,
    ):
        super().__init__(spark, path, "key_bucket")
        metadata = self.notes()
        self.key = key
        self.span = metadata.get("span", span)
        self.buckets = metadata.get(
            "buckets", buckets or max(4 * get_shuffle_partitions(spark), 64)
        )

    def rows_with_keys(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``batch``. Evaluates ``batch`` multiple times."""
        [(bucket_ids,)] = batch.agg(F.collect_set(self._bucket(batch))).collect()
        return rows_with_keys(self.read_parts(bucket_ids), batch, self.key).drop(
            self.column
        )

    def fold(
        self,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_loads: int = 8,
    ) -> None:
        """Compact buckets spread across more than ``max_loads`` loads, applying ``transform`` to their rows."""
        if fragmented_buckets := [
            bucket for bucket, loads in self._parts().items() if len(loads) > max_loads
        ]:
            self.replace_parts(
                transform(self.read_parts(fragmented_buckets).drop(self.column)),
                map(int, fragmented_buckets),
            )

    def _bucket(self, df: DataFrame) -> Column:
        key = as_column(self.key)
        is_integral = isinstance(df.schema[self.key].dataType, IntegralType)
        bucket_key = (
            F.call_function("div", key, F.lit(self.span))
            if is_integral
            else F.xxhash64(key)
        )
        return F.coalesce(F.pmod(bucket_key, F.lit(self.buckets)).cast("int"), F.lit(0))

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self._bucket(df))

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Sort by key so Parquet min/max statistics can skip data outside a batch's key range.
        return (
            super()._arranged(df).sortWithinPartitions(self.column, as_column(self.key))
        )

    def _settings(self) -> dict:
        return super()._settings() | {
            "key": self.key,
            "span": self.span,
            "buckets": self.buckets,
        }


@contextmanager
def _defer_partition_sort(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers so a task sorts by partition only if it encounters a second one."""
    original_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(original_value), 2))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_value)
