"""Table protocols, unpartitioned Parquet tables and a directory-backed table store."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from pathlib import PurePosixPath
from threading import Barrier, BrokenBarrierError
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_concurrently
from tillroll.sources.divided import BucketedTable, PartitionedTable, MonthlyTable
from tillroll.sources.folders import Folder
from tillroll.sources.loads import BeforeCommit, BaseParquetTable
from tillroll.sources.records import RECORD_KEY, RecordTable


class Table(Protocol):
    """Interface for table storage. Writes return False if ``load_name`` has already been committed."""

    def exists(self) -> bool: ...

    def load_names(self) -> set[str]: ...

    def read(self) -> DataFrame: ...

    def append(
        self,
        df: DataFrame,
        load_name: str | None = None,
        before_commit: BeforeCommit | None = None,
    ) -> bool: ...

    def replace(
        self,
        df: DataFrame,
        load_name: str | None = None,
        before_commit: BeforeCommit | None = None,
    ) -> bool: ...


class TableStore(Protocol):
    """A directory or database that provides tables by name."""

    def table(self, name: str) -> Table: ...


class ParquetTable(BaseParquetTable):
    """An unpartitioned table that supports appends and full overwrites."""

    def append(
        self,
        df: DataFrame,
        load_name: str | None = None,
        before_commit: BeforeCommit | None = None,
    ) -> bool:
        """Append ``df`` atomically, creating the table if it does not exist."""
        self._require_same_columns(df)
        return self._write(df, "append", load_name, before_commit)

    def append_resumably(
        self,
        df: DataFrame,
        load_name: str,
        journal: Folder,
        before_commit: BeforeCommit | None = None,
    ) -> bool:
        """Append ``df`` resumably. All attempts must supply the same rows and use a ``journal`` dedicated to this load.

        Each attempt saves a manifest to the journal once all its files are written. If it is then interrupted, a retry
        validates and commits those files instead of rewriting them, unless files have since been added or removed.
        """
        staging_folder = Folder(self.spark, self._folder / "_unfinished")
        validate = before_commit or (lambda _: None)

        def build_manifest(attempt_id: str) -> str:
            return json.dumps(staging_folder.names(attempt_id))

        def write_manifest_and_validate(staged_df: DataFrame) -> None:
            attempt_id = PurePosixPath(staged_df.inputFiles()[0]).parent.name
            journal.write_text(attempt_id, build_manifest(attempt_id))
            validate(staged_df)

        resumable_id = next(
            (
                attempt_id
                for attempt_id in journal.names()
                if journal.read_text(attempt_id) == build_manifest(attempt_id)
            ),
            None,
        )
        if resumable_id is None or self.has_load(load_name):
            return self.append(df, load_name, write_manifest_and_validate)
        self._require_same_columns(df)
        validate(
            self.spark.read.schema(df.schema).parquet(staging_folder / resumable_id)
        )
        with self._new_load("append", load_name, df.schema) as pending_load:
            staging_folder.rename(resumable_id, PurePosixPath(pending_load.path).name)
        return True

    def replace(
        self,
        df: DataFrame,
        load_name: str | None = None,
        before_commit: BeforeCommit | None = None,
    ) -> bool:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, "replace", load_name, before_commit)

    def compact(self) -> None:
        """Compact many small loads, such as streaming micro-batches, into one. Load names stay reserved."""
        self.replace(self.read().hint("rebalance"))

    def read(self) -> DataFrame:
        """Read the latest full overwrite and all subsequent loads."""
        return self.spark.read.schema(self._schema()).parquet(*self.folders())

    def folders(self) -> list[str]:
        """Return the paths of the loads in the current snapshot."""
        loads = self._loads()
        last_overwrite_number = max(
            (load.number for load in loads if load.kind == "replace"), default=0
        )
        return [
            self._folder / load.folder
            for load in loads
            if load.number >= last_overwrite_number
        ]

    def _write(
        self,
        df: DataFrame,
        mode: str,
        load_name: str | None,
        before_commit: BeforeCommit | None,
    ) -> bool:
        if self.has_load(load_name):
            return False
        with self._new_load(mode, load_name, df.schema) as pending_load:
            df.write.parquet(pending_load.path)
            if before_commit:
                before_commit(
                    self.spark.read.schema(df.schema).parquet(pending_load.path)
                )
        return True


class TableFolder:
    """A table store with one subdirectory per Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str) -> ParquetTable:
        """Return a handle to the named table, which may not exist yet."""
        return ParquetTable(self.spark, f"{self.path}/{name}")

    def divided_table(self, name: str, partition_column: str) -> PartitionedTable:
        """Return a handle to a table partitioned by ``partition_column``."""
        return PartitionedTable(self.spark, f"{self.path}/{name}", partition_column)

    def monthly_table(self, name: str) -> MonthlyTable:
        """Return a handle to a table partitioned by month."""
        return MonthlyTable(self.spark, f"{self.path}/{name}")

    def bucketed_table(
        self, name: str, key: str, **bucket_options: int
    ) -> BucketedTable:
        """Return a handle to a table bucketed for lookups by ``key``."""
        return BucketedTable(self.spark, f"{self.path}/{name}", key, **bucket_options)

    def record_table(self, name: str, **bucket_options: int) -> RecordTable:
        """Return a handle to a table that supports upserts."""
        return RecordTable(self.spark, f"{self.path}/{name}", **bucket_options)


def open_table(
    spark: SparkSession, path: str
) -> ParquetTable | PartitionedTable | RecordTable:
    """Open a table, inferring its type from its metadata. Defaults to ``ParquetTable`` if it does not exist yet."""
    table = ParquetTable(spark, path)
    match table.notes():
        case {"key": key}:
            return (
                RecordTable(spark, path)
                if key == RECORD_KEY
                else BucketedTable(spark, path, key)
            )
        case {"column": "month_start"}:
            return MonthlyTable(spark, path)
        case {"column": column}:
            return PartitionedTable(spark, path, column)
    return table


def write_concurrently(
    spark: SparkSession, write_fns: Sequence[Callable[..., object]]
) -> None:
    """Run a few writes concurrently, committing none until all are staged. Each must accept ``before_commit``."""
    commit_barrier = Barrier(len(write_fns))

    def run_write(write_fn: Callable[..., object]) -> None:
        # Suppress barrier errors from writes aborted by another write's failure, so the root cause is raised.
        with suppress(BrokenBarrierError):
            try:
                write_fn(before_commit=lambda _: commit_barrier.wait())
            except BaseException:
                commit_barrier.abort()
                raise

    run_concurrently(spark, run_write, write_fns)
