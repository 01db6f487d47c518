"""Atomic writes to Parquet directories, so a failed job cannot corrupt a table.

Spark's ``append`` mode can leave partial output after a failure, and ``overwrite`` deletes data before writing. Here
each write is a *load*: it is staged in a hidden directory and committed with a single rename. A load may have a
name, and each name is committed only once, which makes reruns and replayed micro-batches idempotent.

Tables require a single writer at a time and a file system with atomic directory renames. Files are never deleted, so
a DataFrame returned by ``read`` remains a snapshot of the table at the time of the call.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.folders import Folder

_LOAD_NAME_PATTERN = r"[A-Za-z0-9_.-]{1,128}"
_LOAD_FOLDER_REGEX = re.compile(
    rf"load=(\d+)-(append|replace|parts)-({_LOAD_NAME_PATTERN})"
)
_METADATA_FILE = "_table.json"

# Pre-commit hook, called with a load's rows after they are written but before they are visible. Raising aborts the load.
BeforeCommit = Callable[[DataFrame], object]


def validate_load_name(load_name: str) -> str:
    """Return ``load_name`` if it is safe to use in a path or SQL literal, otherwise raise ``ValueError``."""
    if not re.fullmatch(_LOAD_NAME_PATTERN, load_name):
        raise ValueError(
            f"A load name has 1 to 128 letters, digits, '_', '.' or '-', unlike {load_name!r}"
        )
    return load_name


class _Load(NamedTuple):
    number: int
    kind: str
    name: str
    folder: str


class _PendingLoad(NamedTuple):
    path: str
    folder: str
    notes: dict


class BaseParquetTable:
    """Base class for Parquet tables that tracks committed loads and the metadata of the latest one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._last_notes: tuple[str | None, dict] = None, {}

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._loads())

    def load_names(self) -> set[str]:
        """Return the names of all committed loads."""
        return {load.name for load in self._loads()}

    def has_load(self, load_name: str | None) -> bool:
        """Return whether a load with this name has been committed."""
        return load_name is not None and load_name in self.load_names()

    def notes(self) -> dict:
        """Return the schema and partitioning metadata, or an empty dict if the table does not exist."""
        loads = self._loads()
        if loads and loads[-1].folder != self._last_notes[0]:
            self._last_notes = loads[-1].folder, json.loads(
                self._folder.read_text(f"{loads[-1].folder}/{_METADATA_FILE}")
            )
        return self._last_notes[1]

    def _loads(self) -> list[_Load]:
        matches = filter(None, map(_LOAD_FOLDER_REGEX.fullmatch, self._folder.names()))
        return sorted(
            _Load(int(match[1]), match[2], match[3], match[0]) for match in matches
        )

    def _schema(self) -> StructType:
        if not (metadata := self.notes()):
            raise FileNotFoundError(f"Nothing to read in {self.path}")
        return StructType.fromJson(metadata["schema"])

    def _require_same_columns(self, df: DataFrame) -> None:
        if self.exists():
            expected_dtypes = {
                field.name: field.dataType.simpleString() for field in self._schema()
            }
            if expected_dtypes != dict(df.dtypes):
                raise ValueError(
                    f"{self.path} has the columns {expected_dtypes}, but the load has {dict(df.dtypes)}"
                )

    @contextmanager
    def _new_load(
        self, mode: str, load_name: str | None, schema: StructType
    ) -> Iterator[_PendingLoad]:
        """Yield a pending load with a staging path, and commit it if the block succeeds."""
        attempt_id = uuid.uuid4().hex
        load_number = max((load.number for load in self._loads()), default=0) + 1
        staging_folder = f"_unfinished/{attempt_id}"
        final_folder = f"load={load_number:06d}-{mode}-{validate_load_name(load_name or attempt_id)}"
        # Only a full overwrite can change the columns or their order.
        table_schema = (
            schema if mode == "replace" or load_number == 1 else self._schema()
        )
        pending_load = _PendingLoad(
            self._folder / staging_folder,
            final_folder,
            {"schema": table_schema.jsonValue()},
        )
        yield pending_load
        self._folder.write_text(
            f"{staging_folder}/{_METADATA_FILE}", json.dumps(pending_load.notes)
        )
        self._folder.rename(staging_folder, final_folder)
