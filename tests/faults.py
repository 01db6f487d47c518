"""Fault injection helpers that fail a job at a specific point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.folders import Folder

INJECTED_FAILURE_MESSAGE = "stopped for the test"


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails after a delay, giving the other tasks time to finish."""
    delay_expr = F.java_method(
        F.lit("java.lang.Thread"), F.lit("sleep"), F.lit(300).cast("long")
    ).isNotNull()
    return df.unionByName(
        df.coalesce(1).withColumn(
            "item_category", F.when(delay_expr, F.raise_error(INJECTED_FAILURE_MESSAGE))
        )
    )


@contextmanager
def stopped_before_publishing(table_path: str) -> Iterator[None]:
    """Inject a failure between writing and committing a load of this table, and assert that the block raises it."""
    original_rename = Folder.rename

    def rename_or_fail(folder: Folder, old: str, new: str) -> None:
        if folder.path == table_path:
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)
        original_rename(folder, old, new)

    with mock.patch.object(Folder, "rename", rename_or_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
