"""Helpers for inspecting a query's physical plans, including those of intermediate checkpoints and writes."""

from __future__ import annotations

import re
from collections.abc import Callable
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

PYTHON_OR_CROSS_JOIN = re.compile(
    r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin"
)
SINGLE_PARTITION_WINDOW = re.compile(
    r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def run_and_capture_plans(
    query: Callable, spark: SparkSession, data_dir: str, with_writes: bool = False
) -> tuple[DataFrame, list[str]]:
    """Return the query result and the physical plans of its checkpoints, Parquet writes (optional) and result."""
    dataframe_cls = type(spark.range(1))
    with (
        mock.patch.object(
            dataframe_cls,
            "checkpoint",
            autospec=True,
            side_effect=dataframe_cls.checkpoint,
        ) as checkpoint_spy,
        mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
    ):
        result = query(spark, data_dir)
    written_dfs = (
        [call.args[0]._df for call in write_spy.call_args_list] if with_writes else []
    )
    return result, [
        _get_initial_plan(df)
        for df in [
            *(call.args[0] for call in checkpoint_spy.call_args_list),
            *written_dfs,
            result,
        ]
    ]


def count_table_scans(
    table_name: str, query: Callable, spark: SparkSession, data_dir: str
) -> int:
    """Count scans of a source table across the query's checkpoints, Parquet writes and result."""
    _, plans = run_and_capture_plans(query, spark, data_dir, with_writes=True)
    return sum(
        len(re.findall(rf"FileScan .*/{table_name}\.parquet", plan)) for plan in plans
    )


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count rows read by Parquet scans in the final stage of an already collected DataFrame."""
    leaves = (
        collected_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "Scan parquet" in scan.nodeName()
    )


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Count shuffle records written for an already collected DataFrame, excluding shuffles upstream of checkpoints."""
    total = 0
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def _get_initial_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[-1]
    )
