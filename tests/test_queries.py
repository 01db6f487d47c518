"""Validate each built-in query against its DuckDB reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

from tests.comparing import assert_matches_sql
from tests.explaining import (
    PYTHON_OR_CROSS_JOIN,
    SINGLE_PARTITION_WINDOW,
    run_and_capture_plans,
)
from tillroll import queries

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(queries.__path__, "tillroll.queries.")
]
QUERIES = {
    name: (function, getattr(module, f"{name.upper()}_SQL", None))
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ != "tillroll.queries.inputs"
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
WITH_SQL = [name for name, (_, sql) in QUERIES.items() if sql]
WITHOUT_SQL = [name for name, (_, sql) in QUERIES.items() if not sql]
# A single-partition window is acceptable here: the final step has only one row per day or month.
CALENDAR_SERIES = {
    "daily_sales_trend",
    "daily_sales_anomalies",
    "rolling_active_users",
    "monthly_user_lifecycle",
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_distributed_plan_and_matches_sql(spark, small_data, name):
    query, sql = QUERIES[name]
    result_df, plans = run_and_capture_plans(query, spark, small_data)
    assert not any(map(PYTHON_OR_CROSS_JOIN.search, plans))
    assert any(map(SINGLE_PARTITION_WINDOW.search, plans)) == (name in CALENDAR_SERIES)
    if sql:
        assert_matches_sql(result_df, sql, small_data)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, awkward_data, as_if_large, name
):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, awkward_data), sql, awkward_data)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_empty_tables(spark, empty_data, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, empty_data), sql, empty_data)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_sketches_and_models_handle_empty_tables(spark, empty_data, name):
    query, _ = QUERIES[name]
    result_df = query(spark, empty_data)
    single_noop_iteration = [(1, 0, 0, 0, None, None)]
    assert result_df.collect() == (
        single_noop_iteration if name == "repeated_outlier_removal" else []
    )
    assert "void" not in dict(result_df.dtypes).values()
