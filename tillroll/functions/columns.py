"""Helpers for referencing columns and controlling how often they are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. Names from file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column, treating the name literally. A Column is returned unchanged."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Spark inlines a regular column's expression into every filter that references it, and prunes it if it is unused.
    Wrapping it in a single-element generator prevents both, which matters when parsing is expensive or validates data.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
