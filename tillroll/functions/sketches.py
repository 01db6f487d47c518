"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName

# 2**14 registers take 16 KB at most and give a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate integer or string values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _REGISTER_BITS)


def merge_sketches(sketch: ColumnOrName) -> Column:
    """Aggregate sketches into their union. A value present in several sketches is counted once."""
    return F.hll_union_agg(sketch)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch."""
    return F.hll_sketch_estimate(sketch)
