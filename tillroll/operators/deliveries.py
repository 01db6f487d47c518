"""Deduplicate a feed that contains redeliveries and corrections to one delivery per record.

Uses aggregations rather than window functions, so frequently resent records are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each ``record_id``, without merging in values from earlier deliveries."""
    return _deduplicate_by_record_id(deliveries, F.max_by)


def earliest_deliveries(deliveries: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the earliest delivery for each ``record_id``, with optional aggregates over all of its deliveries."""
    return _deduplicate_by_record_id(deliveries, F.min_by, *agg_exprs)


def _deduplicate_by_record_id(
    deliveries: DataFrame,
    select_by: Callable[[Column, str], Column],
    *agg_exprs: Column,
) -> DataFrame:
    payload = F.struct(*deliveries.drop("record_id").columns)
    deduplicated_df = deliveries.groupBy("record_id").agg(
        select_by(payload, "arrived_at").alias("chosen"), *agg_exprs
    )
    return deduplicated_df.select("record_id", "chosen.*", *deduplicated_df.columns[2:])
