"""Comparing tables that have no key. Equal rows can be real purchases, so the number of copies matters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.periods import calendar_date
from tillroll.operators.fan_out import replicate_rows


def count_row_occurrences(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each distinct row of either table, with ``stored_copies`` and ``fresh_copies``.

    Null equals null and NaN equals NaN. It is a single aggregation, so copies collapse before the shuffle.
    """
    both = stored.withColumn("is_fresh", F.lit(False)).unionByName(
        fresh.withColumn("is_fresh", F.lit(True))
    )
    return both.groupBy(*map(as_column, stored.columns)).agg(
        F.count_if(~F.col("is_fresh")).alias("stored_copies"),
        F.count_if("is_fresh").alias("fresh_copies"),
    )


def diff_rows(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """What turns ``stored`` into ``wanted``: rows with a ``change_type``, 'insert' or 'delete', and ``copies``."""
    surplus = F.col("fresh_copies") - F.col("stored_copies")
    return (
        count_row_occurrences(stored, wanted)
        .filter(surplus != 0)
        .withColumns(
            {
                "change_type": F.when(surplus > 0, "insert").otherwise("delete"),
                "copies": F.abs(surplus),
            }
        )
        .drop("stored_copies", "fresh_copies")
    )


def find_new_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The incoming rows beyond their stored copies.

    This is ``incoming.exceptAll(stored)``, except that no single task has to produce all copies of one row.
    """
    inserts = diff_rows(stored, incoming).filter(F.col("change_type") == "insert")
    return replicate_rows(inserts, F.col("copies"), "copy_no").drop(
        "change_type", "copies", "copy_no"
    )


def reconcile_by_day(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Per day, how many rows each side has, how many of them match, and what is left of each."""
    return (
        count_row_occurrences(stored, extract)
        .groupBy(calendar_date("transaction_date").alias("transaction_date"))
        .agg(
            F.sum("stored_copies").alias("stored_rows"),
            F.sum("fresh_copies").alias("extract_rows"),
            F.sum(F.least("stored_copies", "fresh_copies")).alias("matched_rows"),
        )
        .withColumn("only_stored", F.col("stored_rows") - F.col("matched_rows"))
        .withColumn("only_extract", F.col("extract_rows") - F.col("matched_rows"))
    )
