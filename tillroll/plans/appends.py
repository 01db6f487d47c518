"""Idempotent appends that deduplicate each batch against the target table."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleansing import drop_missing
from tillroll.operators.deliveries import earliest_deliveries
from tillroll.operators.differences import find_new_rows
from tillroll.operators.extracts import is_in_months, get_distinct_months
from tillroll.operators.joins import rows_with_keys
from tillroll.operators.sales import with_line_total
from tillroll.scratch import checkpoint, stage
from tillroll.sources.tables import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendOutcome:
    """Counts of a batch's complete deliveries by outcome.

    Attributes:
        appended: Written as new records.
        already_added: Skipped because an earlier batch already loaded the record.
        repeated: Skipped as duplicates of a record appended in this batch.
    """

    appended: int
    already_added: int
    repeated: int


def append_new_rows(incoming_df: DataFrame, target: Table) -> DataFrame:
    """Append and return the complete rows of an overlapping export that are not yet in ``target``.

    There is no unique key and identical rows can be real purchases, so this appends the multiset difference
    between the export and the table. Only existing rows in the export's months are compared.
    """
    new_df = with_line_total(drop_missing(incoming_df))
    if target.exists():
        new_df = stage(
            find_new_rows(
                target.read().filter(is_in_months(get_distinct_months(new_df))), new_df
            ),
            "new-rows",
        )
    if not (target.exists() and new_df.isEmpty()):
        target.append(new_df)
    return new_df


def append_new_records(deliveries_df: DataFrame, target: Table) -> AppendOutcome:
    """Append the earliest complete delivery of each new ``record_id``. Existing records are never updated."""
    complete_df = drop_missing(deliveries_df)
    is_first_load = not target.exists()
    batch_df = earliest_deliveries(complete_df, F.count("*").alias("deliveries"))
    if is_first_load:
        batch_df = batch_df.withColumn("is_stored", F.lit(False))
    else:
        existing_ids_df = rows_with_keys(
            target.read().select("record_id"), complete_df, "record_id"
        )
        batch_df = batch_df.join(
            existing_ids_df.withColumn("is_stored", F.lit(True)), "record_id", "left"
        )
    batch_df = checkpoint(batch_df.fillna(False, ["is_stored"]))
    is_new = ~F.col("is_stored")
    [(appended, already_added, repeated)] = batch_df.agg(
        F.count_if(is_new),
        F.sum(F.when(~is_new, F.col("deliveries"))),
        F.sum(F.when(is_new, F.col("deliveries") - 1)),
    ).collect()
    if appended or is_first_load:
        target.append(
            with_line_total(batch_df.filter(is_new).drop("deliveries", "is_stored"))
        )
    outcome = AppendOutcome(appended, already_added or 0, repeated or 0)
    _log.info(
        "Appended %d records; skipped %d deliveries as already added and %d as repeated",
        *astuple(outcome),
    )
    return outcome
