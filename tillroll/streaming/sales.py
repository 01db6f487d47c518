"""Incremental sales totals over a stream that may contain arbitrarily late corrections to earlier records."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount, round_money
from tillroll.functions.periods import calendar_date, period_start
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sales import sales_rank_order
from tillroll.streaming.job import OutlierScreeningJob, get_batch_load_name

# Running totals use decimals so that retracting an amount exactly cancels adding it.
_MONEY_DECIMAL_TYPE = "decimal(38,12)"


class CorrectedTotals(OutlierScreeningJob):
    """Sums the latest version of each record, if it is complete and within the historical outlier bounds.

    A streaming aggregation can only add, whereas a correction must retract the record's previous contribution,
    possibly from another group. Each micro-batch is therefore upserted into a ``RecordTable``, and the resulting
    additions and retractions are applied to the stored totals. Earlier purchases are not re-aggregated, and only the
    buckets containing the batch's records are read. ``bucket_options`` sizes the buckets as in ``BucketedTable``.
    """

    def __init__(self, spark: SparkSession, folder: str, **bucket_options: int):
        super().__init__(spark, folder)
        self.records = self.folder.record_table("records", **bucket_options)
        self.report = self.folder.table("report")
        self._totals = self.folder.table("totals")

    @abstractmethod
    def groups(self) -> dict[str, Column]:
        """Return the grouping expressions, keyed by column name."""

    @abstractmethod
    def finish(self, totals_df: DataFrame) -> DataFrame:
        """Build the report from the ``total_amount`` and ``record_count`` of each group."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = get_batch_load_name(batch_id)
        group_keys = self.groups()
        self.records.merge(batch_df, load_name)
        changes_df = self.records.changes(load_name).filter(self.bounds.passes())
        amounts_df = changes_df.withColumns(group_keys).select(
            *group_keys,
            (F.col("sign") * line_amount())
            .cast(_MONEY_DECIMAL_TYPE)
            .alias("total_amount"),
            F.col("sign").cast("long").alias("record_count"),
        )
        if self._totals.exists():
            amounts_df = amounts_df.unionByName(self._totals.read())
        totals_df = amounts_df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in ("total_amount", "record_count"))
        )
        self._totals.replace(totals_df.filter(F.col("record_count") > 0), load_name)
        rounded_df = self._totals.read().withColumn(
            "total_amount", round_money("total_amount").cast("double")
        )
        self.report.replace(self.finish(rounded_df), load_name)


class StreamingDailySales(CorrectedTotals):
    """Maintains daily sales totals and record counts in ``report``."""

    def groups(self) -> dict[str, Column]:
        return {"transaction_date": calendar_date("transaction_date")}

    def finish(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumnRenamed("total_amount", "total_sales")


class StreamingTopCategories(CorrectedTotals):
    """Maintains the ``top_n`` best-selling categories of each week in ``report``."""

    def __init__(
        self, spark: SparkSession, folder: str, top_n: int = 3, **bucket_options: int
    ):
        super().__init__(spark, folder, **bucket_options)
        self.top_n = top_n

    def groups(self) -> dict[str, Column]:
        return {
            "week_start": period_start("transaction_date", "W"),
            "item_category": F.col("item_category"),
        }

    def finish(self, totals_df: DataFrame) -> DataFrame:
        top_categories_df = top_per_group(
            totals_df, ["week_start"], sales_rank_order(), self.top_n
        )
        return top_categories_df.select(
            "week_start", "sales_rank", "item_category", "total_amount"
        )
