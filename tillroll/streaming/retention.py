"""Monthly cohort retention, bootstrapped from historical data and updated incrementally from a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.periods import period_start, periods_between
from tillroll.operators.cleansing import cleanse_incremental
from tillroll.operators.cohorts import (
    retention,
    aggregate_user_periods,
    with_retention_rate,
)
from tillroll.session import get_shuffle_partitions
from tillroll.streaming.job import (
    OutlierScreeningJob,
    get_batch_load_name,
    read_parquet_stream,
    rebuild_state,
)


class StreamingRetention(OutlierScreeningJob):
    """Maintains the retention table in ``report`` and each user's active months in Spark's state store.

    A micro-batch looks up only its own users, regardless of how their IDs are distributed. It retracts their previous
    months from their previous cohort and adds the updated months to their current cohort. A late-arriving purchase can
    move a user to an earlier cohort. Historical months are loaded into the state with the first micro-batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.report = self.folder.table("report")
        self._history = self.folder.table("history")

    def start_from(self, cleansed_df: DataFrame) -> None:
        self._history.replace(aggregate_user_periods(cleansed_df))
        self.report.replace(retention(self._history.read()))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return each user's active months ``before`` and ``after`` the micro-batch.

        In a stream, ``current_timestamp`` is the micro-batch timestamp, even on replay, so it identifies new visits.
        Salting spreads a hot user key across all tasks and limits the number of visits kept per month.
        """
        month = period_start("transaction_date", "M").alias("active_in")
        salt = F.pmod(
            F.spark_partition_id(), F.lit(get_shuffle_partitions(self.spark))
        ).alias("salt")
        incoming_df = (
            cleanse_incremental(stream_df, self.bounds)
            .select("user_id", month, salt)
            .dropDuplicates()
            .drop("salt")
        )
        [history_folder] = self._history.folders()
        history_df = read_parquet_stream(
            self.spark, history_folder, self._history.read().schema
        )
        visits_df = incoming_df.withColumn(
            "seen_at", F.current_timestamp()
        ).unionByName(history_df, allowMissingColumns=True)

        users_df = visits_df.groupBy("user_id").agg(
            F.collect_set(F.struct("active_in", "seen_at")).alias("visits")
        )
        prior_visits = F.filter(
            "visits", lambda visit: ~visit["seen_at"].eqNullSafe(F.current_timestamp())
        )
        return users_df.select(
            F.array_distinct(prior_visits["active_in"]).alias("before"),
            F.array_distinct("visits.active_in").alias("after"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = batch_df.filter(F.size("after") > F.size("before"))
        deltas_df = changed_df.select(
            F.inline(
                F.concat(
                    _get_retention_cells("after", 1), _get_retention_cells("before", -1)
                )
            )
        )
        counts_df = (
            self.report.read()
            .select("cohort", "period", "retained_users")
            .unionByName(deltas_df)
        )
        retained_df = counts_df.groupBy("cohort", "period").agg(
            F.sum("retained_users").alias("retained_users")
        )
        report_df = with_retention_rate(retained_df.filter(F.col("retained_users") > 0))
        if not self.report.replace(report_df, get_batch_load_name(batch_id)):
            rebuild_state(batch_df)


def _get_retention_cells(months_column: str, delta: int) -> Column:
    """Map a user's active months to (cohort, period) retention cells, with ``retained_users`` set to ``delta``."""

    def build_cell(month: Column) -> Column:
        cohort = F.array_min(months_column)
        period = periods_between(cohort, month, "M")
        return F.struct(
            cohort.alias("cohort"),
            period.alias("period"),
            F.lit(delta).alias("retained_users"),
        )

    return F.transform(months_column, build_cell)
