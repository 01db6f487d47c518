"""Queries for the full cleansing pipeline, its individual steps, and audits of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit, cleansing, moments, outliers
from tillroll.queries.inputs import (
    IS_COMPLETE,
    OUTLIER_REASON_COLUMNS,
    WITH_SALES,
    WITHIN_HISTORY_BOUNDS,
    create_scratch_folder,
    history,
    outlier_ctes_sql,
)
from tillroll.queries.text import MARKETPLACE_ROWS
from tillroll.sources.dataset import read_table


def cleanse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows, price outliers and quantity outliers from the history, in that order."""
    return cleansing.cleanse(history(spark, data_dir))


CLEANSE_TRANSACTIONS_SQL = f"{WITH_SALES} SELECT * FROM cleansed"


def cleanse_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the history, deduplicating rows before computing the outlier statistics."""
    return cleansing.cleanse(
        history(spark, data_dir), cleansing.CleansingRules(drop_duplicates=True)
    )


CLEANSE_WITHOUT_DUPLICATES_SQL = f"""
WITH distinct_rows AS (SELECT DISTINCT * FROM raw_transactions WHERE {IS_COMPLETE}),
    {outlier_ctes_sql("distinct_rows", "cleansed")}
SELECT * FROM cleansed"""


def cleanse_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse a source with string dates and extra columns. A null in an extra column also drops the row."""
    return cleansing.cleanse(read_table(spark, data_dir, "marketplace_transactions"))


CLEANSE_MARKETPLACE_SQL = f"""
WITH dated AS ({MARKETPLACE_ROWS}), {outlier_ctes_sql("dated", "cleansed")} SELECT * FROM cleansed"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop history rows that contain a null or NaN."""
    return cleansing.drop_missing(history(spark, data_dir))


DROP_MISSING_SQL = f"SELECT * FROM raw_transactions WHERE {IS_COMPLETE}"


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the history."""
    return cleansing.drop_duplicates(history(spark, data_dir))


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM raw_transactions"


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of price and quantity over complete, finite rows."""
    return moments.column_moments(
        cleansing.drop_missing_and_infinite(history(spark, data_dir)),
        outliers.OUTLIER_COLUMNS,
    )


COLUMN_MOMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS value_count, avg({column}) AS mean_value,
               stddev_pop({column}) AS std_dev
        FROM raw_transactions WHERE {IS_COMPLETE} AND isfinite(item_price)"""
    for column in outliers.OUTLIER_COLUMNS
)


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every complete row with the z-score of its price."""
    return outliers.with_z_score(drop_missing(spark, data_dir), "item_price")


ZSCORE_SQL = f"""{WITH_SALES}
SELECT *, (SELECT (item_price - mean) / nullif(std, 0) FROM cleansed_price) AS z_score FROM complete"""


def zscore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows whose price is within three standard deviations of the mean."""
    return outliers.remove_outliers(drop_missing(spark, data_dir), ["item_price"])


ZSCORE_FILTER_SQL = f"{WITH_SALES} SELECT * FROM cleansed_half"


def zscore_filter_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter complete rows by price z-score, then by quantity z-score computed over the remaining rows."""
    return outliers.remove_outliers(
        drop_missing(spark, data_dir), ["item_price", "quantity"]
    )


ZSCORE_FILTER_CHAIN_SQL = CLEANSE_TRANSACTIONS_SQL


def cleansing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cleansing step's input and output row counts, with the statistics and bounds it used."""
    return audit.cleansing_funnel(history(spark, data_dir))


CLEANSING_FUNNEL_SQL = f"""{WITH_SALES},
    steps (step_name, rows_in, rows_out, mean_value, std_dev) AS (
        SELECT 'missing', (SELECT count(*) FROM raw_transactions), (SELECT count(*) FROM complete), NULL, NULL
        UNION ALL
        SELECT 'item_price', (SELECT count(*) FROM complete), (SELECT count(*) FROM cleansed_half), mean, std
        FROM cleansed_price
        UNION ALL
        SELECT 'quantity', (SELECT count(*) FROM cleansed_half), (SELECT count(*) FROM cleansed), mean, std
        FROM cleansed_quantity)
SELECT *, mean_value - 3 * std_dev AS lower_bound, mean_value + 3 * std_dev AS upper_bound FROM steps"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows, with their rejection reason and z-score, to a quarantine table and read it back."""
    quarantine_table = create_scratch_folder(spark).table("quarantine")
    quarantine_table.replace(audit.rejected_rows(history(spark, data_dir)))
    return quarantine_table.read()


REJECTED_ROWS_SQL = f"""{WITH_SALES}
SELECT *, {OUTLIER_REASON_COLUMNS} FROM complete WHERE ({WITHIN_HISTORY_BOUNDS}) IS NOT TRUE
UNION ALL
SELECT *, 'missing', NULL FROM raw_transactions WHERE NOT ({IS_COMPLETE})"""


def outlier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, user count and total sales left after cleansing at z-score thresholds from 1 to 5."""
    return audit.threshold_sweep(history(spark, data_dir))


OUTLIER_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""(WITH complete AS ({DROP_MISSING_SQL}), {outlier_ctes_sql("complete", "kept", threshold)}
         SELECT {threshold}::DOUBLE AS threshold, (SELECT count(*) FROM kept_half) AS rows_after_price,
                count(*) AS rows_kept, count(DISTINCT user_id) AS users_kept,
                coalesce(round(sum(item_price * quantity), 6), 0) AS total_amount
         FROM kept)"""
    for threshold in (1, 2, 2.5, 3, 4, 5)
)


def repeated_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers iteratively until convergence, store the remaining rows, and return the iteration log."""
    inliers_df, iteration_log_df = audit.remove_outliers_iteratively(
        history(spark, data_dir)
    )
    create_scratch_folder(spark).table("survivors").replace(inliers_df)
    return iteration_log_df
