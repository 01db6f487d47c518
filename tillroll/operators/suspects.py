"""Detection of suspicious rows that global outlier tests and exact deduplication miss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.missing import is_finite
from tillroll.functions.periods import time_slot
from tillroll.operators.cleansing import drop_missing, drop_missing_and_infinite
from tillroll.operators.joins import skew_aware_join
from tillroll.operators.moments import value_counts
from tillroll.operators.outliers import DEFAULT_THRESHOLD
from tillroll.operators.quantiles import exact_quantiles
from tillroll.session import get_shuffle_partitions

_DUPLICATE_KEY_COLUMNS = (
    "user_id",
    "item_id",
    "item_category",
    "item_price",
    "quantity",
)
_COMPARISON_DECIMALS = 6
# Buckets must be small, so that a key too infrequent to skew its bucket adds little load to its task.
_BUCKETS_PER_TASK = 16


def category_price_outliers(
    df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return rows whose price is an outlier within their category, with the per-category ``z_score``."""
    valid_df = drop_missing_and_infinite(df)
    price = F.col("item_price").cast("double")
    category_stats_df = valid_df.groupBy("item_category").agg(
        F.avg(price).alias("category_mean"),
        F.when(F.min(price) < F.max(price), F.stddev_pop(price)).alias("category_std"),
        F.count("*").alias("row_count"),
    )
    return (
        skew_aware_join(valid_df, category_stats_df, ["item_category"])
        .withColumn(
            "z_score",
            F.try_divide(price - F.col("category_mean"), F.col("category_std")),
        )
        .filter(_is_out_of_bounds(F.col("z_score"), -threshold, threshold))
        .drop("category_mean", "category_std")
    )


def median_prices(counts_df: DataFrame) -> DataFrame:
    """Compute the exact ``median_price`` of each item's finite prices, from ``value_counts`` by item and price."""
    valid_df = counts_df.filter(F.col("item_id").isNotNull() & is_finite("item_price"))
    medians_df = exact_quantiles(
        valid_df, "item_price", [0.5], ["item_id"], weight="row_count"
    )
    return medians_df.select("item_id", F.col("quantiles")[0].alias("median_price"))


def item_price_outliers(df: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return rows priced over ``factor`` times above or below the item's median, e.g. a misplaced decimal point."""
    valid_df = drop_missing_and_infinite(df)
    counts_df = value_counts(valid_df, ["item_id", "item_price"])
    item_counts_df = counts_df.groupBy("item_id").agg(
        F.sum("row_count").alias("row_count")
    )
    median = F.col("median_price")
    return (
        skew_aware_join(
            valid_df,
            median_prices(counts_df).join(item_counts_df, "item_id"),
            ["item_id"],
        )
        .withColumn("price_ratio", F.when(median > 0, F.col("item_price") / median))
        .filter(_is_out_of_bounds(F.col("price_ratio"), 1 / factor, factor))
    )


def double_submissions(df: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find bursts of duplicate rows (ignoring the timestamp), each at most ``within_seconds`` after the previous one.

    Eagerly scans the ids once to detect skewed keys. Their rows are pre-aggregated into ``within_seconds`` time slots,
    since duplicates in one slot always belong to the same burst. A hot key thus contributes only one row per slot to
    the window. Pre-aggregation would barely reduce the other rows, so they skip it and are shuffled only once.
    """
    event_time = F.col("transaction_date")
    max_gap = F.lit(timedelta(seconds=within_seconds))
    complete_df = drop_missing(df)
    is_skewed = _is_in_skewed_bucket(df, ["user_id", "item_id"])
    preaggregated_df = (
        complete_df.filter(is_skewed)
        .groupBy(
            *_DUPLICATE_KEY_COLUMNS, time_slot(event_time, within_seconds).alias("slot")
        )
        .agg(
            F.min(event_time).alias("start"),
            F.max(event_time).alias("end"),
            F.count("*").alias("lines"),
        )
    )
    line_hash = F.xxhash64(*_DUPLICATE_KEY_COLUMNS)
    slots_df = (
        complete_df.filter(~is_skewed)
        .select(*_DUPLICATE_KEY_COLUMNS, event_time.alias("start"))
        .unionByName(preaggregated_df, allowMissingColumns=True)
        .repartition(line_hash)
        # Fill in the defaults after repartitioning to reduce shuffle size.
        .withColumns(
            {"end": F.coalesce("end", "start"), "lines": F.coalesce("lines", F.lit(1))}
        )
        .withColumn("line_hash", line_hash)
    )
    # Put the hash first so that nearly every sort comparison is resolved on a single integer.
    key_window = Window.partitionBy("line_hash", *_DUPLICATE_KEY_COLUMNS).orderBy(
        "start"
    )
    burst_flags = {
        "continues": F.coalesce(
            F.col("start") - F.lag("end").over(key_window) <= max_gap, F.lit(False)
        ),
        "is_continued": F.lead("start").over(key_window) - F.col("end") <= max_gap,
    }
    return (
        slots_df.withColumns(burst_flags)
        .filter((F.col("lines") > 1) | F.col("continues") | F.col("is_continued"))
        .withColumn("burst", F.count_if(~F.col("continues")).over(key_window))
        .groupBy(*_DUPLICATE_KEY_COLUMNS, "burst")
        .agg(
            F.min("start").alias("first_at"),
            F.max("end").alias("last_at"),
            F.sum("lines").alias("row_count"),
        )
        .drop("burst")
    )


def _is_in_skewed_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return true where ``keys`` hash to a bucket over twice the average size, as hot keys do.

    The bucket count scales with the number of shuffle partitions, regardless of row count or key cardinality.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    bucket_sizes = dict(
        drop_missing(df.select(*keys)).groupBy(bucket).count().collect()
    )
    avg_size = sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > 2 * avg_size]
    )


def _is_out_of_bounds(value: Column, lower: float, upper: float) -> Column:
    """Return true outside the bounds. Rounding guards against floating-point error; it is slow, so it runs second."""
    return ~value.between(lower, upper) & ~F.round(value, _COMPARISON_DECIMALS).between(
        lower, upper
    )
