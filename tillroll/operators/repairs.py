"""Alternatives to dropping dirty rows: impute missing values and normalise category spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import most_frequent, spelling_key
from tillroll.functions.missing import is_present
from tillroll.operators.joins import skew_aware_join
from tillroll.operators.moments import value_counts
from tillroll.operators.suspects import median_prices


def fill_missing_values(df: DataFrame) -> DataFrame:
    """Return only the rows missing a category or price, with values imputed from other rows of the same item.

    Uses the item's most frequent category and its median price. If the item has no known value, the result is
    null. ``category_filled`` and ``price_filled`` flag which values were imputed.
    """
    price_field = df.schema["item_price"]
    has_category = F.col("item_category").isNotNull()
    has_price = is_present(price_field)
    is_incomplete = ~(has_category & has_price)

    counts_df = value_counts(df, ["item_id", "item_category", "item_price"])
    category_modes_df = (
        counts_df.filter(has_category)
        .groupBy("item_id", "item_category")
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy("item_id")
        .agg(most_frequent("item_category").alias("usual_category"))
    )
    fill_values_df = (
        counts_df.filter(is_incomplete)
        .groupBy("item_id")
        .agg(F.sum("row_count").alias("row_count"))
        .join(category_modes_df, "item_id", "left")
        .join(median_prices(counts_df), "item_id", "left")
    )
    imputed_columns = {
        "item_category": F.coalesce("item_category", "usual_category"),
        "item_price": F.when(has_price, F.col("item_price")).otherwise(
            F.col("median_price").cast(price_field.dataType)
        ),
        "category_filled": ~has_category & F.col("usual_category").isNotNull(),
        "price_filled": ~has_price & F.col("median_price").isNotNull(),
    }
    incomplete_df = skew_aware_join(
        df.filter(is_incomplete), fill_values_df, ["item_id"], "left"
    )
    return incomplete_df.withColumns(imputed_columns).drop(
        "usual_category", "median_price"
    )


def merge_category_spellings(df: DataFrame) -> DataFrame:
    """Map each spelling of a category to the most frequent one that differs only in case, spacing or Unicode form."""
    spellings_df = value_counts(
        df.filter(F.col("item_category").isNotNull()), ["item_category"]
    )
    spellings_df = spellings_df.withColumn(
        "spelling_key", spelling_key("item_category")
    )
    canonical_df = spellings_df.groupBy("spelling_key").agg(
        most_frequent("item_category").alias("canonical_category"),
        F.count("*").alias("spelling_count"),
    )
    canonical_df = canonical_df.withColumn("row_count", F.col("spelling_count"))
    return skew_aware_join(spellings_df, canonical_df, ["spelling_key"]).drop(
        "spelling_key"
    )
