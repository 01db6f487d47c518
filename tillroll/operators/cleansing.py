"""The cleansing stage: drop incomplete rows, parse dates, then drop price and quantity outliers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.columns import with_column_evaluated_once
from tillroll.functions.missing import is_complete, is_finite
from tillroll.functions.text_forms import iso_timestamp, fail_if_unparsed
from tillroll.operators.outliers import (
    DEFAULT_THRESHOLD,
    OUTLIER_COLUMNS,
    OutlierBounds,
)
from tillroll.schema import require_columns
from tillroll.scratch import stage


@dataclass(frozen=True)
class CleansingRules:
    """Configuration for the cleansing stage.

    Attributes:
        threshold: Standard deviations from the mean beyond which a value is an outlier.
        outlier_columns: The columns to test for outliers, in order.
        drop_duplicates: Deduplicate identical rows. Off by default, as identical rows can be real purchases.
        keep_constant: Keep the rows when a tested column is constant, rather than dropping them all.
        date_format: A Spark datetime pattern for date strings that are not ISO 8601.
    """

    threshold: float = DEFAULT_THRESHOLD
    outlier_columns: tuple[str, ...] = OUTLIER_COLUMNS
    drop_duplicates: bool = False
    keep_constant: bool = False
    date_format: str | None = None


DEFAULT_RULES = CleansingRules()


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column, including extra columns."""
    return df.filter(is_complete(df.schema))


def drop_missing_and_infinite(df: DataFrame) -> DataFrame:
    """Drop incomplete rows and those with an infinite price, which would poison any sum or statistic."""
    return drop_missing(df).filter(is_finite("item_price"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns. Partial aggregation reduces duplicates before the shuffle."""
    return df.distinct()


def parse_dates(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Convert ``transaction_date`` to ``timestamp_ntz``. An unparseable string fails any job that reads its row."""
    date = F.col("transaction_date")
    if not isinstance(df.schema["transaction_date"].dataType, StringType):
        return df.withColumn("transaction_date", date.cast("timestamp_ntz"))
    parsed = (
        F.to_timestamp_ntz(date, F.lit(date_format))
        if date_format
        else iso_timestamp(date)
    )
    return with_column_evaluated_once(
        df,
        "transaction_date",
        fail_if_unparsed(parsed, date, "Unreadable transaction_date"),
    )


def prepare_rows(df: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Prepare rows for outlier detection: drop incomplete rows, parse dates and optionally deduplicate."""
    require_columns(df.columns)
    complete_df = parse_dates(drop_missing(df), rules.date_format)
    return (
        stage(drop_duplicates(complete_df), "distinct")
        if rules.drop_duplicates
        else complete_df
    )


def cleanse_with_bounds(
    df: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> tuple[DataFrame, OutlierBounds]:
    """Return the cleansed rows and the fitted outlier bounds, which can be reused on new data."""
    prepared_df = prepare_rows(df, rules)
    bounds = OutlierBounds.fit(
        prepared_df, rules.outlier_columns, rules.threshold, rules.keep_constant
    )
    return prepared_df.filter(bounds.passes()), bounds


def cleanse(df: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Drop incomplete rows and outliers. By default, zeros, negative values and duplicates get no special treatment.

    Eagerly scans ``df`` once to compute statistics, and fails if a complete row has an unparseable date.
    The returned DataFrame is filtered lazily.
    """
    return cleanse_with_bounds(df, rules)[0]


def cleanse_incremental(df: DataFrame, bounds: OutlierBounds) -> DataFrame:
    """Cleanse a new batch or stream using bounds fitted on historical data, without updating the bounds."""
    return drop_missing(df).filter(bounds.passes())
