"""Time-based train/holdout split for evaluating a model on unseen purchases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.periods import calendar_date

HOLDOUT_DAYS = 90


def last_day(transactions: DataFrame) -> date:
    """Return the latest transaction date, or 1970-01-01 as an arbitrary placeholder if there is none."""
    [(max_date,)] = transactions.agg(F.max(calendar_date("transaction_date"))).collect()
    return max_date or date(1970, 1, 1)


def split_train_holdout(
    transactions: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame, date]:
    """Hold out the last ``holdout_days`` and return ``(train, holdout, cutoff)``. Training includes the cutoff date."""
    cutoff = last_day(transactions) - timedelta(holdout_days)
    is_train = calendar_date("transaction_date") <= cutoff
    return transactions.filter(is_train), transactions.filter(~is_train), cutoff
