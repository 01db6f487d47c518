"""Column expressions for monetary amounts, totals and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

# The last digits of a floating-point sum depend on the order of addition. Rounding makes equal totals
# compare as equal, so ranks and segments don't depend on partitioning. Decimal amounts are unaffected.
MONEY_DECIMALS = 6


def line_amount() -> Column:
    """Compute the unrounded line total, which is negative for returned items."""
    return F.col("item_price") * F.col("quantity")


def round_money(amount: ColumnOrName) -> Column:
    """Round a final total to ``MONEY_DECIMALS`` decimal places."""
    return F.round(amount, MONEY_DECIMALS)


def money_sum(amount: ColumnOrName = "total_amount") -> Column:
    """Sum amounts and round the result. Use a plain ``sum`` for subtotals that will be aggregated again."""
    return round_money(F.sum(amount))


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(as_column(value), as_column(total)) * 100


def log_scale(value: ColumnOrName) -> Column:
    """Compute ``ln(1 + value)``, clamping negative inputs to 0, to reduce the right skew of spend and counts."""
    return F.log1p(F.greatest(as_column(value).cast("double"), F.lit(0.0)))
