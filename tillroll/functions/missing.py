"""Missing-value checks for typed data. Null is missing in any column, as is NaN in floating-point columns."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tillroll.functions.columns import ColumnOrName, as_column


def is_present(field: StructField) -> Column:
    """True if the value is neither null nor NaN. All strings count as present, including '' and 'NA'."""
    value = as_column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def is_complete(schema: StructType) -> Column:
    """True if the row has no missing values. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, map(is_present, schema.fields))


def is_finite(value: ColumnOrName) -> Column:
    """True for finite values, false for NaN and positive or negative infinity, and null for null input."""
    return F.abs(as_column(value).cast("double")) < math.inf
