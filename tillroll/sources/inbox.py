"""Validate incoming CSV lines without letting a malformed line fail the batch.

Each line should hold one record with the six purchase columns in standard order. Multiline records are not supported.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.columns import with_column_evaluated_once
from tillroll.functions.csv_text import csv_fields, parse_csv_field, has_missing_marker
from tillroll.schema import PURCHASE_COLUMNS, PURCHASE_SCHEMA

_NUMERIC_COLUMNS = ("user_id", "item_id", "item_price", "quantity")


def validate_lines(
    lines_df: DataFrame, schema: StructType = PURCHASE_SCHEMA
) -> DataFrame:
    """Parse ``line`` in a batch or streaming DataFrame, adding the six typed purchase columns and a ``reason``.

    The reason is null for valid lines. Otherwise it is the first failed check, in order: 'bad_shape' (malformed
    quoting, or not exactly six fields), 'missing_value', 'bad_number', 'bad_date'.
    """
    fields = F.col("fields")
    purchase = F.col("purchase")
    typed_columns = [
        parse_csv_field(F.get(fields, i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    reason = (
        F.when(fields.isNull() | (F.size(fields) != len(PURCHASE_COLUMNS)), "bad_shape")
        .when(has_missing_marker(fields), "missing_value")
        .when(
            reduce(or_, (purchase[name].isNull() for name in _NUMERIC_COLUMNS)),
            "bad_number",
        )
        .when(purchase["transaction_date"].isNull(), "bad_date")
    )
    fields_df = with_column_evaluated_once(
        lines_df, "fields", csv_fields(F.col("line"))
    )
    parsed_df = with_column_evaluated_once(
        fields_df, "purchase", F.struct(*typed_columns)
    )
    return parsed_df.select(*lines_df.columns, "purchase.*", reason.alias("reason"))


def select_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid purchases from the output of ``validate_lines``."""
    return validated_df.filter(F.col("reason").isNull()).select(*PURCHASE_COLUMNS)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``, unchanged and with their rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).drop(*PURCHASE_COLUMNS)
