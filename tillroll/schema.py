"""Purchase line schemas for each supported input format."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PURCHASE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("item_category", StringType()),
        StructField("item_price", DoubleType()),
        StructField("quantity", LongType()),
        StructField("transaction_date", TimestampNTZType()),
    ]
)
PURCHASE_COLUMNS = tuple(PURCHASE_SCHEMA.fieldNames())

# Export dates are read as strings because an invalid date only matters if the record is otherwise complete.
EXPORT_SCHEMA = StructType(
    [*PURCHASE_SCHEMA.fields[:-1], StructField("transaction_date", StringType())]
)

# A delivery is a purchase line plus the source system's record ID and the arrival timestamp of this version.
DELIVERY_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        *PURCHASE_SCHEMA.fields,
    ]
)


def with_string_ids(schema: StructType) -> StructType:
    """Return the schema with user and item IDs as strings, so that '017' and '17' remain distinct."""
    id_columns = ("user_id", "item_id")
    return StructType(
        [
            StructField(field.name, StringType()) if field.name in id_columns else field
            for field in schema
        ]
    )


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str] = PURCHASE_COLUMNS
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``columns``."""
    available_columns = set(columns)
    missing_columns = [
        name for name in required_columns if name not in available_columns
    ]
    if missing_columns:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_columns)}")
