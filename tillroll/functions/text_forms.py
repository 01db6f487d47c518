"""Strict parsers for numeric and date strings.

Spark's casts are both too lenient ('2023' is a date, 'Infinity' and '1d' are numbers) and too strict ('2.0' is not
an integer), so each parser validates the format first and returns null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    TimestampNTZType,
)

from tillroll.functions.missing import is_finite

# Placeholders that spreadsheets and data tools write for missing CSV values. Matched exactly.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"\A *+[+-]?\d++(?:\.0*+)? *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = rf"[ T]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?"
# Group 1 captures the wall-clock part. The lookahead allows a date without a time, unless a zone offset follows.
_ISO_TIMESTAMP_PATTERN = rf"\A *+({_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN}|(?= *\z)))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})? *+\z"


def unless_marker(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def whole_number(text: Column, data_type: DataType = LongType()) -> Column:
    """Parse an integer that fits ``data_type``; '2.0' gives 2 and '2.5' gives null."""
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def decimal_number(text: Column, data_type: DataType = DoubleType()) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    number = text.try_cast(data_type)
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def iso_timestamp(text: Column) -> Column:
    """Parse a valid ISO 8601 date or timestamp. Any zone offset is dropped without shifting the wall-clock time."""
    return F.nullif(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), F.lit("")
    ).try_cast("timestamp_ntz")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string with the parser for ``data_type``, falling back to ``try_cast`` for other types."""
    if isinstance(data_type, IntegralType):
        return whole_number(text, data_type)
    if isinstance(data_type, FractionalType):
        return decimal_number(text, data_type)
    if isinstance(data_type, TimestampNTZType):
        return iso_timestamp(text)
    return text.try_cast(data_type)


def fail_if_unparsed(parsed: Column, text: Column, error_message: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``text`` could not be parsed."""
    return F.coalesce(
        parsed,
        F.when(
            text.isNotNull(), F.raise_error(F.concat(F.lit(f"{error_message}: "), text))
        ),
    )
