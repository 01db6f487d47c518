"""Column expressions for parsing raw CSV text.

Spark's CSV reader silently repairs invalid quoting and cannot distinguish a short record from a malformed one. Our
jobs must report these errors, so they read plain text and parse it with these expressions. A field either contains
no double quotes or is fully quoted, with inner quotes escaped by doubling; backslash is not an escape character.
All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tillroll.functions.text_forms import MISSING_MARKERS, parse_as

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'
_WELL_QUOTED_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = (
    rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,'
)
_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?)++'


def split_csv_records(content: Column) -> Column:
    """Split file content into non-empty records on unquoted LF or CRLF, stripping any leading byte-order mark."""
    text = F.when(
        content.startswith("\N{BYTE ORDER MARK}"), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def csv_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Return null if the quoting is invalid.

    Inner quotes stay escaped; ``parse_csv_field`` unescapes them for string fields.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_WELL_QUOTED_RECORD_PATTERN), quoted_fields
    )


def parse_csv_field(field: Column, data_type: DataType = StringType()) -> Column:
    """Parse a field from ``csv_fields`` as ``data_type``, returning null if parsing fails."""
    if isinstance(data_type, StringType):
        return F.replace(field, F.lit('""'), F.lit('"'))
    return parse_as(field, data_type)


def is_header(record: Column, columns: Sequence[str]) -> Column:
    """True if the record lists exactly these columns, quoted or not. Short-circuits before splitting most records."""
    return record.contains(columns[0]) & csv_fields(record).eqNullSafe(
        F.lit(list(columns))
    )


def has_missing_marker(fields: Column) -> Column:
    """True if any field is a missing-value marker."""
    return F.arrays_overlap(fields, F.lit(list(MISSING_MARKERS)))
