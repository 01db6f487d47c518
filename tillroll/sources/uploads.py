"""Parse and validate large numbers of mostly small CSV uploads, each with its own header.

The input has one row per file, with ``file_id``, ``arrived_at`` and ``content``. It is scanned once: files are
exploded into records, the parsed records are staged, and validation results are aggregated per file. Most files are
parsed by the task that scans them; only the records of unusually large files are repartitioned first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import with_column_evaluated_once
from tillroll.functions.csv_text import (
    csv_fields,
    split_csv_records,
    parse_csv_field,
    has_missing_marker,
)
from tillroll.functions.text_forms import (
    decimal_number,
    iso_timestamp,
    unless_marker,
    whole_number,
)
from tillroll.schema import PURCHASE_COLUMNS, PURCHASE_SCHEMA
from tillroll.scratch import stage
from tillroll.session import get_shuffle_partitions

EXTRA_COLUMNS = ("sales_channel", "order_note")
LARGE_FILE_BYTES = 2**20
# Reasons for rejecting a file, in order of precedence. 'bad_header' means a missing purchase column or a duplicate
# column name; 'bad_value' means an unparseable number or date in a complete record.
ERROR_TYPES = ("empty", "bad_quotes", "bad_header", "extra_fields", "bad_value")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read files recursively, using the path as ``file_id`` and the modification time as ``arrived_at``."""
    files_df = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    return files_df.select(
        F.col("path").alias("file_id"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("content").cast("string").alias("content"),
    )


def parse_uploads(
    files_df: DataFrame, extra_columns: Sequence[str] = EXTRA_COLUMNS
) -> DataFrame:
    """Return each record with its file's ``digest``, its ``fault`` code and, if complete, its typed ``purchase``.

    An extra column is null for files that don't have it.
    """
    extra_fields = [
        parse_csv_field(_get_field(name)).alias(name) for name in extra_columns
    ]
    purchase = F.when(
        F.col("is_complete"), F.struct(*_parse_purchase_fields(), *extra_fields)
    )
    hashed_df = files_df.select(
        "file_id", "arrived_at", "content", F.sha2("content", 256).alias("digest")
    )
    parsed_df = _parse_and_stage(
        hashed_df, [*PURCHASE_COLUMNS, *extra_columns], purchase.alias("purchase")
    )
    has_bad_value = reduce(
        or_, (F.col("purchase")[name].isNull() for name in PURCHASE_COLUMNS)
    )
    return parsed_df.withColumn(
        "fault", _add_bad_value_error(F.col("purchase").isNotNull() & has_bad_value)
    )


def file_status() -> Column:
    """Aggregate a file's parsed records to their highest-precedence error in ``ERROR_TYPES``, or 'ok' if none."""
    return F.coalesce(F.get(F.lit(list(ERROR_TYPES)), F.min("fault")), F.lit("ok"))


def validate_uploads(files_df: DataFrame) -> DataFrame:
    """Return each file's ``file_status`` and, if it is 'ok', its total and complete record counts."""
    has_bad_value = F.when(
        F.col("is_complete"),
        reduce(or_, (value.isNull() for value in _parse_purchase_fields())),
    )
    status_df = (
        _parse_and_stage(
            files_df.select("file_id", "content"),
            PURCHASE_COLUMNS,
            has_bad_value.alias("unreadable"),
        )
        .withColumn("fault", _add_bad_value_error(F.col("unreadable")))
        .groupBy("file_id", "record_count")
        .agg(
            file_status().alias("file_status"),
            F.count("unreadable").alias("complete_count"),
        )
    )
    is_ok = F.col("file_status") == "ok"
    counts = [
        F.when(is_ok, F.col(name)).cast("long").alias(name)
        for name in ("record_count", "complete_count")
    ]
    return status_df.select("file_id", "file_status", *counts)


def infer_upload_schemas(files_df: DataFrame) -> DataFrame:
    """Count missing values and infer the type of each column in each well-formed file.

    The type is the first of 'empty', 'whole', 'decimal', 'date' and 'text' that fits all non-missing values.
    """

    def infer_field_type(name: Column, position: Column) -> Column:
        text = F.get("fields", position)
        narrowest_type = (
            F.when(unless_marker(text).isNull(), None)
            .when(whole_number(text).isNotNull(), "whole")
            .when(decimal_number(text).isNotNull(), "decimal")
            .when(iso_timestamp(text).isNotNull(), "date")
            .otherwise("text")
        )
        return F.struct(
            (position + 1).alias("column_no"),
            name.alias("name"),
            narrowest_type.alias("kind"),
        )

    dtype = F.col("kind")
    allowed_types = {
        "empty": [],
        "whole": ["whole"],
        "decimal": ["whole", "decimal"],
        "date": ["date"],
    }
    matches = (
        F.when(F.count_if(dtype.isin(types)) == F.count(dtype), name)
        for name, types in allowed_types.items()
    )
    column_stats_df = (
        _parse_and_stage(
            files_df.select("file_id", "content"),
            PURCHASE_COLUMNS,
            F.transform("header", infer_field_type).alias("cells"),
        )
        .select("file_id", "record_count", "fault", F.inline("cells"))
        .groupBy("file_id", "record_count", "column_no", "name")
        .agg(
            F.count(dtype).alias("value_count"),
            F.coalesce(*matches, F.lit("text")).alias("inferred_type"),
            F.count("fault").alias("faults"),
        )
    )
    return column_stats_df.filter(F.col("faults") == 0).select(
        "file_id",
        "column_no",
        parse_csv_field(F.col("name")).alias("column_name"),
        (F.col("record_count") - F.col("value_count")).alias("missing_count"),
        "inferred_type",
    )


def _parse_and_stage(
    files_df: DataFrame, columns: Sequence[str], result_expr: Column
) -> DataFrame:
    """Stage one row per record with the file's columns, ``record_count``, structural ``fault`` and ``result_expr``.

    ``result_expr`` may reference ``header``, ``fields``, ``is_complete`` and the ``positions`` of the named columns.
    A file without records produces one row with null fields.
    """
    file_columns = [*files_df.drop("content").columns, "record_count"]
    is_large = F.col("is_large")

    def parse(df: DataFrame, *passthrough_columns: str) -> DataFrame:
        fields = F.col("fields")
        split_df = with_column_evaluated_once(df, "fields", csv_fields(F.col("record")))
        flagged_df = split_df.withColumn(
            "is_complete",
            (F.size(fields) == F.size("header")) & ~has_missing_marker(fields),
        )
        return flagged_df.select(
            *file_columns,
            _detect_structural_error().alias("fault"),
            result_expr,
            *passthrough_columns,
        )

    records_df = _explode_records(
        files_df.withColumn("is_large", F.octet_length("content") > LARGE_FILE_BYTES),
        columns,
    )
    deferred = F.when(is_large, F.struct("record", "header", "bad_header", "positions"))
    immediate = F.when(is_large, None).otherwise(F.col("record"))
    first_pass_df = parse(
        records_df.withColumns({"deferred": deferred, "record": immediate}), "deferred"
    )
    observation = Observation()
    staged_df = stage(
        first_pass_df.observe(observation, F.count("deferred").alias("deferred")),
        "uploads",
    )
    if not observation.get["deferred"]:
        return staged_df.drop("deferred")
    deferred_df = staged_df.filter("deferred IS NOT NULL").select(
        *file_columns, "deferred.*"
    )
    deferred_df = stage(
        parse(deferred_df.repartition(get_shuffle_partitions(files_df.sparkSession))),
        "large-uploads",
    )
    return (
        staged_df.filter("deferred IS NULL").drop("deferred").unionByName(deferred_df)
    )


def _explode_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each file into records with header metadata. ``record_count`` is -1 if the file has no header row."""
    records = F.col("records")
    header = F.col("header")
    has_missing_columns = (
        F.size(F.array_except(F.lit(list(PURCHASE_COLUMNS)), header)) > 0
    )
    positions = [
        (F.array_position(header, name) - 1).cast("int").alias(name) for name in columns
    ]
    layout = F.struct(
        (F.size(records) - 1).alias("record_count"),
        (
            has_missing_columns | (F.size(F.array_distinct(header)) < F.size(header))
        ).alias("bad_header"),
        F.struct(*positions).alias("positions"),
    )
    split_df = with_column_evaluated_once(
        files_df, "records", split_csv_records(F.coalesce("content", F.lit("")))
    )
    with_header_df = with_column_evaluated_once(
        with_column_evaluated_once(split_df, "header", csv_fields(F.get(records, 0))),
        "layout",
        layout,
    )
    record = F.explode_outer(F.slice(records, 2, F.size(records))).alias("record")
    return (
        with_header_df.select("*", "layout.*")
        .drop("content", "layout")
        .select("*", record)
        .drop("records")
    )


def _detect_structural_error() -> Column:
    """Return the ``ERROR_TYPES`` index of the first error in a record or its header, without parsing values."""
    header, fields = F.col("header"), F.col("fields")
    error_conditions = {
        "empty": F.col("record_count") < 0,
        "bad_quotes": header.isNull() | (F.col("record").isNotNull() & fields.isNull()),
        "bad_header": F.col("bad_header"),
        "extra_fields": F.size(fields) > F.size(header),
    }
    return F.coalesce(
        *(
            F.when(condition, ERROR_TYPES.index(name))
            for name, condition in error_conditions.items()
        )
    )


def _add_bad_value_error(has_bad_value: Column) -> Column:
    return F.coalesce("fault", F.when(has_bad_value, ERROR_TYPES.index("bad_value")))


def _get_field(column: str) -> Column:
    return F.get("fields", F.col("positions")[column])


def _parse_purchase_fields() -> list[Column]:
    return [
        parse_csv_field(_get_field(field.name), field.dataType).alias(field.name)
        for field in PURCHASE_SCHEMA
    ]
