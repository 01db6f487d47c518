"""Read and write the CSV export: a directory of large files sharing one header. Malformed records fail the read."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.columns import with_column_evaluated_once
from tillroll.functions.csv_text import csv_fields, parse_csv_field
from tillroll.functions.text_forms import fail_if_unparsed, unless_marker
from tillroll.schema import EXPORT_SCHEMA, require_columns
from tillroll.scratch import create_small_dataframe, stage
from tillroll.sources.text_files import (
    get_non_empty_lines,
    assemble_multiline_records,
    read_raw_lines,
)


def extract_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = EXPORT_SCHEMA,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers into the typed columns of ``schema``, followed by any extra columns as strings.

    Columns are matched by name in any order, but all files must have the same header. Missing trailing fields and
    missing-value markers become null. Malformed quoting, extra fields, unparseable values and unexpected headers
    raise an error. The text is parsed once, and the result is staged as Parquet in the shared directory.

    ``multiline`` allows line breaks inside quotes, except in the header, at the cost of a second scan and a shuffle.
    """
    raw_df = read_raw_lines(spark.read, path)
    line = F.col("line")
    fields = F.col("fields")
    parsed_fields = fail_if_unparsed(csv_fields(line), line, "Broken quoting")
    header_row = (
        get_non_empty_lines(raw_df)
        .limit(1)
        .select(parsed_fields.alias("fields"))
        .first()
    )
    if header_row is None:
        return create_small_dataframe(spark, [], schema)
    header = [name.replace('""', '"') for name in header_row["fields"]]
    require_columns(header, schema.fieldNames())
    if len(set(header)) < len(header):
        raise ValueError(f"The header names a column twice: {header}")

    # Tasks do not know file line numbers, so identify headers by content and count them during the scan.
    parsed_df = with_column_evaluated_once(
        (
            assemble_multiline_records(raw_df)
            if multiline
            else get_non_empty_lines(raw_df)
        ),
        "fields",
        parsed_fields,
    )
    validated_fields = fail_if_unparsed(
        F.when(F.size(fields) <= len(header), fields), line, "Surplus fields"
    )
    validated_df = with_column_evaluated_once(
        parsed_df,
        "fields",
        F.when(fields != F.lit(header_row["fields"]), validated_fields),
    )
    observation = Observation()
    header_files = F.collect_list(F.when(fields.isNull(), F.col("file"))).alias(
        "headed"
    )
    records_df = validated_df.observe(
        observation, F.collect_set("file").alias("files"), header_files
    ).filter(fields.isNotNull())
    text_df = records_df.select(
        *(
            unless_marker(F.get(fields, i)).alias(f"text_{i}")
            for i in range(len(header))
        )
    )
    staged_df = stage(text_df.select(*_typed_columns(header, schema)), "extract")
    _require_one_header_per_file(**observation.get)
    return staged_df


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory in the format ``extract_csv`` reads, preserving text as is."""
    df.write.options(
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(str(path))


def _typed_columns(header: Sequence[str], schema: StructType) -> Iterator[Column]:
    extra_fields = [
        StructField(name, StringType())
        for name in header
        if name not in schema.fieldNames()
    ]
    for field in [*schema.fields, *extra_fields]:
        text = F.col(f"text_{header.index(field.name)}")
        yield fail_if_unparsed(
            parse_csv_field(text, field.dataType), text, f"Unreadable {field.name}"
        ).alias(field.name)


def _require_one_header_per_file(files: Sequence[str], headed: Sequence[str]) -> None:
    header_counts = Counter(headed)
    if invalid_files := [file for file in files if header_counts[file] != 1]:
        raise ValueError(
            f"{min(invalid_files)} has {header_counts[min(invalid_files)]} header lines instead of one"
        )
