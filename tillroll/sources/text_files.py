"""Read lines and CSV records from text files, regardless of how the files are split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.csv_text import is_header
from tillroll.scratch import stage

# An unclosed quote turns the rest of the file into one record. Fail at this size, before a task runs out of memory.
MAX_RECORD_BYTES = 32 * 2**20


def read_raw_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read files under ``path`` recursively, returning each line's ``text``, ``file`` and ``split`` start offset."""
    lines_df = reader.text(str(path), lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    )


def strip_carriage_return() -> Column:
    """Return the ``text`` column without the trailing carriage return of a CRLF line ending."""
    text = F.col("text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def get_non_empty_lines(raw_df: DataFrame) -> DataFrame:
    """Return the non-empty lines from ``read_raw_lines`` in a ``line`` column. Only LF and CRLF end a line."""
    return (
        raw_df.filter(~F.col("text").isin("", "\r"))
        .withColumn("line", strip_carriage_return())
        .drop("text", "split")
    )


def with_line_position(raw_df: DataFrame) -> DataFrame:
    """Add a ``place`` column to raw lines that increases within each split and is deterministic for the same splits."""
    return raw_df.withColumn("place", F.monotonically_increasing_id())


def find_files_without_header(
    positioned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each ``file`` whose first line, even if empty, is not the header, with its position as ``first_place``."""
    header_position = F.min(
        F.when(is_header(strip_carriage_return(), columns), F.col("place"))
    )
    lines_by_file = positioned_df.filter(F.col("split") == 0).groupBy("file")
    header_status_df = lines_by_file.agg(
        F.min("place").alias("first_place"),
        F.min("place").eqNullSafe(header_position).alias("is_headed"),
    )
    return header_status_df.filter("NOT is_headed").drop("is_headed")


def assemble_multiline_records(raw_df: DataFrame) -> DataFrame:
    """Return records like ``get_non_empty_lines``, but allow line breaks inside quotes. Scans ``raw_df`` twice.

    A line starts inside a quoted field if an odd number of quotes precede it. The first pass counts quotes per split
    to determine each split's initial quoting state. The second concatenates lines within each split, then merges the
    few fragments of records that cross split boundaries.
    """
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    lines_df = with_line_position(raw_df).withColumn("quotes", quote_count)
    splits_df = lines_df.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"))
    preceding_quotes = F.sum("quotes").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("quotes")
    lines_df = lines_df.join(
        splits_df.select("file", "split", preceding_quotes.alias("carried")),
        ["file", "split"],
    )

    split_window = (
        Window.partitionBy("file", "split")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_quotes = F.col("carried") + F.sum("quotes").over(split_window)
    lines_df = lines_df.withColumns(
        {
            "opens": (cumulative_quotes - F.col("quotes")) % 2 == 0,
            "closes": cumulative_quotes % 2 == 0,
        }
    )
    lines_df = lines_df.withColumn("record", F.count_if("opens").over(split_window))
    fragments_df = stage(
        _concat_fragments(lines_df.groupBy("file", "split", "record")), "fragments"
    )

    is_complete = F.col("opens") & F.col("closes")
    boundary_df = fragments_df.filter(~is_complete).withColumn(
        "place", F.struct("split", "record")
    )
    boundary_df = boundary_df.withColumn(
        "record", F.count_if("opens").over(Window.partitionBy("file").orderBy("place"))
    )
    record_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("file", "record")
    )
    size_error = F.raise_error(
        F.concat(F.lit("Broken quoting, or a record too long to read, in "), "file")
    )
    boundary_df = boundary_df.withColumn(
        "text",
        F.when(record_bytes <= MAX_RECORD_BYTES, F.col("text")).otherwise(size_error),
    )
    merged_df = _concat_fragments(boundary_df.groupBy("file", "record"))
    return get_non_empty_lines(
        fragments_df.filter(is_complete)
        .select("file", "text")
        .union(merged_df.select("file", "text"))
    )


def _concat_fragments(grouped_fragments: GroupedData) -> DataFrame:
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("place", "text", "opens", "closes"))
    )
    return grouped_fragments.agg(
        F.array_join(sorted_fragments["text"], "\n").alias("text"),
        F.element_at(sorted_fragments["opens"], 1).alias("opens"),
        F.element_at(sorted_fragments["closes"], -1).alias("closes"),
    )
