"""CSV loads that store valid input and quarantine the rest with a rejection reason."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.fan_out import ensure_min_partitions
from tillroll.operators.sales import with_line_total
from tillroll.scratch import stage
from tillroll.sources.inbox import (
    select_valid_records,
    validate_lines,
    get_rejected_lines,
)
from tillroll.sources.tables import Table
from tillroll.sources.uploads import file_status, parse_uploads


def load_inbox_lines(
    lines_df: DataFrame, target: Table, quarantine: Table, load_name: str | None = None
) -> None:
    """Append valid lines to ``target`` as typed purchases, and rejected lines to ``quarantine``.

    ``lines_df`` has ``line_no`` and ``line`` columns. Headers (line 1 of each file) and empty lines are skipped.
    """
    validated_df = validate_lines(
        ensure_min_partitions(lines_df).filter(
            (F.col("line_no") != 1) & (F.col("line") != "")
        )
    )
    # Parsing is expensive, so stage the result once for both tables. Only rejected lines need their raw text.
    validated_df = stage(
        validated_df.withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.col("line"))
        ),
        "inbox",
    )
    quarantine.append(get_rejected_lines(validated_df), load_name)
    target.append(select_valid_records(validated_df), load_name)


def load_uploads(
    files_df: DataFrame,
    target: Table,
    rejected_files: Table,
    digests: Table | None = None,
    load_name: str | None = None,
    labels: Mapping[str, object] | None = None,
) -> None:
    """Append the complete records of every valid file in ``files_df`` to ``target``, with their ``total_amount``.

    Each file loads entirely or not at all. Files are deduplicated by content, keeping the earliest arrival and
    breaking ties by smallest id. All other files are listed in ``rejected_files`` with a ``reason``: their status, or
    're_uploaded'. A ``digests`` table extends deduplication to content loaded by earlier calls; a failed call marks
    nothing as loaded. With a ``load_name``, a call can be retried without listing its files twice. ``labels`` are
    constant columns added to ``target`` and ``rejected_files``, such as a batch number.
    """
    parsed_df = parse_uploads(files_df)
    label_columns = [F.lit(value).alias(name) for name, value in (labels or {}).items()]
    statuses_df = parsed_df.groupBy("file_id", "arrived_at", "digest").agg(
        file_status().alias("status")
    )
    is_ok = F.col("status") == "ok"
    earliest_file_id = F.min(F.struct("arrived_at", "file_id"))["file_id"]
    new_files_df = (
        statuses_df.filter(is_ok)
        .groupBy("digest")
        .agg(earliest_file_id.alias("file_id"))
    )
    if digests and digests.exists():
        new_files_df = new_files_df.join(
            _loaded_digests(digests, target), "digest", "left_anti"
        )
    reason = (
        F.when(~is_ok, F.col("status"))
        .when(F.col("digest").isNull(), "re_uploaded")
        .alias("reason")
    )
    # Staging as Parquet gives the file list a known size, so Spark broadcasts it when small and avoids a record shuffle.
    outcomes_df = stage(
        statuses_df.drop("digest")
        .join(new_files_df, "file_id", "left")
        .select("file_id", "digest", reason),
        "files",
    )
    rejected_df = outcomes_df.filter(F.col("reason").isNotNull()).select(
        *label_columns, "file_id", "reason"
    )

    rejected_files.append(rejected_df, load_name)
    if digests:
        # Digests count as loaded only once their attempt is in the target, so that append is the single commit point.
        load_name = uuid.uuid4().hex
        digests.append(
            outcomes_df.filter(F.col("reason").isNull()).select(
                "digest", F.lit(load_name).alias("attempt")
            )
        )
    records_df = parsed_df.filter(F.col("purchase").isNotNull()).join(
        rejected_df, "file_id", "left_anti"
    )
    target.append(
        with_line_total(records_df.select(*label_columns, "file_id", "purchase.*")),
        load_name,
    )


def _loaded_digests(digests: Table, target: Table) -> DataFrame:
    digests_df = digests.read()
    attempts = {
        attempt for (attempt,) in digests_df.select("attempt").distinct().collect()
    }
    return digests_df.filter(
        ~F.col("attempt").isin(list(attempts - target.load_names()))
    )
