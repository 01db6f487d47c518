"""Exactly-once ingestion of CSV files from an inbox folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.csv_text import is_header
from tillroll.schema import PURCHASE_COLUMNS, PURCHASE_SCHEMA
from tillroll.scratch import checkpoint, create_small_dataframe, stage
from tillroll.sources.inbox import (
    select_valid_records,
    validate_lines,
    get_rejected_lines,
)
from tillroll.sources.text_files import (
    find_files_without_header,
    get_non_empty_lines,
    strip_carriage_return,
    read_raw_lines,
    with_line_position,
)
from tillroll.streaming.job import (
    StreamingJob,
    file_source_options,
    get_batch_load_name,
)

_log = logging.getLogger(__name__)


class InboxIngest(StreamingJob):
    """Appends the valid lines of new files to the ``landing`` table, including duplicates and outliers.

    The first line of a file is never ingested. If it does not list the six purchase columns in order, the file is
    recorded in ``odd_headers``. Its remaining lines are still parsed by position, unless ``require_header`` rejects
    them as 'bad_header'. With ``keep_rejected``, invalid lines go to the ``quarantine`` table with their source file
    and rejection reason. ``schema`` sets the types of the six columns, for example to use string IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType = PURCHASE_SCHEMA,
        keep_rejected: bool = False,
        require_header: bool = False,
    ):
        super().__init__(spark, folder)
        self.landing = self.folder.table("landing")
        self.quarantine = self.folder.table("quarantine")
        self.odd_headers = self.folder.table("odd_headers")
        self.schema = schema
        self.keep_rejected = keep_rejected
        self.require_header = require_header

    def watch(self, inbox_folder: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the lines of files arriving in a folder. Large files are split across tasks."""
        reader = self.spark.readStream.schema("value string").options(
            **file_source_options(files_per_batch)
        )
        return read_raw_lines(reader, inbox_folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = get_batch_load_name(batch_id)
        lines_df = with_line_position(batch_df)
        bad_headers_df = find_files_without_header(lines_df, PURCHASE_COLUMNS)
        # A valid header fails record validation anyway, so only unexpected first lines need to be removed explicitly.
        validated_df = (
            validate_lines(get_non_empty_lines(batch_df), self.schema)
            if bad_headers_df.isEmpty()
            else self._check_odd(lines_df, bad_headers_df, load_name)
        )
        if self.keep_rejected:
            validated_df = checkpoint(validated_df)
            self.quarantine.append(
                get_rejected_lines(validated_df).filter(
                    ~is_header(F.col("line"), PURCHASE_COLUMNS)
                ),
                load_name,
            )
        self.landing.append(select_valid_records(validated_df), load_name)

    def read(self) -> DataFrame:
        """Return all purchases ingested so far."""
        return (
            self.landing.read()
            if self.landing.exists()
            else create_small_dataframe(self.spark, [], self.schema)
        )

    def _check_odd(
        self, lines_df: DataFrame, bad_headers_df: DataFrame, load_name: str
    ) -> DataFrame:
        bad_headers_df = stage(bad_headers_df, "odd-headers")
        joined_df = lines_df.join(bad_headers_df, "file", "left")
        is_first_line = F.col("place").eqNullSafe(F.col("first_place"))
        self.odd_headers.append(
            joined_df.filter(is_first_line).select(
                "file", strip_carriage_return().alias("line")
            ),
            load_name,
        )
        _log.warning(
            "%d files lack the expected header; see %s",
            bad_headers_df.count(),
            self.odd_headers.path,
        )
        validated_df = validate_lines(
            get_non_empty_lines(joined_df.filter(~is_first_line)), self.schema
        )
        is_rejected = F.col("first_place").isNotNull() & F.lit(self.require_header)
        reason = F.when(is_rejected, "bad_header").otherwise(F.col("reason"))
        return validated_df.withColumn("reason", reason).drop("place", "first_place")
