"""Write web pages to WARC archives, read archives, and assemble their records into captures.

A crawler stores one fetch as several records: the request, the response (or a revisit, for a duplicate), and metadata.
They may be in different files and are linked by ``WARC-Concurrent-To``. Joining them gives one row per capture.
"""

from __future__ import annotations

import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.llm.expressions import text_or_empty
from tillroll.llm.warc_format import (
    format_record,
    parse_records,
    payload_digest,
    split_http,
)
from tillroll.llm.workers import iter_python_values, map_batches
from tillroll.operators.joins import skew_aware_join
from tillroll.scratch import stage
from tillroll.sources.folders import Folder

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, concurrent_to array<string>, refers_to string, "
    "target_uri string, date string, http_head string, fields array<struct<name: string, value: string>>, "
    "payload binary, payload_bytes bigint, payload_digest string"
)

_PAGE_ID_FIELD = "page-id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
_GZIP_WINDOW_BITS = 31
_BATCH_BYTES = 8 * 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write each page as request, response and metadata (page id) records to a new folder of ``.warc.gz`` files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (then URL) gets
    the response, and the others get revisit records. Null HTML becomes an empty payload, a null URL ``about:blank``,
    and null ids sort first. Duplicate rows produce the same record ids, which ``assemble_captures`` deduplicates.
    Spark commits the files, so a retried task leaves no extra records. Each record is a separate gzip member,
    regardless of page size. Other columns are ignored, and an empty DataFrame produces an archive with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty(html_column).cast("binary")
    url = F.coalesce(as_column(url_column), F.lit("about:blank"))
    page = F.struct(as_column(id_column).alias("id"), url.alias("url"))
    hashed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    candidates = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .select("content", "page")
        .groupBy("content")
    )
    originals = candidates.agg(
        F.max("page").alias("original"), F.count("*").alias("row_count")
    ).where("row_count > 1")

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            captures = (
                _build_capture_records(date, **row)
                for row in iter_python_values(batch.to_struct_array())
            )
            yield pa.record_batch(
                {
                    "members": [
                        _gzip_members(records, compression_level)
                        for records in captures
                    ]
                }
            )

    members = map_batches(
        skew_aware_join(hashed, originals, ["content"], "left"),
        serialize_pages,
        "members binary",
    )
    members.select(F.col("members").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession, path: str, *, whole_file_bytes: int = 64 * 2**20
) -> DataFrame:
    """Read the plain or gzip archives at ``path`` into a DataFrame of records with ``RECORD_SCHEMA``.

    ``payload`` is the block without its HTTP head, and its size and digest are computed from the bytes read. ``fields``
    is populated for ``application/warc-fields`` blocks. Missing headers are null, an empty file has no records, and a
    corrupt file fails the job with an error naming it. Each file is read by a single task: Spark loads files up to
    ``whole_file_bytes``, and larger ones are streamed through the Arrow file system for their URI scheme.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        files = (
            file
            for batch in batches
            for file in iter_python_values(batch.to_struct_array())
        )
        for row in (row for file in files for row in _read_record_rows(**file)):
            rows.append(row)
            batch_bytes += row["payload_bytes"] + 1000
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("uri", F.col("_metadata.file_path"))
    )
    small_files = files.where(F.col("length") <= whole_file_bytes).select(
        "uri", "content"
    )
    large_files = files.where(F.col("length") > whole_file_bytes).select(
        "uri", F.lit(None).cast("binary")
    )
    return map_batches(small_files.union(large_files), parse_archives, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, the ``response``, and arrays of its ``requests`` and ``metadata``.

    Every response, revisit or resource record defines a capture. A request or metadata record joins the capture that it
    references or is referenced by, or else the capture of a record that it references; the smallest id breaks ties.
    An unmatched record becomes a capture with a null response. Records of other types or with a null id are dropped,
    and the rest are deduplicated by id. Nested records keep all columns, so drop ``payload`` first if it is not needed.
    """
    is_valid = (
        F.col("record_type").isin(*_CAPTURE_RECORD_TYPES, "request", "metadata")
        & F.col("record_id").isNotNull()
    )
    nested = records.where(is_valid).select(
        "record_id", "record_type", "concurrent_to", F.struct("*").alias("record")
    )
    nested = stage(nested, "warc-records")
    is_primary = F.col("record_type").isin(*_CAPTURE_RECORD_TYPES)

    linked_id = F.explode(
        F.array_append(F.coalesce("concurrent_to", F.array()), F.col("record_id"))
    )
    owners = (
        nested.where(is_primary)
        .select(linked_id, F.lit(0), "record_id")
        .toDF("record_id", "hops", "id")
    )
    edges = (
        nested.where(~is_primary)
        .select("record_id", F.explode("concurrent_to"))
        .toDF("source", "record_id")
    )
    frontier = owners
    for hops in (1, 2):
        frontier = edges.join(frontier, "record_id").select(
            F.col("source").alias("record_id"), F.lit(hops), "id"
        )
        owners = owners.union(frontier)
    nearest_owners = owners.groupBy("record_id").agg(
        F.min(F.struct("hops", "id"))["id"].alias("owner")
    )

    records_with_owner = nested.dropDuplicates(["record_id"]).join(
        nearest_owners, "record_id", "left"
    )
    capture_id = F.coalesce(F.when(~is_primary, F.col("owner")), "record_id")
    return records_with_owner.groupBy(capture_id.alias("capture_id")).agg(
        F.get(_collect_records_where(is_primary), 0).alias("response"),
        _collect_records_where(F.col("record_type") == "request").alias("requests"),
        _collect_records_where(F.col("record_type") == "metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture that a revisit refers to.

    It is null for non-revisits and when the original is missing from ``captures``. Hot join keys are salted.
    """
    target_id = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    keyed = captures.drop("original").select(
        F.struct("*").alias("capture"), target_id.alias("target")
    )
    keyed = stage(keyed, "captures")
    revisits = keyed.where("target IS NOT NULL")
    original = F.struct("capture.response", "capture.metadata")
    originals = keyed.select(
        F.col("capture.capture_id").alias("target"), original.alias("original")
    )
    lookup = (
        revisits.groupBy("target")
        .agg(F.count("*").alias("row_count"))
        .join(originals, "target")
    )
    resolved = skew_aware_join(revisits, lookup, ["target"], "left")
    return resolved.unionByName(
        keyed.where("target IS NULL"), allowMissingColumns=True
    ).select("capture.*", "original")


def extract_page_id(metadata: ColumnOrName) -> Column:
    """Return the page id that ``write_warc`` stored in a capture's metadata, as a string."""
    id_fields = F.filter(
        F.flatten(as_column(metadata)["fields"]),
        lambda field: field["name"] == _PAGE_ID_FIELD,
    )
    return F.get(id_fields, 0)["value"]


def _collect_records_where(condition: Column) -> Column:
    def compare_by_id(left: Column, right: Column) -> Column:
        return F.when(left["record_id"] < right["record_id"], -1).otherwise(1)

    return F.array_sort(
        F.collect_list(F.when(condition, F.col("record"))), compare_by_id
    )


def _build_capture_records(
    date: str, page: dict, payload: bytes, content: str, original: dict | None
) -> list[bytes]:
    def make_id(source_page: dict, role: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((source_page['id'], source_page['url'], content, date, role))).urn}>"

    def make_record(
        role: str,
        warc_type: str,
        content_type: str,
        fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        common = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": make_id(page, role),
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return format_record({**common, **fields, "Content-Type": content_type}, block)

    url = _percent_encode_uri(page["url"])
    host, _, resource = url.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    warc_type, fields = "response", {
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"
    }
    if original not in (None, page):
        warc_type, payload = "revisit", b""
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_id(original, "response")
        fields["WARC-Refers-To-Target-URI"] = _percent_encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    concurrent_to = {"WARC-Concurrent-To": make_id(page, "response")}
    metadata = (
        ""
        if page["id"] is None
        else f"{_PAGE_ID_FIELD}: {_percent_encode_uri(str(page['id']))}\r\n"
    )
    return [
        make_record(
            "request",
            "request",
            "application/http; msgtype=request",
            concurrent_to,
            request,
        ),
        make_record(
            "response",
            warc_type,
            "application/http; msgtype=response",
            fields,
            head.encode() + payload,
        ),
        make_record(
            "metadata",
            "metadata",
            "application/warc-fields",
            concurrent_to,
            metadata.encode(),
        ),
    ]


def _percent_encode_uri(text: str) -> str:
    """Percent-encode characters that are unsafe in a header: whitespace, control and non-ASCII characters."""
    return quote(text, safe=string.punctuation)


def _gzip_members(records: list[bytes], level: int) -> bytes:
    """Gzip and concatenate the records, omitting the final zero byte, which Spark writes as the line separator.

    It is the most significant byte of the last record's length, and zero because metadata records are far below 16 MB.
    """
    return b"".join(
        zlib.compress(record, level, _GZIP_WINDOW_BITS) for record in records
    )[:-1]


def _read_record_rows(uri: str, content: bytes | None) -> Iterator[dict]:
    try:
        with _open_archive(uri) if content is None else io.BytesIO(content) as stream:
            yield from (
                _record_to_row(uri, fields, block)
                for fields, block in parse_records(stream)
            )
    except (ValueError, EOFError, OSError, zlib.error) as error:
        raise ValueError(f"Cannot read the archive {uri}: {error}") from error


def _open_archive(uri: str) -> BinaryIO:
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_stream(path, compression=None)


def _record_to_row(uri: str, fields: dict[str, list[str]], block: bytes) -> dict:
    get_header = {name: values[0] for name, values in fields.items()}.get
    content_type = get_header("content-type", "").lower()
    head, payload = (
        split_http(block)
        if content_type.startswith("application/http")
        else (None, block)
    )
    block_fields = None
    if content_type.startswith("application/warc-fields"):
        lines = (
            line.partition(":") for line in block.decode(errors="replace").split("\n")
        )
        block_fields = [(name, value.strip()) for name, colon, value in lines if colon]
    return {
        "archive": uri,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": get_header("warc-refers-to"),
        "target_uri": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "http_head": head,
        "fields": block_fields,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }
