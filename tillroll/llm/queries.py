"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality)
and ``pages.parquet`` (page_id, url, html). Vocabularies are loaded from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.expressions import text_or_empty
from tillroll.llm.language import fit_language_model, identify_language
from tillroll.llm.line_dedup import deduplicate_lines
from tillroll.llm.packing import pack_sequences
from tillroll.llm.quality_model import fit_quality_model, score_quality
from tillroll.llm.quality_rules import (
    STYLE_RULES,
    apply_quality_rules,
    with_base_statistics,
)
from tillroll.llm.sampling import is_held_out
from tillroll.llm.sentence_pieces import decode_pieces, encode_pieces
from tillroll.llm.sharding import assign_shards
from tillroll.llm.simhash import find_near_duplicate_groups
from tillroll.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from tillroll.llm.warc import (
    extract_page_id,
    assemble_captures,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tillroll.scratch import scratch_path

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir)
    model = fit_language_model(documents.filter(~is_held_out()))
    return identify_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token ids with their checksum."""
    pieces = tokenize_into_pieces(documents, get_tokenizer_path(PACKING_VOCABULARY))
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Training excludes the 20% holdout set's labels."""
    documents = read_corpus_table(spark, data_dir).withColumn(
        "n_chars", F.length(text_or_empty("text"))
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_quality_model(documents, labels, metadata=["n_chars"])
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = score_quality(documents, model, metadata=["n_chars"])
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts.

    ``grown_shard`` is always null because adding a shard would change the whole packing.
    """
    content = text_or_empty("text").cast("binary")
    document_stats = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("content"),
    )
    return assign_shards(document_stats, "size", "content", shards=SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL)
    documents = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", F.sha2("text", 256).alias("digest")
    )
    decoded = decode_pieces(encode_pieces(documents, model_path), model_path)
    round_trip = F.sha2("text", 256).eqNullSafe(F.col("digest"))
    return decoded.select(
        "doc_id",
        "ids",
        F.array_size("ids").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return each capture's metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).drop(
        "archive", "target_uri", "date", "http_head", "payload"
    )
    resolved_response = F.coalesce("original.response", "response")
    return resolve_revisits(assemble_captures(records)).select(
        extract_page_id("metadata").cast("bigint").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id(F.col("original.metadata")).cast("bigint").alias("refers_to"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether it passes both the base and style rules."""
    evaluated = with_base_statistics(
        apply_quality_rules(
            read_corpus_table(spark, data_dir).select("doc_id", "text"), STYLE_RULES
        )
    )
    passes_all_rules = F.col("kept") & ~F.col("base_failed")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", passes_all_rules.alias("kept")
    )


RULE_VERDICTS_SQL = r"""
WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
               unnest(list_transform(range(1, len(words) - 3), lambda n: words[n:n + 4])) AS five
        FROM texts),
    repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
    covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 2 * n_words AND 20 * n_words AND 2 * n_dup_lines <= len(lines)
           AND n_symbols <= 0.05::DOUBLE * length(body)
           AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.3::DOUBLE * length(body)
           AND 2 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= length(body) AS kept
FROM texts LEFT JOIN covered USING (doc_id)"""
