"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Near duplicates are found with a segment-partition similarity join. A line that allows ``k`` edits is split into
``k + 1`` segments, so at least one segment is unaffected by the edits. Segments are indexed by length class and segment
number, and each line probes the index with the few substrings where an unedited segment could occur. Candidates are
verified with a banded bit-parallel edit distance.

Lines are shuffled as hashes, and their text is fetched only if they share a segment with another line. Oversized
buckets, such as those caused by templated lines, are split by removing the shared segment and repeating the join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    may_be_within_distance,
)
from tillroll.llm.expressions import columns_except, has_word, let
from tillroll.scratch import releasing_shuffles, stage
from tillroll.session import get_shuffle_partitions

_LINE = ["document", "number"]
_LENGTHS_PER_CLASS = 16
_LINES_PER_TILE = 64
_SMALLEST_CROWD = 256


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold: one edit per ``characters_per_edit`` of the shorter line, capped at ``max_edits``."""

    max_edits: int = 2
    characters_per_edit: int = 20

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.characters_per_edit < 2:
            raise ValueError(
                "max_edits must not be negative, and each edit needs at least two characters"
            )

    def edits(self, length: Column) -> Column:
        """Return the number of edits allowed for a line of the given length."""
        return F.least(
            F.floor(length / self.characters_per_edit).cast("int"),
            F.lit(self.max_edits),
        )


def deduplicate_lines(
    documents: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that match an earlier line in the corpus, and add ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n``, numbered from 0, and ordered by document id and line number. An earlier line counts as a
    match even if it is itself removed. Blank lines are always kept. Every row is returned, even if all its lines are
    removed; a null text stays null and has no lines. Null ids sort first. Rows with the same id and text are treated as
    one document and get the same result; different texts with the same id are ordered by hash. Line length is
    unlimited. Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    document_key = F.struct(
        as_column(id_column).alias("id"),
        F.hash(as_column(text_column)).alias("version"),
    )
    texts = documents.select(
        document_key.alias("document"), as_column(text_column).alias("text")
    )
    with releasing_shuffles(documents.sparkSession):
        distinct_lines = stage(_distinct_lines(texts, tolerance), "distinct-lines")
        probes = _filter_to_shared_buckets(
            distinct_lines.select(*_LINE, F.inline("probes"))
        )
        candidates = stage(_lookup_lines(probes.select(_LINE), texts), "suspect-lines")
        near_duplicates = _near_repeats(
            _split_oversized_buckets(probes, candidates, tolerance.max_edits).join(
                candidates, _LINE
            ),
            tolerance,
        )
        retained_lines = distinct_lines.join(
            near_duplicates, _LINE, "left_anti"
        ).groupBy("document")
        retained_lines = stage(
            retained_lines.agg(F.collect_list("number").alias("originals")),
            "original-lines",
        )

    joined = documents.select(
        document_key.alias("document"), F.struct("*").alias("row")
    ).join(retained_lines, "document", "left")
    rewritten = joined.select(
        "row",
        F.inline(F.array(let(F.split(F.col("row")[text_column], "\n"), _rewrite))),
    )
    column_names = columns_except(documents, ["n_lines", "removed_lines"])
    columns = [
        (F.col("text") if name == text_column else F.col("row")[name]).alias(name)
        for name in column_names
    ]
    return rewritten.select(*columns, "n_lines", "removed_lines")


def _distinct_lines(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each distinct line's first occurrence and ``probes``. Partial aggregation deduplicates before the shuffle."""

    def get_length_class(length: Column) -> Column:
        rounded = length - length % _LENGTHS_PER_CLASS
        return F.greatest(
            rounded, tolerance.edits(length) * tolerance.characters_per_edit
        )

    def build_probes(length: Column) -> Column:
        def build_class_probes(span: Column) -> Column:
            return _build_probe_keys(
                F.col("line"),
                length,
                span,
                span,
                tolerance.edits(span),
                span == get_length_class(length),
            )

        length_deltas = range(-tolerance.max_edits, tolerance.max_edits + 1)
        length_classes = F.array_distinct(
            F.array(*(get_length_class(length + delta) for delta in length_deltas))
        )
        length_classes = F.filter(
            length_classes, lambda span: tolerance.edits(F.least(span, length)) > 0
        )
        return F.flatten(F.transform(length_classes, build_class_probes))

    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    hashed = lines.filter(has_word(F.col("line"))).select(
        F.xxhash64("line").alias("hash"),
        F.hash("line").alias("second_hash"),
        F.struct(*_LINE, let(F.length("line"), build_probes).alias("probes")).alias(
            "line"
        ),
    )
    return (
        hashed.groupBy("hash", "second_hash")
        .agg(F.min("line").alias("line"))
        .select("line.*")
    )


def _build_probe_keys(
    text: Column,
    length: Column,
    bucket: Column,
    span: Column,
    max_edits: Column,
    should_index: Column,
) -> Column:
    """Build the join keys that probe for segments of texts with ``span`` or slightly more characters.

    In a matching pair, some unedited segment has no more edits than segments on either side of it. Segment ``i`` is
    therefore probed within ``i`` characters of its position, and the last segment only at the end. When
    ``should_index`` is true, the unshifted keys are the text's own segments and are marked as ``indexed``.
    """

    def build_probes_for_width(width: Column) -> Column:
        def build_probe(segment: Column, start: Column, indexed: Column) -> Column:
            key = F.xxhash64(bucket, segment, text.substr(start + 1, width))
            return F.struct(
                key.alias("key"),
                indexed.alias("indexed"),
                start.alias("start"),
                width.alias("width"),
            )

        def build_segment_probes(segment: Column) -> Column:
            shifts = F.sequence(-segment, segment)
            shifted_probes = F.transform(
                shifts,
                lambda shift: build_probe(
                    segment, width * segment + shift, should_index & (shift == 0)
                ),
            )
            return F.when(segment < max_edits, shifted_probes).otherwise(
                F.array(build_probe(segment, length - width, should_index))
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), max_edits), build_segment_probes)
        )

    return let(F.floor(span / (max_edits + 1)).cast("int"), build_probes_for_width)


def _filter_to_shared_buckets(probes: DataFrame) -> DataFrame:
    """Stage the probes whose bucket has an indexed segment and another probe, adding the bucket size as ``members``."""
    buckets = probes.groupBy("key").agg(
        F.count("*").alias("members"), F.max("indexed").alias("has_segment")
    )
    shared_keys = stage(
        buckets.filter("members > 1 AND has_segment").drop("has_segment"), "shared-keys"
    )
    # Sort-merge join, as the shared keys grow with the corpus. Both sides are plain scans, so Spark can split skewed partitions.
    return stage(probes.join(shared_keys.hint("merge"), "key"), "shared-probes")


def _lookup_lines(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` for each distinct line key, with its ``length`` and bigram ``parity``."""

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda line_number: F.struct(
                line_number.alias("number"), lines[line_number].alias("line")
            ),
        )

    matched_texts = texts.join(
        line_keys.groupBy("document").agg(F.collect_set("number").alias("numbers")),
        "document",
    )
    selected_lines = matched_texts.select(
        "document", F.inline(let(F.split("text", "\n"), select_lines))
    )
    return selected_lines.withColumns(
        {"length": F.length("line"), "parity": bigram_parity(F.col("line"))}
    )


def _split_oversized_buckets(
    probes: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Split each oversized bucket into smaller ones without losing any matching pairs.

    Two matching lines still match once their shared segment is removed, so the remainders are segmented and joined
    again, by exact length. Long lines need many iterations, so their buckets must be larger to be worth splitting.
    """
    start, width, remainder, span = map(F.col, ("start", "width", "rest", "span"))
    is_oversized = (width > 0) & (F.col("members") > _SMALLEST_CROWD + width**2 / 2)
    without_segment = F.concat(
        F.left(remainder, start), F.substr(remainder, start + width + 1)
    )
    lengths = F.sequence(
        F.greatest(F.length(remainder) - max_edits, F.lit(0)),
        F.length(remainder) + max_edits,
    )

    final_probes = [probes.filter(~is_oversized)]
    oversized = probes.filter(is_oversized).join(
        candidates.select(*_LINE, F.col("line").alias("rest")), _LINE
    )
    oversized = oversized.withColumn("rest", without_segment).withColumn(
        "span", F.explode(lengths)
    )
    while not probes.filter(is_oversized).isEmpty():
        should_index = F.col("indexed") & (span == F.length(remainder))
        refined_keys = _build_probe_keys(
            remainder,
            F.length(remainder),
            F.xxhash64("key", span),
            span,
            F.lit(max_edits),
            should_index,
        )
        oversized = oversized.repartition(
            get_shuffle_partitions(probes.sparkSession), *_LINE
        )
        probes = _filter_to_shared_buckets(
            oversized.select(*_LINE, remainder, span, F.inline(refined_keys)).distinct()
        )
        final_probes.append(probes.filter(~is_oversized))
        oversized = probes.filter(is_oversized).withColumns(
            {"rest": without_segment, "span": span - width}
        )
    return reduce(
        DataFrame.union,
        (df.select(*_LINE, "key", "indexed", "members") for df in final_probes),
    )


def _near_repeats(entries: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the keys of lines that are near duplicates of an earlier line.

    The semi-join stops at the first match, so pairs are never materialised. Large buckets are salted across a square
    grid of tiles, in which each probe is paired with each indexed segment exactly once.
    """
    max_salts = 2 * math.isqrt(get_shuffle_partitions(entries.sparkSession))
    num_salts = F.least(F.ceil(F.col("members") / _LINES_PER_TILE), F.lit(max_salts))
    salt = F.pmod(F.hash(*_LINE), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    probes = (
        entries.withColumn("across", salt).withColumn("down", all_salts).alias("probe")
    )
    index = (
        entries.filter("indexed")
        .withColumn("down", salt)
        .withColumn("across", all_salts)
        .alias("index")
    )

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"probe.{name}"), F.col(f"index.{name}")

    allowed_edits = tolerance.edits(F.least(*get_column_pair("length")))
    passes_prefilter = (
        may_be_within_distance(*get_column_pair("parity"), allowed_edits)
        & (F.abs(F.col("probe.length") - F.col("index.length")) <= allowed_edits)
        & F.expr("(index.document, index.number) < (probe.document, probe.number)")
    )
    is_match = (
        F.when(
            passes_prefilter,
            banded_edit_distance(*get_column_pair("line"), tolerance.max_edits),
        )
        <= allowed_edits
    )
    same_salted_key = F.expr(
        "probe.key = index.key AND probe.across = index.across AND probe.down = index.down"
    )
    return probes.join(
        index.hint("merge"), same_salted_key & is_match, "left_semi"
    ).select(_LINE)


def _rewrite(lines: Column) -> Column:
    """Rebuild the text from its ``originals`` and blank lines, and return it with the line count and removed line numbers."""
    empty_array = F.array().cast("array<int>")
    line_numbers = F.coalesce(
        F.transform(lines, lambda _, line_number: line_number), empty_array
    )
    duplicate_numbers = F.filter(
        F.array_except(line_numbers, F.coalesce("originals", empty_array)),
        lambda line_number: has_word(lines[line_number]),
    )

    def remove_lines(removed_numbers: Column) -> Column:
        retained_text = F.array_join(
            F.transform(
                F.array_except(line_numbers, removed_numbers),
                lambda line_number: lines[line_number],
            ),
            "\n",
        )
        text = F.when(lines.isNotNull(), retained_text)
        return F.struct(
            text.alias("text"),
            F.size(line_numbers).alias("n_lines"),
            removed_numbers.alias("removed_lines"),
        )

    return let(duplicate_numbers, remove_lines)
