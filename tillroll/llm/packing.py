"""Best-two-fit bin packing of document pieces into training sequences.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then swapped for two unpacked
pieces if that leaves less unused capacity. Only lengths matter, so the plan for the whole corpus is computed from the
length histogram, whose size is bounded by the sequence length. Spark then assigns the pieces to sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.llm.expressions import columns_except
from tillroll.llm.ranks import assign_items_to_runs, size_histogram
from tillroll.scratch import create_small_dataframe, stage


class SequenceLayout(NamedTuple):
    """A sequence's piece counts by length, and the number of sequences that use this layout."""

    pieces: Counter[int]
    sequences: int


def pack_sequences(
    pieces: DataFrame,
    max_tokens: int = 2048,
    identity: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``length`` must be from 1 to ``max_tokens``, as produced by ``tokenize_into_pieces``, or ``ValueError`` is raised.
    Pieces of equal length are assigned by the hash of their ``identity``, which may be null or duplicated: every row
    gets its own slot. All other columns go through two shuffles, so drop the token ids if you only need the plan.
    Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    payload = F.struct(
        *map(as_column, columns_except(pieces, ["sequence_id", "offset"]))
    )
    items = pieces.select(
        F.col("length").alias("size"),
        F.struct(*map(as_column, identity)).alias("identity"),
        payload.alias("piece"),
    )
    items = stage(items, "pieces")
    schema = "size bigint, taken bigint, items bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"
    runs = create_small_dataframe(
        pieces.sparkSession,
        _layouts_to_runs(best_two_fit(size_histogram(items), max_tokens)),
        schema,
    )
    # Safe to broadcast: each layout exhausts a length or at least halves its count, so max_tokens bounds the run count for any corpus.
    return assign_items_to_runs(items, F.broadcast(runs), ["identity"]).selectExpr(
        "piece.*",
        "first_sequence + number DIV per_sequence AS sequence_id",
        "first_offset + number % per_sequence * size AS offset",
    )


def apply_packing_plan(pieces: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each piece's token ``ids`` onto a ``plan`` that was built without them, in a single shuffle.

    Both inputs must be unique on ``doc_id`` and ``piece``; the join is null-safe. The job fails if a piece is missing
    from either side or does not match the plan's ``ids_crc32``, which happens when the texts or vocabulary change.
    """
    join_key = F.struct("doc_id", "piece").alias("key")
    joined = plan.select(join_key, F.struct("*").alias("planned")).join(
        pieces.select(join_key, "ids"), "key", "full"
    )
    mismatch_error = F.raise_error(
        F.concat(
            F.lit("The plan does not fit document and piece "),
            F.col("key").cast("string"),
        )
    )
    checksum_matches = F.when(
        F.crc32("ids") == F.col("planned.ids_crc32"), True
    ).otherwise(mismatch_error)
    return joined.filter(checksum_matches).select("planned.*", "ids")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``, in offset order."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[SequenceLayout]:
    """Yield best-two-fit layouts. Each is reused while enough pieces remain, as recomputing would give the same layout."""
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must be 1 to {capacity} tokens long")
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    while remaining_counts.any():
        piece_counts = Counter(_fill_sequence(remaining_counts.copy(), capacity))
        num_sequences = int(
            min(
                remaining_counts[length] // count
                for length, count in piece_counts.items()
            )
        )
        for length, count in piece_counts.items():
            remaining_counts[length] -= count * num_sequences
        yield SequenceLayout(piece_counts, num_sequences)


def _fill_sequence(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    lengths = []
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])):
        lengths.append(int(candidate_lengths[-1]))
        remaining_counts[lengths[-1]] -= 1
        free_space -= lengths[-1]
    shortest = lengths[-1]
    pair = (
        _find_best_fit_pair(remaining_counts, free_space + shortest)
        if free_space
        else ()
    )
    return [*lengths[:-1], *pair] if sum(pair) > shortest else lengths


def _find_best_fit_pair(
    remaining_counts: np.ndarray, free_space: int
) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``. Ties go to the most balanced pair, to conserve short pieces."""
    lengths = np.arange(free_space + 1)
    longest_up_to = np.maximum.accumulate(
        np.where(remaining_counts[: free_space + 1] > 0, lengths, 0)
    )
    shorter = np.flatnonzero(remaining_counts[: free_space // 2 + 1])[::-1]
    longer = longest_up_to[free_space - shorter]
    totals = np.where(
        (longer > shorter) | (remaining_counts[shorter] > 1), longer + shorter, 0
    )
    return (
        (int(longer[totals.argmax()]), int(shorter[totals.argmax()]))
        if totals.any()
        else ()
    )


def _layouts_to_runs(layouts: Iterator[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    assigned_counts, first_sequence = Counter(), 0
    for piece_counts, num_sequences in layouts:
        offset = 0
        for length, count in piece_counts.items():
            yield length, assigned_counts[
                length
            ], count * num_sequences, count, first_sequence, offset
            assigned_counts[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
