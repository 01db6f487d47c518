"""Document similarity digests built from statistically improbable features, following Roussev (2010).

Each 64-byte window is ranked by how rare its entropy is in the corpus. A window that is the rarest in many
overlapping neighbourhoods is selected as a feature, so an edit only affects nearby features. Features are hashed into
a sequence of small Bloom filters, and two digests are scored by how much their filters overlap beyond chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.llm.expressions import text_or_empty, with_struct_fields
from tillroll.llm.workers import make_arrow_udf, iter_python_values, map_batches

WINDOW_BYTES = 64
ENTROPY_LEVELS = 1001
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160

_POPULARITY_WINDOW_SIZE = 64
_MIN_POPULARITY_SCORE = 16
# Windows at or below this level are byte runs and simple patterns, which unrelated documents share even when rare.
_MAX_WEAK_ENTROPY_LEVEL = 100
_FILTER_BITS = 8 * FILTER_BYTES
_HASH_SHIFTS = np.arange(5, dtype=np.uint64) * np.uint64(11)
_WINDOWS_PER_BLOCK = 2**14
# c * log2(c) in fixed point. Integer sums keep a window's entropy independent of its offset.
_ENTROPY_TERMS = np.array(
    [round(count * np.log2(max(count, 1)) * 1000) for count in range(WINDOW_BYTES + 1)],
    np.int32,
)
_ENTROPY_TERM_DELTAS = np.diff(_ENTROPY_TERMS)


def compute_rarity_ranks(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Rank entropy levels by their frequency across all windows in the corpus, starting at 0 for the rarest.

    Ties go to the higher entropy, even in an empty corpus. Digests are comparable if built with the same ranks.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_LEVELS, np.int64)
        for text in (
            text for batch in batches for text in iter_python_values(batch[0])
        ):
            for start in range(0, len(text) - WINDOW_BYTES + 1, _WINDOWS_PER_BLOCK):
                levels = entropy_levels(
                    text[start : start + _WINDOWS_PER_BLOCK + WINDOW_BYTES - 1]
                )
                counts += np.bincount(levels, minlength=ENTROPY_LEVELS)
        yield pa.record_batch(
            {"level": np.flatnonzero(counts), "windows": counts[counts > 0]}
        )

    partial_counts = map_batches(
        documents.select(_as_bytes(text_column)),
        count_levels,
        "level bigint, windows bigint",
    )
    window_counts = dict(partial_counts.groupBy("level").sum("windows").collect())
    levels = np.arange(ENTROPY_LEVELS)
    order = np.lexsort(
        (
            -levels,
            [window_counts.get(level, 0) for level in levels],
            levels <= _MAX_WEAK_ENTROPY_LEVEL,
        )
    )
    return np.argsort(order).astype(np.int32)


def with_digests(
    documents: DataFrame, rarity_ranks: np.ndarray, **text_columns: str
) -> DataFrame:
    """Add a binary digest of each full text (about 3% of its size, at least one filter) without a shuffle.

    Keyword arguments map output columns to text columns; the default is ``digest="text"``. Identical texts get
    identical digests. Null or empty text gives an empty digest, text shorter than a window is a single feature, and
    very long text is processed in blocks. Ties in rarity go to the first window. Duplicate rows are preserved, output
    columns overwrite input columns of the same name, and empty input produces an empty result.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [digest(text, rarity_ranks) for text in iter_python_values(texts)],
            pa.binary(),
        )

    column_mapping = text_columns or {"digest": "text"}
    digest_udf = make_arrow_udf(documents.sparkSession, compute_digests, "binary")
    return with_struct_fields(
        documents,
        F.struct(
            *(digest_udf(_as_bytes(column)) for column in column_mapping.values())
        ),
        list(column_mapping),
    )


def digest_similarity(
    spark: SparkSession, one: ColumnOrName, other: ColumnOrName
) -> Column:
    """Score the containment of the smaller digest in the larger, from 0 to 1. Null is treated as an empty digest.

    Identical digests score 1, even if both are empty. An empty digest scores 0 against any non-empty digest.
    """

    def compare_digests(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                likeness,
                iter_python_values(left.fill_null(b"")),
                iter_python_values(right.fill_null(b"")),
            ),
            pa.float64(),
        )

    return make_arrow_udf(spark, compare_digests, "double")(
        as_column(one), as_column(other)
    )


def entropy_levels(block: bytes) -> np.ndarray:
    """Compute the entropy of each sliding window in a block, in thousandths of the maximum entropy.

    The sum of c * log2(c) is updated incrementally: each step only changes the incoming and outgoing bytes' counts.
    """
    size, pad_size = len(block), WINDOW_BYTES - 1
    # UTF-8 never uses the byte 0xFF, so the padding cannot match any byte of the text.
    padded = b"\xff" * pad_size + block + b"\xff" * pad_size
    shifted = np.ndarray((2 * pad_size + 1, size), np.uint8, padded, strides=(1, 1))
    matches = (shifted == shifted[pad_size]).view(np.uint8)
    deltas = _ENTROPY_TERM_DELTAS.take(matches[:pad_size].sum(axis=0, dtype=np.uint8))
    deltas[WINDOW_BYTES:] -= _ENTROPY_TERM_DELTAS.take(
        matches[pad_size + 1 :, : size - WINDOW_BYTES].sum(axis=0, dtype=np.uint8)
    )
    term_sums = deltas.cumsum(dtype=np.int32)[pad_size:]
    return (_ENTROPY_TERMS[-1] - term_sums) // (
        _ENTROPY_TERMS[-1] // (ENTROPY_LEVELS - 1)
    )


def select_feature_offsets(text: bytes, rarity_ranks: np.ndarray) -> Iterator[int]:
    """Yield the offsets of windows that are the rarest in at least 16 neighbourhoods, processing the text in blocks."""
    margin = _POPULARITY_WINDOW_SIZE - 1
    padding = np.full(margin, np.iinfo(np.int32).max, np.int32)
    for start in range(0, len(text) - WINDOW_BYTES + 1, _WINDOWS_PER_BLOCK):
        context_start = max(start - margin, 0)
        ranks = rarity_ranks.take(
            entropy_levels(
                text[
                    context_start : start
                    + _WINDOWS_PER_BLOCK
                    + margin
                    + WINDOW_BYTES
                    - 1
                ]
            )
        )
        rolling_min = np.concatenate(
            [padding, ranks << 16 | np.arange(len(ranks), dtype=np.int32), padding]
        )
        for step in range(margin.bit_length()):
            rolling_min = np.minimum(rolling_min[: -(2**step)], rolling_min[2**step :])
        offsets = context_start + np.flatnonzero(
            np.bincount(rolling_min & 0xFFFF) >= _MIN_POPULARITY_SCORE
        )
        yield from offsets[
            (offsets >= start) & (offsets < start + _WINDOWS_PER_BLOCK)
        ].tolist()


def digest(text: bytes, rarity_ranks: np.ndarray) -> bytes:
    """Build a sequence of Bloom filters from a text's distinct features, in order of first occurrence."""
    offsets = (
        [0]
        if 0 < len(text) < WINDOW_BYTES
        else select_feature_offsets(text, rarity_ranks)
    )
    features = dict.fromkeys(
        xxhash.xxh3_64_intdigest(text[offset : offset + WINDOW_BYTES])
        for offset in offsets
    )
    hashes = np.fromiter(features, np.uint64)[:, None]
    filters = np.zeros((-(-len(features) // FEATURES_PER_FILTER), _FILTER_BITS), bool)
    filters[
        np.arange(len(features))[:, None] // FEATURES_PER_FILTER,
        (hashes >> _HASH_SHIFTS) % _FILTER_BITS,
    ] = True
    return np.packbits(filters).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Return the mean containment of the smaller digest's filters in the larger digest, weighted by set bits.

    Each overlap is scaled from 0 (three standard deviations above chance) to 1 (all set bits match). An insertion
    shifts later features across filter boundaries, so each filter's two best scores are summed.
    """
    if one == other or not one or not other:
        return float(one == other)
    sorted_digests = sorted(
        (one, other),
        key=lambda digest_bytes: (
            int.from_bytes(digest_bytes).bit_count(),
            digest_bytes,
        ),
    )
    smaller, larger = (
        np.frombuffer(digest_bytes, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for digest_bytes in sorted_digests
    )
    fill_ratio = np.bitwise_count(larger).sum(axis=1) / _FILTER_BITS
    weighted_sum = total_bits = 0.0
    for bloom_filter in smaller:
        set_bits = float(np.bitwise_count(bloom_filter).sum())
        noise_floor = np.minimum(
            set_bits * fill_ratio
            + 3 * np.sqrt(set_bits * fill_ratio * (1 - fill_ratio)),
            set_bits - 1,
        )
        overlap = np.bitwise_count(larger & bloom_filter).sum(axis=1)
        weighted_sum += set_bits * min(
            np.sort(((overlap - noise_floor) / (set_bits - noise_floor)).clip(min=0))[
                -2:
            ].sum(),
            1,
        )
        total_bits += set_bits
    return weighted_sum / total_bits


def _as_bytes(text_column: str) -> Column:
    return text_or_empty(text_column).cast("binary")
