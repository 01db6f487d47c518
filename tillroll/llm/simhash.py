"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``d`` have a midpoint within ``d // 2`` bits of one and ``ceil(d / 2)`` bits of
the other. Each fingerprint therefore emits all variants within half the radius, and shuffling by variant co-locates
neighbours. A variant can only be emitted by nearby fingerprints (2,081 at radius 3), so there are no hot keys
regardless of corpus skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.llm.components import connected_components
from tillroll.llm.expressions import text_or_empty
from tillroll.llm.workers import make_arrow_udf, iter_python_values
from tillroll.operators.joins import skew_aware_join
from tillroll.scratch import stage
from tillroll.session import get_shuffle_partitions

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MAX_BLOCKS = 12


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is labelled with
    its smallest id, or null if all its ids are null. Null and blank texts have fingerprint 0, which is matched like
    any other. Duplicate rows are preserved, but fingerprints are deduplicated before the search. Texts are hashed
    without truncation, other columns are ignored, and empty input gives empty output.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_python_values(texts)],
            pa.int64(),
        )

    simhash_udf = make_arrow_udf(documents.sparkSession, simhash_batch, "bigint")
    hashed = documents.select(
        as_column(id_column).alias("doc_id"),
        simhash_udf(text_or_empty(text_column).cast("binary")).alias("fingerprint"),
    )
    hashed = stage(hashed, "simhashes")
    unique_hashes = hashed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    unique_hashes = stage(unique_hashes, "distinct-simhashes")

    roots = connected_components(
        build_hamming_edges(unique_hashes.select("fingerprint"), max_distance)
    )
    with_roots = unique_hashes.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("smallest_id"), F.count("*").alias("row_count")
    )
    with_components = skew_aware_join(
        with_roots, components.filter("row_count > 1"), ["root"], "left"
    )
    duplicate_lookup = with_components.filter(
        "copies > 1 OR smallest_id IS NOT NULL"
    ).select(
        "fingerprint",
        F.coalesce("smallest_id", "first_id").alias("component_id"),
        F.col("copies").alias("row_count"),
    )
    joined = skew_aware_join(hashed, duplicate_lookup, ["fingerprint"], "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Rows with the same id, including null, count as one document; the row whose text sorts first is kept.
    """
    groups = find_near_duplicate_groups(
        documents,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    # Wrap the id in a struct to make the join null-safe.
    canonical_ids = groups.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select(F.struct("doc_id").alias("key"))
    keyed = documents.select(
        F.struct(as_column(id_column).alias("doc_id")).alias("key"),
        F.struct("*").alias("row"),
    )
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("row")[text_column])
    )
    return (
        keyed.join(canonical_ids, "key", "left_semi")
        .withColumn("place", row_num)
        .filter("place = 1")
        .select("row.*")
    )


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build enough edges between distinct fingerprints within ``max_distance`` to preserve connected components.

    Every fingerprint that emits a variant is within ``max_distance`` of each fingerprint inside that variant's inner
    radius. Linking all of them to the smallest of those preserves connectivity with a star graph instead of all pairs.
    """
    inner_radius = max_distance // 2
    outer_radius = math.ceil(max_distance / 2)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(outer_radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), distance)
    ]
    candidates = _drop_isolated_fingerprints(fingerprints, max_distance)
    # The explode below multiplies the rows, so partitions must not be coalesced based on their current size.
    candidates = candidates.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), F.xxhash64("fingerprint")
    )
    variants = candidates.select(
        "fingerprint", F.explode(_mask_array_literal(flip_masks)).alias("flips")
    )
    variants = variants.select(F.expr("fingerprint ^ flips").alias("variant"), "flips")
    source = F.expr("variant ^ flips")
    hub = F.min(F.when(F.bit_count("flips") <= inner_radius, source)).over(
        Window.partitionBy("variant")
    )
    edges = variants.select(source.alias("one"), hub.alias("other")).filter(
        "one != other"
    )
    edges = edges.select(
        F.greatest("one", "other").alias("larger"),
        F.least("one", "other").alias("smaller"),
    )
    return edges.distinct().filter(
        F.expr("bit_count(larger ^ smaller)") <= max_distance
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Texts shorter than ``shingle_words`` words form
    a single shingle.
    """
    hashes = map(
        xxhash.xxh64_intdigest,
        _shingles(text.lower().split(), shingle_words),
        repeat(_HASH_SEED),
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def _shingles(words: list[bytes], length: int) -> Iterator[bytes]:
    shifted = (islice(words, start, None) for start in range(min(length, len(words))))
    return map(b" ".join, zip(*shifted, strict=False))


def _drop_isolated_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Drop fingerprints that provably have no neighbour, about 90% in most corpora.

    Neighbours differ in at most ``max_distance`` bit blocks, so they share a bucket once those blocks are masked out.
    A fingerprint in a singleton bucket under every mask has no neighbour. Buckets are only aggregated, so a hot key
    costs one row per task.
    """
    masks = _block_masks(fingerprints.count(), max_distance)
    with_masks = fingerprints.select(
        "fingerprint", F.explode(_mask_array_literal(masks)).alias("mask")
    )
    buckets = with_masks.groupBy("mask", F.expr("fingerprint & mask"))
    singletons = buckets.agg(
        F.min("fingerprint").alias("fingerprint"), F.count("*").alias("members")
    ).filter("members = 1")
    isolated = (
        singletons.groupBy("fingerprint").count().filter(F.col("count") == len(masks))
    )
    return fingerprints.join(isolated, "fingerprint", "left_anti")


def _block_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Build masks using the fewest blocks that keep the random collision rate below 1%, stopping at ``_MAX_BLOCKS``."""
    for block_count in count(max_distance + 1):
        blocks = [
            sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, block_count))
            for block in range(block_count)
        ]
        masks = [
            sum(subset) for subset in combinations(blocks, block_count - max_distance)
        ]
        if (
            block_count >= _MAX_BLOCKS
            or sum(fingerprint_count / 2 ** mask.bit_count() for mask in masks) < 0.01
        ):
            return masks


def _mask_array_literal(masks: Iterable[int]) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    signed_masks = np.array(list(masks), np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{mask}L' for mask in signed_masks)})")
