"""Joins that handle skewed join keys.

The smaller side's size is estimated first, and it is broadcast only if within ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tillroll.functions.columns import as_column
from tillroll.scratch import checkpoint
from tillroll.session import get_shuffle_partitions

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
# Salt buckets are hash-partitioned, so they must be small to balance the load across tasks.
_SALTS_PER_TASK = 32
# The number of bins used to find gaps in a batch's keys, and the maximum number of key ranges to split them into.
_KEY_BINS = 4096
_MAX_KEY_RANGES = 64


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Enrich ``df`` with the columns of ``lookup_df`` using an inner or left join.

    ``lookup_df`` must have one row per key and a ``row_count`` column with that key's frequency in ``df``. If it
    is too large to broadcast, each hot key is salted in proportion to its row count.
    """
    lookup_df = checkpoint(lookup_df)
    payload_df = lookup_df.drop("row_count")
    [(size_bytes, row_count)] = lookup_df.agg(
        _estimate_total_bytes(payload_df.schema), F.sum("row_count")
    ).collect()
    if _fits_broadcast(df.sparkSession, size_bytes):
        joined_df = df.join(F.broadcast(payload_df), list(join_keys), how)
    else:
        joined_df = _salted_join(df, lookup_df, join_keys, how, row_count or 0)
    added_columns = [name for name in payload_df.columns if name not in join_keys]
    return joined_df.select(*map(as_column, [*df.columns, *added_columns]))


def rows_with_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch``. Reads ``batch`` several times.

    Predicate pushdown skips Parquet files and pages outside the batch's key range. For integer keys it also skips the
    widest gaps within it, so a few old keys among new ones cost a page each. A small batch is broadcast to avoid
    shuffling the table.
    """
    keys_df = batch.select(key).distinct()
    [(size_bytes, min_key, max_key)] = batch.agg(
        _estimate_total_bytes(keys_df.schema), F.min(key), F.max(key)
    ).collect()
    if _fits_broadcast(stored.sparkSession, size_bytes):
        keys_df = F.broadcast(keys_df)
    may_have_gaps = (
        isinstance(keys_df.schema[0].dataType, IntegralType) and min_key != max_key
    )
    key_ranges = (
        _compute_key_ranges(batch, key, min_key, max_key)
        if may_have_gaps
        else [(min_key, max_key)]
    )
    in_range = reduce(
        operator.or_, (F.col(key).between(*bounds) for bounds in key_ranges)
    )
    return (
        stored.filter(in_range)
        .join(keys_df, key, "left_semi")
        .select(*map(as_column, stored.columns))
    )


def _compute_key_ranges(
    batch: DataFrame, key: str, min_key: int, max_key: int
) -> list[tuple[int, int]]:
    """Return up to ``_MAX_KEY_RANGES`` inclusive ranges that cover all keys and exclude the widest gaps."""
    key_bin = F.call_function(
        "div", F.col(key), F.lit((max_key - min_key) // _KEY_BINS + 1)
    )
    bin_bounds = sorted(
        batch.dropna(subset=[key])
        .groupBy(key_bin)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = (
        (end, start)
        for (_, _, end), (_, start, _) in pairwise(bin_bounds)
        if start > end + 1
    )
    widest_gaps = sorted(
        nlargest(_MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(batched([min_key, *chain.from_iterable(widest_gaps), max_key], 2))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    row_count: int,
) -> DataFrame:
    rows_per_salt = (
        row_count // (_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)) + 1
    )
    key_hash = F.xxhash64(*join_keys).alias("key_hash")
    # Safe to broadcast at any table size: two numbers per hot key, and fewer hot keys than salt buckets.
    # Null can also be a hot key.
    hot_keys = lookup_df.filter(F.col("row_count") > rows_per_salt).groupBy(key_hash)
    salt_counts_df = F.broadcast(
        hot_keys.agg(F.ceil(F.sum("row_count") / rows_per_salt).alias("salts"))
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.select("*", key_hash)
            .join(salt_counts_df, "key_hash", "left")
            .fillna(1, ["salts"])
            .drop("key_hash")
        )

    # Hashing keeps salts deterministic across task retries; the partition ID spreads out even exact duplicates.
    row_hash = F.xxhash64(F.spark_partition_id(), *map(as_column, df.columns))
    salted_df = with_salt_count(df).withColumn("salt", F.pmod(row_hash, "salts"))
    replicated_df = with_salt_count(lookup_df).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return salted_df.drop("salts").join(
        replicated_df.drop("salts", "row_count"), [*join_keys, "salt"], how
    )


def _estimate_total_bytes(schema: StructType) -> Column:
    """Build an aggregate estimating total size: 8 bytes per value plus string and binary lengths, at any depth."""
    return F.sum(
        sum(
            _estimate_value_bytes(as_column(field.name), field.dataType)
            for field in schema.fields
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(8).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return F.coalesce(word_size + F.octet_length(value), word_size)
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type.fields
                ),
                word_size,
            )
        case ArrayType():
            total_bytes = F.aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            )
            return F.coalesce(total_bytes, word_size)
        case MapType():
            key_bytes = _estimate_value_bytes(
                F.map_keys(value), ArrayType(data_type.keyType)
            )
            return key_bytes + _estimate_value_bytes(
                F.map_values(value), ArrayType(data_type.valueType)
            )
    return word_size


def _fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return (size_bytes or 0) <= int(number) * _BYTE_UNITS[unit]
