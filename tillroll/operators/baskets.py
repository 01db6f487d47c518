"""Market basket analysis: find items that are bought in the same checkout.

Pair counting is quadratic in basket size, so regular and large baskets are processed separately. Both paths are
exact, and no basket or pair is dropped.

* A regular basket has at most ``chunk_size`` lines, so it yields a bounded number of pairs per line.
* A pair that co-occurs in ``min_count`` baskets must share one that is not among the ``min_count - 1`` largest of
  either item (prefix filtering, Bayardo et al. 2007). An item's largest baskets are therefore deferred: they generate
  no pairs and are only probed for candidates found elsewhere. A single huge order thus takes time linear in its size.
* A *rare* item, one in at most ``chunk_size`` large baskets, has all of them deferred. Two rare items become a
  candidate pair only if two large baskets contain both, and finding such overlaps takes bounded work per line.
* The remaining pairs, which involve an item in many large baskets, are split into chunks and counted in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import skew_aware_join
from tillroll.operators.ranking import top_per_group
from tillroll.scratch import checkpoint
from tillroll.session import get_shuffle_partitions

CHECKOUT = ("user_id", "transaction_date")
_PAIR = ("item_a", "item_b")


def items_bought_together(
    df: DataFrame, min_count: int = 3, chunk_size: int = 64
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_count`` checkouts, with their ``lift``.

    A checkout is the set of items that a user bought at the same timestamp, excluding returns.
    """
    lines = df.filter(F.col("quantity") > 0).select(*CHECKOUT, "item_id")
    sizes = lines.groupBy(*CHECKOUT).agg(F.count("*").alias("row_count"))
    [(num_checkouts, max_basket_size)] = sizes.agg(
        F.count("*"), F.max("row_count")
    ).collect()
    if num_checkouts and max_basket_size > chunk_size:
        counts = _count_pairs_with_large_baskets(
            lines, sizes.filter(F.col("row_count") > chunk_size), min_count, chunk_size
        )
    else:
        counts = _count_pairs(_self_pair_baskets(lines))

    # An item's self-pair count is the number of checkouts that contain it.
    frequent = checkpoint(counts.filter(F.col("pair_count") >= min_count))
    is_pair = F.col("item_a") < F.col("item_b")
    item_counts = frequent.filter(~is_pair).select(
        F.col("item_a").alias("item_id"), F.col("pair_count").alias("count")
    )
    lift = (
        F.col("pair_count").cast("double")
        * num_checkouts
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    pairs = _join_both_items(frequent.filter(is_pair), item_counts, "count")
    return pairs.select(*_PAIR, "pair_count", "count_a", "count_b", lift.alias("lift"))


def _count_pairs_with_large_baskets(
    lines: DataFrame, large_baskets: DataFrame, min_count: int, chunk_size: int
) -> DataFrame:
    lines_with_size = skew_aware_join(
        lines, large_baskets.withColumn("size", F.col("row_count")), CHECKOUT, "left"
    )
    basket = F.struct((-F.col("size")).alias("largest_first"), *CHECKOUT).alias(
        "basket"
    )
    in_large = checkpoint(
        lines_with_size.filter(F.col("size").isNotNull())
        .select(basket, "item_id")
        .distinct()
    )

    rare_threshold = max(chunk_size, min_count)
    largest_baskets = top_per_group(
        in_large, ["item_id"], ["basket"], rare_threshold + 1
    )
    baskets = F.sort_array(F.collect_list("basket"))
    is_rare = F.size(baskets) <= rare_threshold
    deferred = F.when(is_rare, baskets).otherwise(F.slice(baskets, 1, min_count - 1))
    articles = checkpoint(
        largest_baskets.groupBy("item_id").agg(
            deferred.alias("held"), is_rare.alias("is_rare")
        )
    )

    deferred_lines = articles.select(
        "item_id", F.posexplode("held").alias("place", "basket")
    )
    lines_to_pair = in_large.join(
        deferred_lines, ["basket", "item_id"], "left"
    ).withColumn("leads", F.isnull("place"))
    lines_to_pair = lines_to_pair.filter(
        F.col("leads") | (F.col("place") >= min_count - 1)
    ).drop("place")
    chunk_pair_dfs = [
        _self_pair_baskets(lines_with_size.filter(F.col("size").isNull())),
        _build_chunk_pairs(lines_to_pair, ["basket"], chunk_size),
        _build_chunk_pairs(
            _index_by_basket_pair(articles, min_count), ["baskets"], chunk_size
        ).withColumn("weight", F.lit(0)),
    ]
    return _add_held_back(
        checkpoint(_count_pairs(reduce(DataFrame.union, chunk_pair_dfs))),
        articles,
        in_large,
        min_count,
    )


def _index_by_basket_pair(articles: DataFrame, min_count: int) -> DataFrame:
    """Index each rare item by every pair of its ``baskets`` that could be the last two it shares with another item."""

    def pair_with_later_baskets(basket: Column, position: Column) -> Column:
        if min_count == 1:
            return F.array(F.array(basket))
        return F.transform(
            F.slice("held", position + 2, F.size("held")),
            lambda later: F.array(basket, later),
        )

    rare_lines = articles.filter("is_rare").select(
        "*", F.posexplode("held").alias("place", "basket")
    )
    basket_pair = F.explode(
        pair_with_later_baskets(F.col("basket"), F.col("place"))
    ).alias("baskets")
    # Overlaps only generate candidate pairs, so hash collisions are harmless.
    index_df = rare_lines.filter(F.col("place") >= min_count - 2).select(
        "item_id", basket_pair
    )
    return index_df.select(
        F.xxhash64("baskets").alias("baskets"), "item_id", F.lit(True).alias("leads")
    )


def _add_held_back(
    pairs: DataFrame, articles: DataFrame, in_large: DataFrame, min_count: int
) -> DataFrame:
    """Add baskets deferred by both items to the pair counts, and probe those deferred by one for the other item."""
    deferred_a, deferred_b = (
        F.coalesce(name, F.array()) for name in ("held_a", "held_b")
    )
    candidates = _join_both_items(pairs, articles, "held").select(
        *_PAIR,
        (F.col("pair_count") + F.size(F.array_intersect(deferred_a, deferred_b))).alias(
            "pair_count"
        ),
        F.array_except(deferred_a, deferred_b).alias("only_a"),
        F.array_except(deferred_b, deferred_a).alias("only_b"),
    )
    candidates = checkpoint(
        candidates.filter(
            F.col("pair_count") + F.size("only_a") + F.size("only_b") >= min_count
        )
    )
    probes_a = candidates.select(
        *_PAIR, F.col("item_b").alias("item_id"), F.explode("only_a").alias("basket")
    )
    probes_b = candidates.select(
        *_PAIR, F.col("item_a").alias("item_id"), F.explode("only_b").alias("basket")
    )
    matches = probes_a.unionByName(probes_b).join(
        in_large, ["basket", "item_id"], "left_semi"
    )
    counts = candidates.select(*_PAIR, "pair_count").unionByName(
        matches.select(*_PAIR, F.lit(1).alias("pair_count"))
    )
    return counts.groupBy(*_PAIR).agg(F.sum("pair_count").alias("pair_count"))


def _self_pair_baskets(lines: DataFrame) -> DataFrame:
    """Pair each basket with itself as a single chunk. The input must contain only regular-sized baskets."""
    baskets = lines.groupBy(*CHECKOUT).agg(F.collect_set("item_id").alias("items"))
    return baskets.selectExpr(
        "items AS left", "items AS right", "true AS same_chunk", "1 AS weight"
    )


def _build_chunk_pairs(
    lines: DataFrame, keys: Sequence[str], chunk_size: int
) -> DataFrame:
    """Hash each group's items into chunks and pair every leading chunk with itself and all later chunks.

    Lines where ``leads`` is false go into the trailing chunks. These are never paired with each other, and pairs
    that include one have a ``weight`` of 0.
    """
    num_leading, num_trailing = (
        F.ceil(F.count_if(cond) / chunk_size)
        for cond in (F.col("leads"), ~F.col("leads"))
    )
    lines = checkpoint(lines)
    sizes = lines.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        num_leading.alias("leading"),
        num_trailing.alias("following"),
    )
    chunk, items, num_leading, num_trailing = map(
        F.col, ("chunk", "items", "leading", "following")
    )
    item_hash = F.xxhash64("item_id")
    chunk_id = F.when(F.col("leads"), F.pmod(item_hash, num_leading)).otherwise(
        num_leading + F.pmod(item_hash, num_trailing)
    )
    chunks = (
        skew_aware_join(lines, sizes.filter(num_leading > 0), keys)
        .groupBy(*keys, num_leading, num_trailing, chunk_id.alias("chunk"))
        .agg(F.collect_list("item_id").alias("items"))
    )
    later_ids = F.when(
        chunk < num_leading, F.sequence(chunk, num_leading + num_trailing - 1)
    )
    earlier_ids = F.sequence(F.lit(0), F.least(chunk, num_leading - 1))
    weight = (chunk < num_leading).cast("int").alias("weight")
    left = chunks.select(
        *keys,
        chunk.alias("low"),
        F.explode(later_ids).alias("high"),
        items.alias("left"),
    )
    right = chunks.select(
        *keys,
        F.explode(earlier_ids).alias("low"),
        chunk.alias("high"),
        items.alias("right"),
        weight,
    )
    # Chunks are tiny relative to their pairs; a fixed partition count stops Spark coalescing them into a few tasks.
    join_keys = [*keys, "low", "high"]
    chunk_pairs = left.repartition(
        get_shuffle_partitions(lines.sparkSession), *join_keys
    ).join(right.hint("merge"), join_keys)
    return chunk_pairs.select(
        "left", "right", (F.col("low") == F.col("high")).alias("same_chunk"), "weight"
    )


def _count_pairs(chunk_pairs: DataFrame) -> DataFrame:
    return (
        chunk_pairs.withColumn("one", F.explode("left"))
        .withColumn("other", F.explode("right"))
        .filter(~F.col("same_chunk") | (F.col("one") <= F.col("other")))
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.sum("weight").alias("pair_count"))
    )


def _join_both_items(pairs: DataFrame, items: DataFrame, column: str) -> DataFrame:
    """Join ``column`` for both items onto checkpointed pairs, salting the skewed keys of best-selling items."""
    joined = pairs
    for side in "ab":
        join_key = f"item_{side}"
        item_values = items.select(
            F.col("item_id").alias(join_key), F.col(column).alias(f"{column}_{side}")
        )
        lookup_df = (
            pairs.groupBy(join_key)
            .agg(F.count("*").alias("row_count"))
            .join(item_values, join_key, "left")
        )
        joined = skew_aware_join(joined, lookup_df, [join_key], "left")
    return joined
