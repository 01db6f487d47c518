"""Top-N item recommendations from category affinity and item popularity.

Users tend to buy from a few categories, and mostly the popular items in each. An item's score for a user is
therefore the probability that their next new item is in its category, times its share of that category's buyers:

    score = (owned in category + prior * category's share) / (owned + prior) * item's share of the category

The ranking within a category is the same for all users, so a user who owns k of its items has their top n among
its first k + n. The overall best-seller ranking covers all other categories in the same way. Only these candidates
are scored, which gives exactly the same result as scoring every item, at a cost linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import most_frequent
from tillroll.operators.fan_out import replicate_rows
from tillroll.operators.joins import skew_aware_join
from tillroll.operators.ranking import running_sums, top_per_group
from tillroll.scratch import checkpoint

# Items are ranked by popularity per group (the "shelf" column). Category groups have odd ids; this one has all items.
_BEST_SELLERS_GROUP = 0
# Few users need more than this many items from a group. Affects only the lookup strategy, not the results.
_CATALOGUE_HEAD_SIZE = 128


def recommend_items(
    transactions: DataFrame, top_n: int = 10, prior: float = 3.0
) -> DataFrame:
    """Return up to ``top_n`` of the highest-scoring items that each user has not yet purchased.

    ``prior`` is the number of purchased items at which a user's own preferences weigh as much as overall popularity.
    Each item is assigned to the category under which most of its buyers bought it.
    """
    group_id = F.xxhash64("item_category").bitwiseOR(1)
    user_items = checkpoint(
        transactions.groupBy("user_id", "item_id").agg(F.min(group_id).alias("shelf"))
    )
    items = checkpoint(
        user_items.groupBy("item_id", "shelf")
        .agg(F.count("*").alias("buyers"))
        .groupBy("item_id")
        .agg(
            most_frequent("shelf", "buyers").alias("shelf"),
            F.sum("buyers").alias("buyers"),
        )
    )
    user_items = user_items.drop("shelf")
    catalogue = _build_catalogue(items)

    interests = _add_interest_weights(
        _build_user_interests(user_items, items, catalogue, top_n), prior
    )
    candidates = _generate_candidates(interests, catalogue)
    score = F.col("weight") * F.col("buyers")
    scored = candidates.filter(score >= F.col("sure_score")).select(
        "user_id", "item_id", score.alias("score")
    )
    # An item can come from both its category and the best-sellers. The category score is the higher and correct one.
    unpurchased = (
        scored.unionByName(user_items, allowMissingColumns=True)
        .groupBy("user_id", "item_id")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    top_items = top_per_group(
        unpurchased, ["user_id"], [F.desc("score"), "item_id"], top_n, "offer_rank"
    )
    return top_items.select("user_id", "offer_rank", "item_id", "score")


def _add_best_sellers_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_BEST_SELLERS_GROUP)))
    )


def _build_catalogue(items: DataFrame) -> DataFrame:
    """Add the best-sellers group and assign a global ``position``, ordered by group and descending popularity."""
    sort_keys = ["shelf", F.desc("buyers"), "item_id"]
    return checkpoint(
        running_sums(_add_best_sellers_group(items), sort_keys, {"position": F.lit(1)})
    )


def _generate_candidates(interests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Explode each user-group row into one candidate for each of the group's top ``reach`` items."""
    head = interests.withColumn(
        "step",
        F.explode(
            F.sequence(F.lit(0), F.least("reach", F.lit(_CATALOGUE_HEAD_SIZE)) - 1)
        ),
    )
    tail = replicate_rows(
        interests, F.col("reach") - _CATALOGUE_HEAD_SIZE, "step"
    ).withColumn("step", F.col("step") + _CATALOGUE_HEAD_SIZE)
    return _look_up(head, tail, catalogue)


def _look_up(head: DataFrame, tail: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ``item_id`` and ``buyers`` at catalogue position ``shelf_start + step`` to both inputs and union them.

    The heads of the groups stay small enough to broadcast as the catalogue grows. With a single join for head and
    tail, one user who owns much of the catalogue would force a shuffle of every other user's rows.
    """

    def join_catalogue(df: DataFrame) -> DataFrame:
        df = df.withColumn("position", F.col("shelf_start") + F.col("step"))
        key_counts = df.groupBy("position").agg(F.count("*").alias("row_count"))
        return skew_aware_join(
            df, catalogue.drop("shelf").join(key_counts, "position"), ["position"]
        ).drop("position", "step")

    return join_catalogue(head).unionByName(join_catalogue(tail))


def _build_user_interests(
    user_items: DataFrame, items: DataFrame, catalogue: DataFrame, top_n: int
) -> DataFrame:
    """Return one row per user and group they bought from, with ``reach``, the number of top items to consider.

    If the group alone can supply ``top_n`` recommendations, each of them has at least ``sure_buyers`` buyers.
    """
    purchases = skew_aware_join(
        user_items, items.withColumnRenamed("buyers", "row_count"), ["item_id"]
    )
    counts = (
        _add_best_sellers_group(purchases)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    group_stats = catalogue.groupBy("shelf").agg(
        F.min("position").alias("shelf_start"),
        F.count("*").alias("shelf_size"),
        F.max("buyers").alias("most_buyers"),
        F.sum("buyers").alias("shelf_buyers"),
        F.sum("buyers").alias("row_count"),
    )
    depth = F.col("owned") + top_n
    interests = checkpoint(
        skew_aware_join(counts, group_stats, ["shelf"]).withColumn(
            "reach", F.least(depth, "shelf_size")
        )
    )
    cutoffs = interests.withColumn("step", F.col("reach") - 1)
    is_head = F.col("step") < _CATALOGUE_HEAD_SIZE
    cutoff_items = _look_up(
        cutoffs.filter(is_head), cutoffs.filter(~is_head), catalogue
    )
    return cutoff_items.withColumn(
        "sure_buyers", F.when(F.col("reach") == depth, F.col("buyers")).otherwise(0)
    )


def _add_interest_weights(interests: DataFrame, prior: float) -> DataFrame:
    """Add ``weight``, which converts buyer counts to scores, and ``sure_score``, a lower bound on the top-N scores.

    Groups whose most popular item scores below the user's bound are pruned.
    """
    # The best-sellers group contains every item, so the per-user maxima are the user's total and the global total.
    user_window = Window.partitionBy("user_id")
    weight = F.col("weight")
    total_owned = F.max("owned").over(user_window)
    total_buyers = F.max("shelf_buyers").over(user_window)
    affinity = F.when(
        F.col("shelf") != _BEST_SELLERS_GROUP, F.col("owned") / F.col("shelf_buyers")
    ).otherwise(0)
    return checkpoint(
        interests.withColumn(
            "weight", (affinity + prior / total_buyers) / (total_owned + prior)
        )
        .withColumn(
            "sure_score", F.max(weight * F.col("sure_buyers")).over(user_window)
        )
        .filter(weight * F.col("most_buyers") >= F.col("sure_score"))
        .select("user_id", "shelf_start", "reach", "weight", "sure_score")
    )
