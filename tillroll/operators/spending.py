"""Cumulative spend across each user's checkouts, and across all users in descending order of spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum, percent, round_money
from tillroll.operators.ranking import running_sums
from tillroll.operators.sales import sales_rank_order
from tillroll.operators.segments import user_totals


def user_running_spend(df: DataFrame) -> DataFrame:
    """Number each user's checkouts (rows with the same user and timestamp) and compute their running spend.

    Avoids a plain window partitioned by user, which would send all checkouts of a guest account to one skewed task.
    """
    checkouts_df = df.groupBy("user_id", "transaction_date").agg(
        F.sum("total_amount").alias("amount")
    )
    sum_exprs = {"checkout_no": F.lit(1), "running_spend": F.col("amount")}
    return running_sums(
        checkouts_df, ["transaction_date"], sum_exprs, by=["user_id"]
    ).select(
        "user_id",
        "transaction_date",
        "checkout_no",
        round_money("amount").alias("checkout_amount"),
        round_money("running_spend").alias("running_spend"),
    )


def spend_concentration(df: DataFrame) -> DataFrame:
    """Rank all users by spend, with the cumulative share of users and of sales at each rank."""
    totals_df = user_totals(df)
    [(user_count, total_sales)] = totals_df.agg(F.count("*"), money_sum()).collect()
    sum_exprs = {"spend_rank": F.lit(1), "sales_so_far": F.col("total_amount")}
    return running_sums(totals_df, sales_rank_order("user_id"), sum_exprs).select(
        "user_id",
        F.col("total_amount").alias("total_spent"),
        "spend_rank",
        percent("spend_rank", F.lit(user_count)).alias("users_pct"),
        percent(round_money("sales_so_far"), F.lit(total_sales)).alias("sales_pct"),
    )
