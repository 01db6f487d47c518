"""Predict each user's probability of a repeat purchase within a given number of days.

On every day after their first purchase, a user either churns permanently or may buy. Both probabilities vary between
users, so the model fits a mixture of latent user classes, following the buy-till-you-die models (Schmittlein et al.
1987). It needs no labelled window, so it also works with a history shorter than the forecast horizon.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product
from types import ModuleType
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.periods import calendar_date
from tillroll.models.holdout import HOLDOUT_DAYS
from tillroll.scratch import create_small_dataframe

# Parameter grid for the mixture components: mean days between purchases and mean days until churn.
_PURCHASE_INTERVAL_GRID = tuple(2.0**power for power in range(-1, 10))
_LIFETIME_GRID = tuple(64 * 3.0**power for power in range(5))
# Total pseudo-count of a uniform prior, which keeps every component's weight above zero.
_PRIOR_USERS = 10
_CONVERGENCE_TOLERANCE = 1e-4
# For training, users are binned together if all their features match within roughly this relative tolerance.
_POOLING_WEIGHT = 0.1


class MixtureComponent(NamedTuple):
    """Daily purchase probability (``buys``), daily churn probability (``leaves``) and mixture weight (``share``)."""

    buys: float
    leaves: float
    share: float


def purchase_days(df: DataFrame) -> DataFrame:
    """Deduplicate purchases to one row per user and day, the only input the model needs."""
    return df.select(
        "user_id", calendar_date("transaction_date").alias("transaction_date")
    ).distinct()


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Mixture model of user purchase and churn behaviour."""

    kinds: Sequence[MixtureComponent]

    @classmethod
    def fit(cls, df: DataFrame, as_of_date: date) -> RepeatPurchaseModel:
        """Fit the mixture weights to all purchases up to ``as_of_date`` using expectation-maximisation.

        Spark bins users on a logarithmic grid, whose size depends only on the date range.
        """
        features = ("repeats", "span", "recency")
        bin_keys = [
            F.floor(F.log1p(name) / _POOLING_WEIGHT).alias(f"{name}_cell")
            for name in features
        ]
        means = [F.avg(name).alias(name) for name in features]
        bins = (
            _build_user_features(df, as_of_date)
            .groupBy(*bin_keys)
            .agg(*means, F.count("*").alias("users"))
            .toArrow()
        )
        p_buy, p_churn = np.array(
            [
                (-math.expm1(-1 / interval), 1 / lifetime)
                for interval, lifetime in product(
                    _PURCHASE_INTERVAL_GRID, _LIFETIME_GRID
                )
            ]
        ).T
        log_lik, _ = _evaluate_component(
            np, p_buy, p_churn, *(bins[name].to_numpy()[:, None] for name in features)
        )
        likelihood = np.exp(log_lik - log_lik.max(axis=1, keepdims=True))
        user_counts = bins["users"].to_numpy()

        prev_weights, weights = 0, np.full(len(p_buy), 1 / len(p_buy))
        while np.abs(weights - prev_weights).max() > _CONVERGENCE_TOLERANCE:
            expected = weights * (
                (user_counts / (likelihood @ weights)) @ likelihood
            ) + _PRIOR_USERS / len(p_buy)
            prev_weights, weights = weights, expected / expected.sum()
        return cls(
            [
                MixtureComponent(*map(float, params))
                for params in zip(p_buy, p_churn, weights, strict=True)
            ]
        )

    def score(
        self, df: DataFrame, as_of_date: date, within_days: int = HOLDOUT_DAYS
    ) -> DataFrame:
        """Predict the repeat purchase ``probability`` of each user seen by ``as_of_date``, using rows up to that day.

        ``bought_again`` indicates whether ``df`` contains a later purchase by the user, for backtesting.
        """

        def score_component(component: Column) -> Column:
            p_buy = component["buys"]
            p_churn = component["leaves"]
            log_lik, p_alive = _evaluate_component(
                F, p_buy, p_churn, F.col("repeats"), F.col("span"), F.col("recency")
            )
            p_idle = (1 - p_buy) * (1 - p_churn)
            p_repeat = (
                p_alive
                * (1 - p_churn)
                * p_buy
                * (1 - p_idle**within_days)
                / (1 - p_idle)
            )
            return F.struct(
                (log_lik + F.log(component["share"])).alias("log"),
                p_repeat.alias("returns"),
            )

        def weighted_sum(values: Column | None) -> Column:
            terms = (
                F.col("weights")
                if values is None
                else F.zip_with("weights", values, lambda w, x: w * x)
            )
            return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

        components_sql = ", ".join(
            f"({c.buys!r}D, {c.leaves!r}D, {c.share!r}D)" for c in self.kinds
        )
        components = F.expr(f"array({components_sql})").cast(
            "array<struct<buys: double, leaves: double, share: double>>"
        )
        users = _build_user_features(df, as_of_date).withColumn(
            "kinds", F.transform(components, score_component)
        )
        users = users.withColumn(
            "likeliest", F.explode(F.array(F.array_max("kinds.log")))
        )
        users = users.withColumn(
            "weights",
            F.transform(
                "kinds.log", lambda log_weight: F.exp(log_weight - F.col("likeliest"))
            ),
        )
        probability = weighted_sum(F.col("kinds.returns")) / weighted_sum(None)
        return users.select("user_id", probability.alias("probability"), "bought_again")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per mixture component."""
        return create_small_dataframe(
            spark, self.kinds, "buys double, leaves double, share double"
        )

    @classmethod
    def from_frame(cls, components_df: DataFrame) -> RepeatPurchaseModel:
        """Load a model from the output of ``to_frame``."""
        return cls(sorted(MixtureComponent(*row) for row in components_df.collect()))


def _build_user_features(df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each user's repeat purchase days, days from first to last purchase, and days since the last."""
    age = F.datediff(F.lit(as_of_date), "transaction_date")
    past_age = F.when(age >= 0, age)
    features = [
        (F.count(past_age) - 1).alias("repeats"),
        (F.max(past_age) - F.min(past_age)).alias("span"),
        F.min(past_age).alias("recency"),
        F.bool_or(age < 0).alias("bought_again"),
    ]
    return (
        purchase_days(df)
        .groupBy("user_id")
        .agg(*features)
        .filter(F.col("repeats") >= 0)
    )


def _evaluate_component[T: (Column, np.ndarray)](
    backend: ModuleType, p_buy: T, p_churn: T, repeats: T, span: T, recency: T
) -> tuple[T, T]:
    """Return the log-likelihood of a user's history under one component and the probability they have not churned.

    ``backend`` is ``numpy`` for training and ``pyspark.sql.functions`` for scoring.
    """
    p_idle = (1 - p_buy) * (1 - p_churn)
    p_idle_since_last = p_idle**recency
    p_no_purchase = p_idle_since_last + p_churn * (1 - p_idle_since_last) / (1 - p_idle)
    purchase_log_lik = repeats * backend.log(p_buy) + (span - repeats) * backend.log1p(
        -p_buy
    )
    return (
        purchase_log_lik + span * backend.log1p(-p_churn) + backend.log(p_no_purchase),
        p_idle_since_last / p_no_purchase,
    )
