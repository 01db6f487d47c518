"""Validate the models against NumPy reference implementations or holdout data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect_duckdb
from tests.datasets import SAMPLE_PURCHASES, parse_ts, line, purchases
from tests.explaining import count_shuffled_rows
from tillroll import customer_segments, with_line_total
from tillroll.functions.labels import SPEND_SEGMENTS
from tillroll.models.clusters import CustomerClusters
from tillroll.models.customer_value import customer_value_forecast
from tillroll.models.natural_segments import natural_spend_segments
from tillroll.models.recommendations import recommend_items
from tillroll.models.repeat_purchase import RepeatPurchaseModel
from tillroll.models.sales_forecast import daily_sales_forecast
from tillroll.queries import models
from tillroll.queries.inputs import WITH_SALES, cleansed_sales
from tillroll.scratch import create_small_dataframe

RFM_SCHEMA = (
    "user_id bigint, recency_days int, purchase_days bigint, total_amount double"
)


def make_sales_df(spark, rows):
    return with_line_total(purchases(spark, rows))


def load_purchase_ages(data_dir) -> pd.DataFrame:
    sql = f"""{WITH_SALES}
    SELECT user_id, item_id, (SELECT max(transaction_date)::DATE FROM sales) - transaction_date::DATE FROM sales"""
    return pd.DataFrame(
        connect_duckdb(data_dir).sql(sql).fetchall(),
        columns=["user_id", "item_id", "age"],
    )


@pytest.mark.parametrize(
    ("spends", "max_passes"),
    [
        pytest.param(
            [round(random.Random(n).lognormvariate(4, 1.5) - 5, 1) for n in range(300)],
            50,
            id="long tail",
        ),
        pytest.param(
            [round(random.Random(n).paretovariate(1), 1) for n in range(300)],
            2,
            id="stopped early",
        ),
        pytest.param([1, 1, 1, 1, 1, 1, 1, 2, 900], 50, id="medium starts empty"),
        pytest.param(
            [-6, -5, -4, -3, -2, -1, 1, 500, 900],
            50,
            id="medium empties and falls below low",
        ),
        pytest.param([5, 5], 50, id="all equal"),
    ],
)
def test_natural_segments_match_reference_k_means(spark, spends, max_passes):
    sales_df = make_sales_df(
        spark, [line(user, price=float(spend)) for user, spend in enumerate(spends)]
    )
    log_spend = np.log1p(np.maximum(spends, 0))
    labels = np.array(
        [
            SPEND_SEGMENTS.index(row.segment)
            for row in sorted(customer_segments(sales_df).collect())
        ]
    )
    centroids = np.full(3, np.inf)
    for _ in range(max_passes):
        for label in set(labels):
            centroids[label] = log_spend[labels == label].mean()
        previous_labels, labels = labels, np.abs(log_spend[:, None] - centroids).argmin(
            axis=1
        )
        if (previous_labels == labels).all():
            break
    expected = [
        (user, float(spends[user]), SPEND_SEGMENTS[n], float(centroids[n]))
        for user, n in enumerate(labels)
    ]
    assert_same_rows(natural_spend_segments(sales_df, max_passes), expected)


def assert_good_clusters(clustered_users):
    _, *features, labels = map(np.array, zip(*clustered_users, strict=True))
    log_features = np.log1p(np.maximum(np.column_stack(features), 0))
    points = (log_features - log_features.mean(axis=0)) / np.where(
        np.ptp(log_features, axis=0) > 0, log_features.std(axis=0), np.inf
    )

    def compute_inertia(assignments):
        return sum(
            (
                (points[assignments == n] - points[assignments == n].mean(axis=0)) ** 2
            ).sum()
            for n in set(assignments)
        )

    distinct_count = len(np.unique(points, axis=0))
    assert set(labels) == set(range(min(distinct_count, 4)))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == distinct_count
    centroids = np.array(
        [points[labels == n].mean(axis=0) for n in sorted(set(labels))]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    recency, _, spend = features
    assert (
        compute_inertia(labels)
        <= compute_inertia(
            2 * (recency > np.median(recency)) + (spend > np.median(spend))
        )
        + 1e-9
    )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_clusters_converge_and_beat_median_split_baseline(spark, request, data):
    assert_good_clusters(
        models.customer_clusters(spark, request.getfixturevalue(data)).collect()
    )


@pytest.mark.parametrize(
    "measures",
    [
        pytest.param(
            [(3, days, 9.9) for days in (1, 1, 1, 2, 3, 50)], id="one quadrant"
        ),
        pytest.param(
            [(0, 1, -5.0), (0, 1, -1.0), (0, 1, 0.0), (0, 1, -9.0), (0, 2, -7.0)],
            id="two distinct points",
        ),
        pytest.param([(7, 2, 0.1)] * 7, id="one point"),
    ],
)
def test_clustering_handles_low_variance_features(spark, measures):
    users_df = create_small_dataframe(
        spark, [(n, *row) for n, row in enumerate(measures)], RFM_SCHEMA
    )
    assert_good_clusters(CustomerClusters.fit(users_df).assign(users_df).collect())


def test_clustering_raises_if_not_converged(spark):
    users_df = create_small_dataframe(
        spark, [(n, n % 17, n % 5 + 1, float(n * n)) for n in range(50)], RFM_SCHEMA
    )
    with pytest.raises(RuntimeError, match="not settled"):
        CustomerClusters.fit(users_df, max_passes=2)


def test_saved_model_assigns_new_user_to_nearest_cluster(spark, folder):
    train_df = create_small_dataframe(
        spark,
        [(0, 1, 50, 9000.0), (1, 2, 1, 10.0), (2, 700, 1, 12.0), (3, 600, 20, 3000.0)],
        RFM_SCHEMA,
    )
    folder.table("model").replace(CustomerClusters.fit(train_df).to_frame(spark))
    all_users_df = train_df.unionByName(
        create_small_dataframe(spark, [(4, 650, 1, 9.0)], RFM_SCHEMA)
    )
    assignments = sorted(
        CustomerClusters.from_frame(folder.table("model").read())
        .assign(all_users_df)
        .collect()
    )
    assert assignments[4].cluster_no == assignments[2].cluster_no


@pytest.mark.parametrize("length", [14, 45])
def test_sales_forecast_matches_least_squares_on_zero_filled_series(spark, length):
    rng = random.Random(length)
    start = parse_ts("2023-12-20 23:59")
    sales = [
        ("Books", day, 50 + day + rng.randrange(30))
        for day in range(length)
        if day % 5 != 2
    ]
    sales += [("", 3, -20), ("", 3, 5), ("Toys", length - 1, 8)]
    sales_df = make_sales_df(
        spark,
        [
            line(category=name, price=float(x), when=start + timedelta(day))
            for name, day, x in sales
        ],
    )

    days = np.arange(length + 28)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    expected = []
    for category in ("Books", "", "Toys"):
        series = [
            sum(x for name, day, x in sales if (name, day) == (category, n))
            for n in range(length)
        ]
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:length], series)[0]
        expected += [
            (category, start.date() + timedelta(n), float(fitted[n]))
            for n in range(length, length + 28)
        ]
    assert_same_rows(daily_sales_forecast(sales_df), expected)


@pytest.mark.parametrize("last_day", ["2024-01-01", "2024-01-13"])
def test_sales_forecast_is_empty_with_under_two_weeks_of_history(spark, last_day):
    assert (
        daily_sales_forecast(
            make_sales_df(spark, [line(when="2024-01-01"), line(when=last_day)])
        ).collect()
        == []
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "since", ["2000-01-01", "2023-07-01", "2023-07-15", "2023-08-15"]
)
@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_repeat_purchase_model_beats_recency_and_constant_baselines_on_holdout(
    spark, request, tmp_path, data, since
):
    filter_sql = f"SELECT * FROM raw_transactions WHERE transaction_date >= '{since}'"
    connect_duckdb(request.getfixturevalue(data)).execute(
        f"COPY ({filter_sql}) TO '{tmp_path}/raw_transactions.parquet'"
    )
    data = str(tmp_path)
    sales_pdf = load_purchase_ages(data)
    recency = sales_pdf[sales_pdf.age >= 90].groupby("user_id").age.min()
    scored_pdf = (
        models.repeat_purchase_model(spark, data)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert scored_pdf.index.equals(recency.index)
    assert (
        scored_pdf.bought_again
        == scored_pdf.index.isin(sales_pdf.user_id[sales_pdf.age < 90])
    ).all()
    assert scored_pdf.probability.between(0, 1).all()
    assert roc_auc(scored_pdf.probability, scored_pdf.bought_again) > roc_auc(
        -recency, scored_pdf.bought_again
    )
    assert (
        (scored_pdf.probability - scored_pdf.bought_again) ** 2
    ).mean() < scored_pdf.bought_again.var(ddof=0)


def test_future_purchases_do_not_leak_into_training_or_scoring(spark, small_data):
    cutoff_date = date(2023, 6, 30)
    sales_df = cleansed_sales(spark, small_data)
    history_df = sales_df.where(F.to_date("transaction_date") <= cutoff_date)
    scored_dfs = (
        RepeatPurchaseModel.fit(df, cutoff_date)
        .score(df, cutoff_date)
        .drop("bought_again")
        for df in (sales_df, history_df)
    )
    assert_same_rows(*scored_dfs)


def test_repeat_purchase_model_ranks_users_with_one_month_of_history(spark):
    sales_df = make_sales_df(spark, SAMPLE_PURCHASES)
    cutoff_date = date(2024, 1, 31)
    model = RepeatPurchaseModel.fit(sales_df, cutoff_date)
    recent_buyer, lapsed_one_time_buyer, lapsed_repeat_buyer = sorted(
        model.score(sales_df, cutoff_date).collect()
    )
    assert (
        0
        < lapsed_one_time_buyer.probability
        < min(recent_buyer.probability, lapsed_repeat_buyer.probability)
        < 1
    )
    assert [
        row.bought_again
        for row in (recent_buyer, lapsed_one_time_buyer, lapsed_repeat_buyer)
    ] == [True, True, False]
    assert (
        min(model.score(sales_df, cutoff_date, within_days=7).collect()).probability
        < recent_buyer.probability
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_recommendations_match_brute_force_scoring(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(4)
    category_by_item = {
        item: "aabbbcd"[item % 7] if item else "alone" for item in range(70)
    }
    items_by_user = {
        user: {int(70 * rng.random() ** 2) for _ in range(rng.choice([1, 3, 25]))}
        for user in range(60)
    }
    items_by_user |= {100: set(category_by_item), 101: set(range(66))}
    purchases_df = purchases(
        spark,
        [
            line(user, item, category_by_item[item])
            for user, items in items_by_user.items()
            for item in items
        ]
        * 2,
    )

    buyer_counts = Counter(item for items in items_by_user.values() for item in items)
    expected = []
    category_counts = Counter(
        category_by_item[item] for item in buyer_counts.elements()
    )
    for user, items in items_by_user.items():
        user_category_counts = Counter(category_by_item[item] for item in items)
        weights = {
            name: (user_category_counts[name] / n + 3 / buyer_counts.total())
            / (len(items) + 3)
            for name, n in category_counts.items()
        }
        top_items = sorted(
            (-weights[category_by_item[item]] * buyer_counts[item], item)
            for item in buyer_counts.keys() - items
        )[:10]
        expected += [
            (user, rank, item, -score)
            for rank, (score, item) in enumerate(top_items, 1)
        ]
    assert_same_rows(recommend_items(purchases_df), expected)


def test_heavy_buyer_does_not_cause_full_candidate_shuffle(spark, configure):
    items_by_user = {user: {user % 5, user} for user in range(1000)} | {
        -1: set(range(995)),
        -2: set(range(123)),
    }
    purchases_df = purchases(
        spark,
        [line(user, item) for user, items in items_by_user.items() for item in items],
    )
    buyer_counts = Counter(item for items in items_by_user.values() for item in items)
    expected = [
        (user, rank, item, buyer_counts[item] / buyer_counts.total())
        for user, items in items_by_user.items()
        for rank, item in enumerate(sorted(buyer_counts.keys() - items)[:10], 1)
    ]
    shuffled_row_counts = []
    for threshold in ("10MB", "10kB"):
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        recommendations_df = recommend_items(purchases_df)
        assert_same_rows(recommendations_df, expected)
        shuffled_row_counts.append(count_shuffled_rows(recommendations_df))
    count_with_broadcast, count_without_broadcast = shuffled_row_counts
    assert count_without_broadcast < 1.5 * count_with_broadcast


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_data):
    sales_pdf = load_purchase_ages(large_data)
    train_pdf = sales_pdf[sales_pdf.age >= 90][["user_id", "item_id"]].drop_duplicates()
    holdout_pairs = set(
        zip(
            sales_pdf.user_id[sales_pdf.age < 90],
            sales_pdf.item_id[sales_pdf.age < 90],
            strict=True,
        )
    )
    items_by_popularity = (
        train_pdf.groupby("item_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )

    recommendations = defaultdict(set)
    for user, _, item, _ in models.item_recommendations(spark, large_data).collect():
        recommendations[user].add(item)
    hits = best_seller_hits = 0
    for user, purchased_items in train_pdf.groupby("user_id").item_id.agg(set).items():
        assert len(recommendations[user] - purchased_items) == 10
        best_sellers = [
            item
            for item in items_by_popularity[: len(purchased_items) + 10]
            if item not in purchased_items
        ][:10]
        hits += sum((user, item) in holdout_pairs for item in recommendations[user])
        best_seller_hits += sum((user, item) in holdout_pairs for item in best_sellers)
    assert hits > 1.5 * best_seller_hits


def test_customer_value_predicts_holdout_year(spark, large_data):
    sales_df = cleansed_sales(spark, large_data)
    is_train = F.year("transaction_date") < 2023
    spend_df = sales_df.groupBy("user_id").agg(
        F.sum(F.when(~is_train, F.col("total_amount")).otherwise(0)).alias("actual"),
        F.sum(
            F.when(F.year("transaction_date") == 2022, F.col("total_amount")).otherwise(
                0
            )
        ).alias("year_before"),
    )
    users_pdf = (
        customer_value_forecast(sales_df.where(is_train), horizon_months=12)
        .join(spend_df, "user_id")
        .toPandas()
    )
    # Exclude the guest account: it is not a real customer and would dominate the metrics.
    users_pdf = users_pdf.drop(users_pdf.total_spent.idxmax())

    def compute_mse(prediction):
        return ((prediction - users_pdf.actual) ** 2).mean()

    assert users_pdf.remaining_value.sum() == pytest.approx(
        users_pdf.actual.sum(), rel=0.2
    )
    assert compute_mse(users_pdf.remaining_value) < min(
        compute_mse(users_pdf.actual.mean()), compute_mse(users_pdf.year_before)
    )


@pytest.mark.parametrize(
    "rows",
    [
        SAMPLE_PURCHASES[:1],
        SAMPLE_PURCHASES[:2],
        [*SAMPLE_PURCHASES, line(9, price=-50.0)],
    ],
    ids=["one month", "two months", "only a refund"],
)
def test_customer_value_is_finite_and_non_negative_for_short_histories(spark, rows):
    forecasts = customer_value_forecast(make_sales_df(spark, rows)).collect()
    assert {row.user_id for row in forecasts} == {row[0] for row in rows}
    assert all(
        0 <= row.expected_active_months <= 120 and 0 <= row.remaining_value < 1e5
        for row in forecasts
    )


def test_customer_value_sums_full_survival_curve_for_retained_user(spark):
    sales_df = make_sales_df(
        spark, [line(when=f"2024-0{month}-01") for month in (1, 2)]
    )
    active_months = [
        customer_value_forecast(sales_df, *horizon).first().expected_active_months
        for horizon in ([], [120], [1])
    ]
    assert active_months == pytest.approx(
        [99, sum(0.99**month for month in range(1, 121)), 0.99]
    )
