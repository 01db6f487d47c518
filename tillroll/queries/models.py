"""Forecasting, clustering and recommendation queries over the cleansed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import customer_value, natural_segments, sales_forecast
from tillroll.models.clusters import CustomerClusters
from tillroll.models.holdout import split_train_holdout
from tillroll.models.recommendations import recommend_items
from tillroll.models.repeat_purchase import RepeatPurchaseModel, purchase_days
from tillroll.models.retention_forecast import retention_forecast
from tillroll.operators.segments import rfm_measures
from tillroll.queries.cohorts import RETENTION_MATRIX_SQL, retention_matrix
from tillroll.queries.inputs import cleansed_sales, create_scratch_folder
from tillroll.scratch import checkpoint


def natural_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend segments whose boundaries are iteratively refined to match natural clusters in spend."""
    return natural_segments.natural_spend_segments(cleansed_sales(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four customer clusters, save the model, and assign each user to a cluster with the reloaded model."""
    rfm_df = rfm_measures(cleansed_sales(spark, data_dir))
    model_table = create_scratch_folder(spark).table("customer_clusters")
    model_table.replace(CustomerClusters.fit(rfm_df).to_frame(spark))
    return CustomerClusters.from_frame(model_table.read()).assign(rfm_df)


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales per category for the next four weeks."""
    return sales_forecast.daily_sales_forecast(cleansed_sales(spark, data_dir))


def retention_curve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cohort's retention for the month offsets observed only in older cohorts."""
    return retention_forecast(retention_matrix(spark, data_dir))


RETENTION_CURVE_FORECAST_SQL = f"""
WITH matrix AS ({RETENTION_MATRIX_SQL}),
    factors AS (
        SELECT this.period, coalesce(sum(this.retained_users) / nullif(sum(before.retained_users), 0), 0) AS factor
        FROM matrix this JOIN matrix before ON before.cohort = this.cohort AND before.period = this.period - 1
        GROUP BY 1),
    latest AS (SELECT * FROM matrix QUALIFY period = max(period) OVER (PARTITION BY cohort))
SELECT cohort, factors.period, cohort_size,
       retained_users * product(factor) OVER (PARTITION BY cohort ORDER BY factors.period) AS expected_users,
       expected_users / cohort_size * 100 AS expected_rate
FROM latest JOIN factors ON factors.period > latest.period"""


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a repeat purchase model, holding out the last 90 days, and return predictions with actuals."""
    purchase_days_df = checkpoint(purchase_days(cleansed_sales(spark, data_dir)))
    train_df, _, cutoff = split_train_holdout(purchase_days_df)
    model_table = create_scratch_folder(spark).table("repeat_purchase_model")
    model_table.replace(RepeatPurchaseModel.fit(train_df, cutoff).to_frame(spark))
    return RepeatPurchaseModel.from_frame(model_table.read()).score(
        purchase_days_df, cutoff
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return ten recommendations per user, holding out the last 90 days for evaluation."""
    train_df, _, _ = split_train_holdout(cleansed_sales(spark, data_dir))
    recommendations_table = create_scratch_folder(spark).table("offers")
    recommendations_table.replace(recommend_items(train_df))
    return recommendations_table.read()


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's spend over their remaining customer lifetime."""
    return customer_value.customer_value_forecast(cleansed_sales(spark, data_dir))
