"""Model-based queries: user segments, checkout propensity and revenue forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import models
from eventide.plans import common


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clustered by k-means on order and activity volumes."""
    feats = models.user_features(common.orders(spark, data_dir), common.activity(spark, data_dir))
    return models.segment_users(feats)


def checkout_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of checkout from a visit's first minute; train and held-out quality."""
    return models.propensity_model(models.visit_prefix_features(common.activity(spark, data_dir)))


def revenue_forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour revenue forecast per category with the model's held-out error."""
    return models.forecast_next_hour(common.orders(spark, data_dir))
