"""Entry points that train and apply each model on a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from starmart.models import (
    delivery,
    forecast,
    freight,
    recommendations,
    reviews,
    segments,
)
from starmart.plans.star import StagedStar
from starmart.sources.staging import tuned_export


def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recent order's actual delivery days and the purchase-time prediction."""
    return delivery.delivery_days(tuned_export(spark, folder))


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recent delivery's late flag and the risk predicted at purchase time."""
    return delivery.late_delivery_risk(tuned_export(spark, folder))


def freight_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted freight for each recent order item."""
    star = StagedStar.from_export(spark, folder)
    return freight.freight_quotes(star, star.staging)


def low_review_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recent review's low-score flag and the probability predicted from its text."""
    return reviews.low_review_probabilities(tuned_export(spark, folder))


def review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic and sentiment of each review message."""
    return reviews.review_topics(tuned_export(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return four weeks of forecast and actual daily revenue per customer state."""
    return forecast.revenue_forecast(StagedStar.from_export(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and revenue."""
    return segments.customer_segments(StagedStar.from_export(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products that each customer hasn't purchased yet."""
    return recommendations.recommend_products(StagedStar.from_export(spark, folder))
