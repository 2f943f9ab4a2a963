"""Named queries that run the models on a directory of landed tables, with default backtest cutoffs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.models import (
    bot_scores,
    buyers,
    delivery,
    demand,
    recommendations,
    sentiment,
)
from marketloom.sources.dataset import Dataset


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    horizon_days: int = 184,
) -> DataFrame:
    """Predict from order history which buyers will make no purchase within the horizon (six months by default)."""
    return buyers.predict_churn(_load_purchases(spark, data_dir), cutoff, horizon_days)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return buyers.segment_customers(_load_purchases(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 7)
) -> DataFrame:
    """Forecast weekly units per product category for the next twelve weeks."""
    return demand.forecast_demand(
        *map(Dataset(spark, data_dir).keyed, ("order_items", "orders", "products")),
        cutoff
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict at purchase time which orders will miss their estimated delivery date."""
    tables = map(
        Dataset(spark, data_dir).keyed,
        ("orders", "order_items", "customers", "sellers"),
    )
    return delivery.predict_late_delivery_risk(*tables, cutoff)


def review_sentiment(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict negative sentiment from review text."""
    return sentiment.review_sentiment(
        Dataset(spark, data_dir).keyed("order_reviews"), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 25)
) -> DataFrame:
    """Recommend ten unseen products to each account using clickstream data from all accounts."""
    return recommendations.recommend_products(
        Dataset(spark, data_dir).click_events(), cutoff
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for bot activity from its event rate, event mix, IP addresses and user agents."""
    return bot_scores.score_session_anomalies(Dataset(spark, data_dir).click_events())


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.build_purchases(
        *map(Dataset(spark, data_dir).keyed, ("customers", "orders", "order_payments"))
    )
