"""Seller performance, delivery time and review score reports."""

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.functions.money import coalesce_to_zero
from marketloom.functions.orders import (
    DAYS_LATE,
    DELIVERY_DAYS,
    LOW_SCORE_CONDITION,
    VALID_SCORE_CONDITION,
)
from marketloom.functions.times import seconds_between
from marketloom.operators.joins import lookup

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's order count.
QUANTILE_ACCURACY = 2_000


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute sales, units shipped after their deadline, and order review scores per seller.

    A review counts once for each seller in its order, regardless of how many units that seller supplied.
    """
    order_scores = (
        reviews.filter(VALID_SCORE_CONDITION)
        .groupBy("order_id")
        .agg(*alias_expressions(reviews="count(*)", points="sum(review_score)"))
    )
    seller_metrics = (
        lookup(
            items, orders.join(order_scores, "order_id", "left"), "order_id", "inner"
        )
        .groupBy("seller_id", "order_id", "reviews", "points")
        .agg(
            *alias_expressions(
                units="count(*)",
                revenue="sum(price)",
                late_units="count_if(order_delivered_carrier_date > shipping_limit_date)",
            )
        )
        .groupBy("seller_id")
        .agg(
            *alias_expressions(
                orders="count(*)",
                units="sum(units)",
                revenue="sum(revenue)",
                late_units="sum(late_units)",
                reviews="sum(reviews)",
                points="sum(points)",
            )
        )
    )
    return sellers.join(seller_metrics, "seller_id", "left").selectExpr(
        "seller_id",
        "seller_state",
        "coalesce(orders, 0) AS order_count",
        "coalesce(units, 0) AS units",
        f"{coalesce_to_zero('revenue')} AS revenue",
        "coalesce(late_units, 0) AS late_units",
        "coalesce(reviews, 0) AS review_count",
        "points / reviews AS mean_score",
    )


def delivery_performance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute delivery days and late order counts for each route from seller state to customer state.

    An order counts once per distinct seller state. The median is exact, and stays cheap at scale because
    Spark only merges one count per distinct number of days.
    """
    order_origins = (
        lookup(items, sellers, "seller_id", "inner")
        .select("order_id", "seller_state")
        .distinct()
    )
    deliveries = (
        lookup(orders, customers, "customer_id", "inner")
        .selectExpr(
            "order_id",
            "customer_state",
            f"{DELIVERY_DAYS} AS days",
            f"{DAYS_LATE} > 0 AS is_late",
        )
        .filter("days IS NOT NULL")
    )
    return (
        lookup(order_origins, deliveries, "order_id", "inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            *alias_expressions(
                order_count="count(*)",
                mean_days="avg(days)",
                median_days="median(days)",
                late_orders="count_if(is_late)",
            )
        )
    )


def approx_delivery_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 seconds from purchase to delivery per customer state."""
    seconds_expr = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    delivered_orders = orders.selectExpr(
        "customer_id", f"{seconds_expr} AS seconds"
    ).filter("seconds IS NOT NULL")
    quantiles_expr = (
        f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        lookup(delivered_orders, customers, "customer_id", "inner")
        .groupBy("customer_state")
        .agg(*alias_expressions(order_count="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            "customer_state",
            "order_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date; negative is early, null is unknown."""
    delays = orders.selectExpr("order_id", f"{DAYS_LATE} AS days_late")
    valid_reviews = reviews.filter(VALID_SCORE_CONDITION).selectExpr(
        "order_id", "review_score", "review_comment_message IS NOT NULL AS commented"
    )
    return (
        lookup(valid_reviews, delays, "order_id", "inner")
        .groupBy("days_late")
        .agg(
            *alias_expressions(
                review_count="count(*)",
                mean_score="avg(review_score)",
                low_reviews=f"count_if({LOW_SCORE_CONDITION})",
                commented_reviews="count_if(commented)",
            )
        )
    )
