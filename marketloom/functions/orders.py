"""Shared order and review metric definitions that keep reports and models consistent."""

from marketloom.functions.times import days_between

PURCHASE_DATE = "CAST(order_purchase_timestamp AS date)"
PURCHASE_MONTH = f"trunc({PURCHASE_DATE}, 'month')"
DELIVERY_DAYS = days_between(
    "order_purchase_timestamp", "order_delivered_customer_date"
)
# Negative when the order was delivered early.
DAYS_LATE = days_between(
    "order_estimated_delivery_date", "order_delivered_customer_date"
)
VALID_SCORE_CONDITION = "review_score BETWEEN 1 AND 5"
LOW_SCORE_CONDITION = "review_score <= 2"
