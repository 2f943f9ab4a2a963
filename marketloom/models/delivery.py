"""Predict, at purchase time, the risk that an order misses its estimated delivery date."""

from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.functions.orders import DAYS_LATE, DELIVERY_DAYS
from marketloom.functions.times import days_between
from marketloom.models.classifier import fit_and_score, with_features
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize

# Categorical columns that are target-encoded with historical delivery times.
DELIVERY_GROUP_COLUMNS = ("seller_id", "route", "customer_state")
# Smoothing prior: each group gets this many pseudo-observations at the global mean.
PRIOR_DELIVERIES = 5

LATE_DELIVERY_FEATURES = {
    "promise": "log1p(greatest(promised_days, 0))",
    "crosses_states": "crosses_states",
    "sellers": "log1p(sellers)",
    **{f"{group}_pace": f"{group}_pace" for group in DELIVERY_GROUP_COLUMNS},
}


def predict_late_delivery_risk(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Score orders placed on or after ``cutoff`` that have a delivery estimate. ``is_late`` is the actual outcome.

    The model is trained on orders placed and delivered before the cutoff. It compares the promised lead time with
    historical delivery times for the order's sellers, routes and destination.
    """
    cutoff_ts = f"TIMESTAMP_NTZ '{cutoff} 00:00:00'"
    eligible_orders = orders.selectExpr(
        "order_id",
        "customer_id",
        f"order_purchase_timestamp < {cutoff_ts} AS is_example",
        f"order_delivered_customer_date < {cutoff_ts} AS is_settled",
        f"{days_between('order_purchase_timestamp', 'order_estimated_delivery_date')} AS promised_days",
        f"IF(order_purchase_timestamp < {cutoff_ts}, log1p(greatest({DELIVERY_DAYS}, 0)), NULL) AS slowness",
        f"{DAYS_LATE} > 0 AS is_late",
    ).filter("promised_days IS NOT NULL AND (is_settled OR NOT is_example)")
    origins = lookup(
        items.select("order_id", "seller_id").distinct(), sellers, "seller_id"
    )
    customer_states = customers.select("customer_id", "customer_state")
    destinations = materialize(
        lookup(eligible_orders, customer_states, "customer_id"), "orders"
    )
    shipments = materialize(
        lookup(origins, destinations, "order_id", "inner").selectExpr(
            "order_id",
            "seller_id",
            "customer_state",
            "seller_state || '>' || customer_state AS route",
            "seller_state <> customer_state AS crosses_states",
            "slowness",
        ),
        "shipments",
    )
    order_stats = (
        _with_delivery_time_encodings(shipments)
        .groupBy("order_id")
        .agg(
            *alias_expressions(
                sellers="count(*)", crosses_states="max(crosses_states)"
            ),
            *alias_expressions(
                **{
                    f"{group}_pace": f"max({group}_pace)"
                    for group in DELIVERY_GROUP_COLUMNS
                }
            ),
        )
    )
    features_df = with_features(
        materialize(destinations.join(order_stats, "order_id", "left"), "features"),
        LATE_DELIVERY_FEATURES,
    )
    scored = fit_and_score(
        features_df.filter("is_example"),
        features_df.filter("NOT is_example"),
        "is_late",
        "late_probability",
    )
    return scored.select("order_id", "is_late", "late_probability")


def _with_delivery_time_encodings(shipments: DataFrame) -> DataFrame:
    """Add smoothed leave-one-out target encodings of each group's log delivery time, relative to the global mean.

    Each historical shipment is excluded from its own groups' means to prevent target leakage.
    """
    global_mean = shipments.selectExpr("coalesce(avg(slowness), 0)").first()[0]
    encoded = centred = shipments.selectExpr(
        "*", f"slowness - {global_mean!r}D AS excess"
    )
    for group in DELIVERY_GROUP_COLUMNS:
        group_stats = centred.groupBy(group).agg(
            *alias_expressions(past_excess="sum(excess)", past_count="count(excess)")
        )
        smoothed_count = f"past_count - IF(excess IS NULL, 0, 1) + {PRIOR_DELIVERIES}"
        encoded = lookup(encoded, group_stats, group).selectExpr(
            *encoded.columns,
            f"coalesce((past_excess - coalesce(excess, 0)) / ({smoothed_count}), 0) AS {group}_pace",
        )
    return encoded
