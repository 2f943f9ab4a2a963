"""Warehouse fact tables at order, order item and unique customer grain."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.functions.money import coalesce_to_zero, total
from marketloom.functions.orders import DAYS_LATE, DELIVERY_DAYS, PURCHASE_DATE
from marketloom.functions.times import days_between
from marketloom.operators.joins import lookup
from marketloom.operators.running import aggregate_preceding_rows, with_quantile_slices
from marketloom.sources.catalog import publish_table
from marketloom.sources.scratch import materialize


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's English ``category``, falling back to the original name if there is no translation."""
    return lookup(
        products, categories, "product_category_name", row_id="product_id"
    ).selectExpr(
        "product_id",
        "coalesce(product_category_name_english, product_category_name) AS category",
    )


def with_paid_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid_total`` to each order, defaulting to 0 for orders without payments."""
    payment_totals = payments.groupBy("order_id").agg(
        *alias_expressions(paid="sum(payment_value)")
    )
    return orders.join(payment_totals, "order_id", "left").selectExpr(
        *orders.columns, f"{coalesce_to_zero('paid')} AS paid_total"
    )


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per order with its customer, item and payment totals, latest review score and delivery metrics.

    The latest review is chosen by answer timestamp. Ties are broken by the lowest ``line_no`` if that
    column exists, and by the lowest review id otherwise.
    """
    item_totals = items.groupBy("order_id").agg(
        *alias_expressions(
            units="count(*)", price="sum(price)", freight="sum(freight_value)"
        )
    )
    tiebreaker = "line_no" if "line_no" in reviews.columns else "review_id"
    age_expr = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - review_answer_timestamp"
    latest_scores = reviews.groupBy("order_id").agg(
        *alias_expressions(
            review_score=f"min_by(review_score, struct(review_answer_timestamp IS NULL, {age_expr}, {tiebreaker}))"
        )
    )
    enriched_orders = (
        with_paid_total(orders, payments)
        .join(item_totals, "order_id", "left")
        .join(latest_scores, "order_id", "left")
    )
    return lookup(enriched_orders, customers, "customer_id").selectExpr(
        "order_id",
        "order_status",
        f"{PURCHASE_DATE} AS purchase_date",
        "customer_unique_id",
        "customer_state",
        "coalesce(units, 0) AS item_count",
        f"{coalesce_to_zero('price')} AS item_total",
        f"{coalesce_to_zero('freight')} AS freight_total",
        "paid_total",
        "review_score",
        f"{DELIVERY_DAYS} AS delivery_days",
        f"{DAYS_LATE} > 0 AS is_late",
    )


def order_item_facts(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return one row per unit sold, including orphans, with its order, category, and seller and customer states."""
    enriched_items = lookup(items, lookup(orders, customers, "customer_id"), "order_id")
    enriched_items = lookup(enriched_items, sellers, "seller_id")
    return lookup(
        enriched_items, product_categories(products, categories), "product_id"
    ).selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "order_status",
        f"{PURCHASE_DATE} AS purchase_date",
        "customer_state",
        "seller_state",
        "category",
    )


def customer_facts(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute recency, frequency and spend per unique customer across all their accounts, with or without orders.

    Recency is relative to the latest purchase date across all orders. ``spend_quintile`` ranges from 1 to 5,
    based on the share of customers who paid strictly less, so ties fall in the same quintile.
    """
    account_metrics = (
        with_paid_total(orders, payments)
        .groupBy("customer_id")
        .agg(
            *alias_expressions(
                order_count="count(*)",
                first_purchase="min(order_purchase_timestamp)",
                last_purchase="max(order_purchase_timestamp)",
                paid_total="sum(paid_total)",
            )
        )
    )
    # Keep orders with an unknown customer in a null-key group so they count towards the latest purchase date.
    customer_metrics = materialize(
        customers.join(account_metrics, "customer_id", "full")
        .groupBy("customer_unique_id")
        .agg(
            *alias_expressions(
                account_count="count(*)",
                order_count="coalesce(sum(order_count), 0)",
                first_purchase="min(first_purchase)",
                last_purchase="max(last_purchase)",
                paid_total=total("paid_total"),
            )
        ),
        "persons",
    )
    known_customers = customer_metrics.filter("customer_unique_id IS NOT NULL")
    return (
        lookup(known_customers, _quintiles(known_customers, "paid_total"), "paid_total")
        .withColumn(
            "latest", customer_metrics.selectExpr("max(last_purchase)").scalar()
        )
        .selectExpr(
            "customer_unique_id",
            "account_count",
            "order_count",
            "first_purchase",
            "last_purchase",
            f"{days_between('last_purchase', 'latest')} AS recency_days",
            "paid_total",
            "quintile AS spend_quintile",
        )
    )


def _quintiles(df: DataFrame, column: str) -> DataFrame:
    """Compute the exact quintile of each distinct value without a single-partition sort."""
    value_counts = (
        with_quantile_slices(df, column, "band")
        .groupBy("band", column)
        .agg(*alias_expressions(holders="count(*)"))
    )
    ranked = aggregate_preceding_rows(
        value_counts,
        "sum",
        "holders",
        key=[],
        order=column,
        slice_by="band",
        name="below",
    )
    return ranked.withColumn("everyone", df.selectExpr("count(*)").scalar()).selectExpr(
        column, "CAST(1 + 5 * below div everyone AS int) AS quintile"
    )


# Maps each fact table to its builder function and input tables.
FACT_TABLES = {
    "order_facts": (
        order_facts,
        ("orders", "customers", "order_items", "order_payments", "order_reviews"),
    ),
    "order_item_facts": (
        order_item_facts,
        (
            "order_items",
            "orders",
            "customers",
            "products",
            "category_translation",
            "sellers",
        ),
    ),
    "customer_facts": (customer_facts, ("customers", "orders", "order_payments")),
}


def publish_fact_table(
    name: str, read_table: Callable[[str], DataFrame], root: str
) -> DataFrame:
    """Build a fact table from inputs loaded with ``read_table`` and publish it as ``analytics.<name>``."""
    builder, input_tables = FACT_TABLES[name]
    return publish_table(builder(*map(read_table, input_tables)), name, root)
