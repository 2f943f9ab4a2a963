"""Revenue, payment and retention reports. Orders are included regardless of status."""

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.functions.money import coalesce_to_zero, share_of_total, total
from marketloom.functions.orders import PURCHASE_DATE, PURCHASE_MONTH
from marketloom.operators.joins import lookup
from marketloom.operators.pairs import find_frequent_pairs
from marketloom.operators.ranking import top_per_key
from marketloom.warehouse.facts import product_categories


def _order_months(orders: DataFrame) -> DataFrame:
    return orders.selectExpr("order_id", f"{PURCHASE_MONTH} AS month_start").filter(
        "month_start IS NOT NULL"
    )


def _order_revenue(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(*alias_expressions(revenue="sum(price)"))


def category_revenue_monthly(
    items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute revenue, monthly share and previous-month revenue per purchase month and English category."""
    items_with_month = lookup(items, _order_months(orders), "order_id", "inner")
    previous_month_window = (
        "PARTITION BY category ORDER BY month_start "
        "RANGE BETWEEN INTERVAL '1' MONTH PRECEDING AND INTERVAL '1' MONTH PRECEDING"
    )
    return (
        lookup(items_with_month, product_categories(products, categories), "product_id")
        .groupBy(
            "month_start", *alias_expressions(category="coalesce(category, 'unknown')")
        )
        .agg(
            *alias_expressions(
                units="count(*)",
                order_count="count(DISTINCT order_id)",
                revenue=total("price"),
            )
        )
        .selectExpr(
            "*",
            f"{share_of_total('revenue', 'month_start')} AS revenue_share",
            f"{coalesce_to_zero(f'sum(revenue) OVER ({previous_month_window})')} AS previous_revenue",
        )
    )


def revenue_by_region(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up orders, buyers and revenue by city, with state subtotals and a grand total, identified by ``level``."""
    account_totals = (
        orders.join(_order_revenue(items), "order_id")
        .groupBy("customer_id")
        .agg(*alias_expressions(orders="count(*)", revenue="sum(revenue)"))
        .join(customers, "customer_id")
    )
    # A rollup of empty input has no grand total. A placeholder row forces one; its other levels are filtered out below.
    placeholder = items.sparkSession.sql("SELECT 0L AS orders")
    return (
        account_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("customer_state", "customer_city")
        .agg(
            *alias_expressions(
                level="CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END",
                order_count="sum(orders)",
                buyer_count="count(DISTINCT customer_unique_id)",
                revenue=total("revenue"),
            )
        )
        .filter("order_count > 0 OR level = 'total'")
        .select(
            "level",
            "customer_state",
            "customer_city",
            "order_count",
            "buyer_count",
            "revenue",
        )
    )


def daily_sales_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return a gap-filled daily series of orders and revenue, with a seven-day rolling sum and a running total.

    The window functions process one row per calendar date, regardless of order volume.
    """
    order_by_date = "ORDER BY purchase_date"
    daily_sales = (
        orders.join(_order_revenue(items), "order_id", "left")
        .groupBy(*alias_expressions(sale_date=PURCHASE_DATE))
        .agg(*alias_expressions(orders="count(*)", revenue="sum(revenue)"))
        .filter("sale_date IS NOT NULL")
        .selectExpr(
            "*",
            "coalesce(date_sub(lead(sale_date) OVER (ORDER BY sale_date), 1), sale_date) AS quiet_until",
        )
    )
    return (
        daily_sales.selectExpr(
            "*", "explode(sequence(sale_date, quiet_until)) AS purchase_date"
        )
        .selectExpr(
            "purchase_date",
            "IF(purchase_date = sale_date, orders, 0) AS order_count",
            f"{coalesce_to_zero('IF(purchase_date = sale_date, revenue, 0)')} AS revenue",
        )
        .selectExpr(
            "*",
            f"{coalesce_to_zero(f'sum(revenue) OVER ({order_by_date} ROWS 6 PRECEDING)')} AS revenue_7d",
            f"{coalesce_to_zero(f'sum(revenue) OVER ({order_by_date} ROWS UNBOUNDED PRECEDING)')} AS revenue_to_date",
        )
    )


def top_products_by_category(
    items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each untranslated category, breaking ties by product id."""
    product_sales = items.groupBy("product_id").agg(
        *alias_expressions(units="count(*)", revenue=total("price"))
    )
    enriched_sales = product_sales.join(products, "product_id")
    ranked = top_per_key(
        enriched_sales,
        ["product_category_name"],
        "revenue DESC, product_id",
        top_n,
        "sales_rank",
    )
    return ranked.select(
        "product_category_name", "sales_rank", "product_id", "units", "revenue"
    )


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute payment totals, monthly share and mean instalment count per purchase month and payment type."""
    return (
        lookup(payments, _order_months(orders), "order_id", "inner")
        .groupBy("month_start", "payment_type")
        .agg(
            *alias_expressions(
                payment_count="count(*)",
                order_count="count(DISTINCT order_id)",
                paid_total=total("payment_value"),
                mean_installments="avg(payment_installments)",
            )
        )
        .selectExpr(
            "month_start",
            "payment_type",
            "payment_count",
            "order_count",
            "paid_total",
            f"{share_of_total('paid_total', 'month_start')} AS paid_share",
            "mean_installments",
        )
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each monthly first-purchase cohort that buys in each later month.

    Orders are first deduplicated by customer and month, so each customer's array is bounded by the number of months.
    """
    account_months = (
        orders.selectExpr("customer_id", f"{PURCHASE_MONTH} AS month")
        .dropna()
        .distinct()
    )
    return (
        lookup(account_months, customers, "customer_id", "inner")
        .filter("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id")
        .agg(*alias_expressions(months="collect_set(month)"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            *alias_expressions(
                months_since="CAST(months_between(month, cohort_month) AS int)"
            ),
        )
        .agg(*alias_expressions(active_persons="count(*)"))
        .selectExpr(
            "*", "max(active_persons) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr("*", "active_persons / cohort_size AS retention")
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence in both directions and lift."""
    return find_frequent_pairs(items, basket="order_id", item="product_id").selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS basket_count",
        "together / baskets_a AS confidence_a_to_b",
        "together / baskets_b AS confidence_b_to_a",
        "together / baskets_a * all_baskets / baskets_b AS lift",
    )
