"""Named queries that build the warehouse tables and reports from a directory's deduplicated landing tables.

Fact tables are written under ``output``, or to a scratch directory if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.dataset import Dataset
from marketloom.sources.scratch import scratch_folder
from marketloom.warehouse import facts, fulfilment, sales


def order_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``analytics.order_facts``: customer, items, payments, review and delivery per order."""
    return _publish_fact_table(spark, data_dir, output, "order_facts")


def order_item_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``analytics.order_item_facts``: order, category, seller state and customer state per unit sold."""
    return _publish_fact_table(spark, data_dir, output, "order_item_facts")


def customer_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``analytics.customer_facts``: recency, frequency and spend per unique customer."""
    return _publish_fact_table(spark, data_dir, output, "customer_facts")


def category_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per English category and month, with its monthly share and the previous month's revenue."""
    tables = _read_deduplicated_tables(
        spark, data_dir, "order_items", "orders", "products", "category_translation"
    )
    return sales.category_revenue_monthly(*tables)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, buyers and revenue per city, per state and in total."""
    return sales.revenue_by_region(
        *_read_deduplicated_tables(
            spark, data_dir, "order_items", "orders", "customers"
        )
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of orders and revenue, with a seven-day rolling sum and a running total."""
    return sales.daily_sales_trend(
        *_read_deduplicated_tables(spark, data_dir, "orders", "order_items")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five products with the highest revenue in each category."""
    return sales.top_products_by_category(
        *_read_deduplicated_tables(spark, data_dir, "order_items", "products")
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payment totals and shares by payment type."""
    return sales.payment_mix_monthly(
        *_read_deduplicated_tables(spark, data_dir, "order_payments", "orders")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention by first-purchase cohort."""
    return sales.cohort_retention(
        *_read_deduplicated_tables(spark, data_dir, "orders", "customers")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are frequently bought in the same order."""
    return sales.products_bought_together(
        *_read_deduplicated_tables(spark, data_dir, "order_items")
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, missed shipping deadlines and review scores per seller."""
    return fulfilment.seller_scorecard(
        *_read_deduplicated_tables(
            spark, data_dir, "sellers", "order_items", "orders", "order_reviews"
        )
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late orders for each route from seller state to customer state."""
    return fulfilment.delivery_performance(
        *_read_deduplicated_tables(
            spark, data_dir, "orders", "order_items", "sellers", "customers"
        )
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per customer state."""
    return fulfilment.approx_delivery_quantiles(
        *_read_deduplicated_tables(spark, data_dir, "orders", "customers")
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by the number of days between estimated and actual delivery."""
    return fulfilment.review_score_by_delay(
        *_read_deduplicated_tables(spark, data_dir, "order_reviews", "orders")
    )


def _publish_fact_table(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    return facts.publish_fact_table(
        name,
        Dataset(spark, data_dir).keyed,
        output or scratch_folder(spark, "warehouse"),
    )


def _read_deduplicated_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return [Dataset(spark, data_dir).keyed(name) for name in names]
