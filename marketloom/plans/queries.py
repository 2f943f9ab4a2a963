"""Batch jobs exposed as named queries over a directory of landed tables.

Jobs that write data accept an ``output`` directory and default to scratch space.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from marketloom.plans import load, order_changes
from marketloom.plans.constraints import loaded_rows
from marketloom.plans.extract import bronze_layer, extract_tables, measure_tables
from marketloom.plans.staging import describe_staging_views, publish_staging_views
from marketloom.schema import TABLES
from marketloom.sources import catalog
from marketloom.sources.dataset import Dataset
from marketloom.sources.lake import Lake
from marketloom.sources.scratch import scratch_folder
from marketloom.warehouse.refresh import refresh_warehouse

ORDERS_BY_STATUS = """
    SELECT order_status,
           count(*) AS order_count,
           min(order_purchase_timestamp) AS first_purchase,
           max(order_purchase_timestamp) AS last_purchase
    FROM orders
    GROUP BY order_status
"""


def load_dataset_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an all-or-nothing load of the order tables and report input, invalid and written row counts."""
    target = Lake(spark, output or scratch_folder(spark, "source"))
    return load.load_strict(Dataset(spark, data_dir).all_lines(), target)


def load_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each quarantined line with its rejection reason, so the source can be corrected."""
    quarantine = Lake(spark, output or scratch_folder(spark, "quarantine"))
    return load.list_violations(
        load.validate_and_quarantine(Dataset(spark, data_dir).all_lines(), quarantine)
    )


def bronze_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the typed order tables into the bronze layer and report column, row and null counts."""
    dataset = Dataset(spark, data_dir)
    return measure_tables(
        extract_tables(
            lambda name: dataset.typed(name).drop("line_no"),
            _open_bronze_layer(spark, output),
        )
    )


def catalog_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the typed order tables, register the discovered bronze tables, and describe their columns."""
    dataset = Dataset(spark, data_dir)
    bronze = _open_bronze_layer(spark, output)
    extract_tables(lambda name: dataset.typed(name).drop("line_no"), bronze)
    return catalog.describe_columns(
        spark, catalog.CURATED, catalog.register_lake(bronze)
    )


def source_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count orders by status using SQL on the ``orders`` catalog table."""
    dataset = Dataset(spark, data_dir)
    bronze = _open_bronze_layer(spark, output)
    extract_tables(lambda name: dataset.keyed(name).drop("line_no"), bronze, ["orders"])
    catalog.register_lake(bronze)
    return catalog.query_sources(spark, ORDERS_BY_STATUS)


def build_staging_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all staging views over the loaded rows, and list each with its columns and row count."""
    _stage_tables(spark, data_dir, output, TABLES)
    return describe_staging_views(spark)


def stg_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the customers staging view, preserving leading zeros in zip prefixes."""
    return _stage_table(spark, data_dir, output, "customers")


def stg_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sellers staging view."""
    return _stage_table(spark, data_dir, output, "sellers")


def stg_category_translation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the category lookup staging view, patched to include every product category."""
    return _stage_table(spark, data_dir, output, "category_translation")


def stg_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the products staging view, with corrected column names and integer measurements."""
    return _stage_table(spark, data_dir, output, "products")


def stg_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the staging view of orders with a valid customer key. Unparseable timestamps become null."""
    return _stage_table(spark, data_dir, output, "orders")


def stg_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the order items staging view, with decimal amounts and valid order, product and seller keys."""
    return _stage_table(spark, data_dir, output, "order_items")


def stg_order_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the payments staging view, with decimal amounts and valid order keys."""
    return _stage_table(spark, data_dir, output, "order_payments")


def stg_order_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the reviews staging view, deduplicated by review id to the first line in file order."""
    return _stage_table(spark, data_dir, output, "order_reviews")


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the loaded rows, rebuild the fact tables from the views, and publish them if all tests pass."""
    output = output or scratch_folder(spark, "lake")
    _stage_tables(spark, data_dir, output, TABLES)
    return refresh_warehouse(spark, f"{output}/warehouse")


def upsert_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the daily exports into the orders table and report the merge action for each order."""
    dataset = Dataset(spark, data_dir)
    output = output or scratch_folder(spark, "orders")
    table = order_changes.open_orders_table(
        spark, f"{output}/orders", dataset.keyed("orders")
    )
    return order_changes.upsert_orders(
        table, dataset.order_exports(), f"{output}/set_aside"
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``analytics.order_status_history``, the SCD Type 2 history of order statuses."""
    dataset = Dataset(spark, data_dir)
    history_df = order_changes.status_history(
        dataset.keyed("orders"), dataset.order_exports()
    )
    return catalog.publish_table(
        history_df, "order_status_history", output or scratch_folder(spark, "warehouse")
    )


def _open_bronze_layer(spark: SparkSession, output: str | None) -> Lake:
    return bronze_layer(spark, output or scratch_folder(spark, "lake"))


def _stage_tables(
    spark: SparkSession, data_dir: str, output: str | None, names: Collection[str]
) -> dict[str, DataFrame]:
    dataset = Dataset(spark, data_dir)
    bronze = _open_bronze_layer(spark, output)
    extract_tables(lambda name: loaded_rows(dataset.lines, name), bronze, names)
    catalog.register_lake(bronze)
    return publish_staging_views(spark, names)


def _stage_table(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    return _stage_tables(spark, data_dir, output, [name])[name]
