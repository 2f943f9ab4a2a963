"""Test that a warehouse refresh publishes either all tables or none."""

import pytest

from marketloom.errors import DataQualityError
from marketloom.plans.queries import warehouse_refresh
from marketloom.sources.lake import append_files
from marketloom.warehouse.facts import FACT_TABLES
from marketloom.warehouse.refresh import refresh_warehouse
from tests.comparison import to_sorted_rows
from tests.odd_data import clean_tables, write_tables


def test_data_quality_failure_leaves_published_tables_unchanged(spark, tmp_path):
    tables = clean_tables()
    tables["raw_order_reviews"].append(
        {**tables["raw_order_reviews"][0], "line_no": 2, "review_id": "b"}
    )
    tables["raw_order_reviews"][0]["review_score"] = "4"
    warehouse_refresh(spark, write_tables(tmp_path / "data", **tables), str(tmp_path))
    published = {
        name: to_sorted_rows(spark.table(f"analytics.{name}")) for name in FACT_TABLES
    }
    assert spark.table("analytics.order_facts").first().review_score == 4

    append_files(spark.table("curated.order_items"), f"{tmp_path}/bronze/order_items")
    spark.catalog.refreshTable("curated.order_items")
    with pytest.raises(DataQualityError, match="order_item_facts"):
        refresh_warehouse(spark, f"{tmp_path}/warehouse")
    assert {
        name: to_sorted_rows(spark.table(f"analytics.{name}")) for name in FACT_TABLES
    } == published
