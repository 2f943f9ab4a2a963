"""Tests for catalog registration, staging views and SQL queries on source tables."""

import pytest

from marketloom.errors import MarketloomError, SchemaMismatchError, UnknownSourceError
from marketloom.plans.staging import publish_staging_views, staging_views
from marketloom.schema import SELLERS
from marketloom.sources import catalog
from marketloom.sources.lake import Lake
from tests.comparison import to_sorted_rows


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "with space"))


def create_sellers_df(spark, row_count):
    column_exprs = [f"string(id) AS {name}" for name in reversed(SELLERS.columns)]
    return spark.range(row_count).selectExpr("id AS extra", *column_exprs)


def test_reregistering_refreshes_tables_and_preserves_files(spark, lake):
    lake.write("found", spark.range(1))
    spark.range(4).selectExpr("id", "id % 2 AS day").write.parquet(
        lake.path("daily"), partitionBy="day"
    )
    lake.write("_hidden", spark.range(1))
    assert catalog.register_lake(lake, "discovered") == ["daily", "found"]
    lake.write("found", spark.range(2).selectExpr("string(id) AS renamed"))
    catalog.register_lake(lake, "discovered")
    table_names = [table.name for table in spark.catalog.listTables("discovered")]
    summary_df = catalog.describe_tables(spark, "discovered", table_names)
    assert to_sorted_rows(summary_df) == [
        ("daily", "id,day", 4),
        ("found", "renamed", 2),
    ]


def test_registration_does_not_replace_managed_table(spark, lake):
    catalog.ensure_namespace(spark, "occupied")
    spark.range(3).write.saveAsTable("occupied.t")
    lake.write("t", spark.range(1))
    with pytest.raises(MarketloomError, match="not an external table"):
        catalog.register_lake(lake, "occupied")
    assert spark.table("occupied.t").count() == 3


def test_staging_view_selects_declared_columns_and_reflects_source_updates(spark, lake):
    lake.write("sellers", create_sellers_df(spark, 1))
    catalog.register_lake(lake)
    for _ in range(2):
        assert (
            publish_staging_views(spark, ["sellers"])["sellers"].columns
            == SELLERS.columns
        )
    lake.write("sellers", create_sellers_df(spark, 3))
    catalog.register_lake(lake)
    assert staging_views(spark, ["sellers"])["sellers"].count() == 3


def test_missing_column_or_source_raises(spark, lake):
    lake.write("sellers", create_sellers_df(spark, 1).drop("seller_city"))
    catalog.register_lake(lake)
    with pytest.raises(SchemaMismatchError, match="seller_city"):
        publish_staging_views(spark, ["sellers"])
    spark.sql("DROP TABLE curated.sellers")
    with pytest.raises(UnknownSourceError):
        publish_staging_views(spark, ["sellers"])
    with pytest.raises(UnknownSourceError, match="sellers"):
        catalog.query_sources(spark, "SELECT * FROM sellers")
    assert spark.catalog.currentDatabase() == "default"


def test_republishing_overwrites_table(spark, lake):
    for row_count in (5, 2):
        catalog.publish_table(spark.range(row_count), "numbers", lake.root)
    assert (
        to_sorted_rows(spark.table("analytics.numbers"))
        == to_sorted_rows(lake.read("numbers"))
        == [(0,), (1,)]
    )
