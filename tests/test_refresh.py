"""Test the row counts for each layer of the batch pipeline. All test data is synthetic."""

from marketloom.operators.reports import count_table_rows
from marketloom.plans import refresh as flow
from marketloom.plans.extract import extract_tables
from marketloom.plans.staging import publish_staging_views
from marketloom.session import configured
from marketloom.sources import lake
from marketloom.sources.lake import Lake
from tests.comparison import to_sorted_rows
from tests.frames import with_read_counter
from tests.odd_data import clean_tables, write_order_files
from tests.test_scale import get_executed_plan


def test_lake_counts_nulls_duplicates_and_empty_tables_from_parquet_footers(
    spark, tmp_path, monkeypatch
):
    layer, reports = Lake(spark, str(tmp_path)), []

    def count_table_rows_spy(*args):
        reports.append(count_table_rows(*args))
        return reports[-1]

    layer.write("empty", spark.range(0))
    layer.write("nulls", spark.range(5).selectExpr("string(NULL) AS id"))
    spark.range(0).selectExpr("string(id) AS id").write.parquet(
        layer.path("nulls"), "append"
    )
    spark.range(9).selectExpr("1 AS id", "id % 3 AS day").write.parquet(
        layer.path("by_day"), partitionBy="day"
    )
    spark.range(0, 50_000, 1, 1).write.option("parquet.block.size", 20_000).parquet(
        layer.path("row_groups")
    )
    monkeypatch.setattr(lake, "count_table_rows", count_table_rows_spy)
    original_conf = spark.conf.getAll
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "30k"}):
        assert layer.count_rows(layer.table_names()) == {
            "by_day": 9,
            "empty": 0,
            "nulls": 5,
            "row_groups": 50_000,
        }
    assert (
        get_executed_plan(reports[0])
        .split("== Initial Plan ==")[-1]
        .count("PushedAggregation: [COUNT(*)]")
        == 4
    )
    assert layer.count_rows([]) == {}
    assert spark.conf.getAll == original_conf


def test_layers_are_counted_separately_and_only_data_tests_scan_views(
    spark, tmp_path, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)

    def extract_with_duplicates(read_table, bronze):
        return extract_tables(
            lambda name: read_table(name).union(read_table(name)), bronze
        )

    def publish_with_null_seller(session):
        views = publish_staging_views(session)
        sellers_df = views["sellers"].unionByName(
            session.sql("SELECT string(NULL) AS seller_id"), True
        )
        return views | {"sellers": with_read_counter(sellers_df, read_counter)}

    monkeypatch.setattr(flow, "extract_tables", extract_with_duplicates)
    monkeypatch.setattr(flow, "publish_staging_views", publish_with_null_seller)
    files = write_order_files(
        tmp_path / "files", clean_tables() | {"raw_order_payments": []}
    )
    report_df = flow.refresh(
        spark, files, Lake(spark, f"{tmp_path}/source"), f"{tmp_path}/lake"
    )
    assert to_sorted_rows(
        report_df.filter("table_name IN ('order_payments', 'sellers')")
    ) == [
        ("order_payments", 0, 0, 0, 0, 2, 0),
        ("sellers", 1, 1, 2, 3, 2, 2),
    ]
    assert read_counter.value == 3
