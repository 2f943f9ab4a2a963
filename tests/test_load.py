"""Tests for lenient loads, strict loads and data quality gates."""

import pytest

from marketloom.errors import DataQualityError, UnknownSourceError
from marketloom.plans.load import (
    list_violations,
    load,
    load_files,
    load_strict,
    read_order_files,
    validate_and_quarantine,
)
from marketloom.quality.gates import write_if_valid
from marketloom.schema import TABLES
from marketloom.session import configured
from marketloom.sources import scratch
from marketloom.sources.dataset import Dataset
from marketloom.sources.lake import Lake
from tests.comparison import fetch_sql_rows, to_sorted_rows
from tests.frames import with_read_counter
from tests.odd_data import (
    clean_tables,
    edge_case_tables,
    write_order_files,
    write_tables,
)


@pytest.fixture
def target(spark, tmp_path):
    return Lake(spark, str(tmp_path / "target"))


def clean_lines_with(spark, data_dir, **overrides_by_table):
    """Return the clean raw tables, appending to each named table a copy of its first row with overrides applied."""
    tables = clean_tables()
    for name, overrides in overrides_by_table.items():
        tables[f"raw_{name}"].append(
            {**tables[f"raw_{name}"][0], "line_no": 2, **overrides}
        )
    return Dataset(spark, write_tables(data_dir, **tables)).all_lines()


def test_rerun_over_stale_output_loads_or_quarantines_every_row(
    spark, odd_data, target, tmp_path
):
    tables = edge_case_tables()
    quarantine = Lake(spark, str(tmp_path / "quarantine"))
    target.write("orders", spark.range(5))
    report = load(
        read_order_files(spark, write_order_files(tmp_path / "files", tables)),
        target,
        quarantine,
    )

    assert to_sorted_rows(report) == fetch_sql_rows("FROM load_counts", odd_data)
    for name in ("orders", "order_items", "order_reviews"):
        is_loaded = (
            f"line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = '{name}')"
        )
        expected = fetch_sql_rows(
            f"SELECT * EXCLUDE line_no FROM keyed_{name} WHERE {is_loaded}", odd_data
        )
        assert to_sorted_rows(target.read(name)) == expected
        for row in quarantine.read(name).collect():
            original = tables[f"raw_{name}"][row.line_no - 1]
            assert all(
                row[column] == (original[column] or None)
                for column in TABLES[name].columns
            )


def test_load_tolerates_ragged_records_and_cleans_up_parsed_files(
    spark, target, tmp_path, monkeypatch
):
    input_dir = write_order_files(tmp_path / "files", clean_tables())
    quarantine = Lake(spark, str(tmp_path / "quarantine"))
    with open(
        f"{input_dir}/sellers.csv", "a", encoding="utf-8", newline=""
    ) as sellers_file:
        sellers_file.write("short,01037\nlong,1,a,b,c\n")
    monkeypatch.setattr(
        scratch, "_shared_root", lambda _spark: str(tmp_path / "scratch")
    )
    report = load_files(spark, input_dir, target, quarantine)
    assert to_sorted_rows(report.filter("table_name = 'sellers'")) == [
        ("sellers", 3, 0, 1, 0, 2)
    ]
    assert to_sorted_rows(target.read("sellers"))[1] == ("short", "01037", None, None)
    [rejected] = quarantine.read("sellers").collect()
    assert (rejected.reason, rejected.overfull_record) == (
        "too_many_fields",
        "long,1,a,b,c",
    )
    assert [
        folder.name.split("-")[0] for folder in (tmp_path / "scratch").iterdir()
    ] == ["patch"]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_order_child_tables_share_one_scan_of_parent_keys(
    spark, target, tmp_path, broadcast_limit
):
    raw_tables = clean_lines_with(spark, tmp_path / "data")
    read_counts = {
        name: spark.sparkContext.accumulator(0) for name in ("orders", "customers")
    }
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        validate_and_quarantine(
            raw_tables
            | {
                name: with_read_counter(raw_tables[name], acc)
                for name, acc in read_counts.items()
            },
            target,
        )
    assert read_counts["orders"].value == read_counts["customers"].value == 3


def test_order_child_tables_keep_separate_violations_and_schemas(
    spark, target, tmp_path
):
    # Synthetic invalid rows.
    raw_tables = clean_lines_with(
        spark,
        tmp_path / "data",
        orders={"order_id": "rejected", "customer_id": "unknown"},
        order_items={"order_id": None},
        order_payments={"order_id": "rejected"},
        order_reviews={"order_id": "rejected", "review_comment_message": None},
    )
    validated = validate_and_quarantine(raw_tables, target)
    assert to_sorted_rows(list_violations(validated)) == [
        ("order_items", 2, "null_required", "order_id"),
        ("order_payments", 2, "orphan", "order_id"),
        ("order_reviews", 2, "duplicate_key", None),
        ("orders", 2, "orphan", "customer_id"),
    ]
    for name in ("order_items", "order_payments", "order_reviews"):
        assert target.read(name).columns == [
            *raw_tables[name].columns,
            "reason",
            "column_name",
        ]
        assert (validated[name].counts["rows_in"], validated[name].good.count()) == (
            2,
            1,
        )


def test_load_report_includes_empty_order_child_table(spark, target, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        **{**clean_tables(), "raw_order_payments": [], "raw_orders": []},
    )
    report = load(
        Dataset(spark, data_dir).all_lines(),
        target,
        Lake(spark, str(tmp_path / "quarantine")),
    )
    assert to_sorted_rows(report) == fetch_sql_rows("FROM load_counts", data_dir)


def test_resolves_files_by_export_name(spark, tmp_path):
    write_order_files(tmp_path, clean_tables())
    (tmp_path / "orders.csv").rename(tmp_path / "shop_orders_dataset.csv")
    (tmp_path / "category_translation.csv").rename(
        tmp_path / "product_category_name_translation.csv"
    )
    (tmp_path / "sellers.csv").rename(tmp_path / "vendors.csv")
    with pytest.raises(UnknownSourceError, match="table sellers"):
        read_order_files(spark, str(tmp_path))
    (tmp_path / "vendors.csv").rename(tmp_path / "raw_sellers.csv")
    assert [df.count() for df in read_order_files(spark, str(tmp_path)).values()] == [
        1
    ] * 8


def test_strict_load_deduplicates_reviews_and_backfills_category_translations(
    spark, target, tmp_path
):
    raw_tables = clean_lines_with(
        spark,
        tmp_path / "data",
        order_reviews={"order_id": "unknown", "review_score": "five"},
        products={"product_id": "b", "product_category_name": "new"},
        orders={"order_id": "b", "order_approved_at": "soon"},
    )
    report = {row.table_name: row for row in load_strict(raw_tables, target).collect()}
    assert all(
        row.accepted and row.rows_written == target.read(name).count()
        for name, row in report.items()
    )
    assert to_sorted_rows(target.read("category_translation")) == [
        ("a", "a"),
        ("new", "new"),
    ]
    assert to_sorted_rows(
        target.read("order_reviews").select("order_id", "review_score")
    ) == [("a", 1)]


def test_rejected_strict_load_leaves_target_unchanged(spark, target, tmp_path):
    target.write("orders", spark.range(1))
    report = load_strict(
        clean_lines_with(
            spark, tmp_path / "data", order_items={"order_item_id": "1.0"}
        ),
        target,
    )
    assert to_sorted_rows(report.filter("rows_violating > 0")) == [
        ("order_items", 2, 1, False, 0)
    ]
    assert target.table_names() == ["orders"]
    assert to_sorted_rows(target.read("orders")) == [(0,)]


@pytest.mark.parametrize(
    ("extra_line", "count"),
    [
        ({"sellers": {}}, "'repeated_keys': 1"),
        ({"order_items": {"order_item_id": "2", "seller_id": "A"}}, "'orphan_rows': 1"),
        ({"sellers": {"seller_id": "b", "seller_state": "ABC"}}, "'too_long_rows': 1"),
    ],
)
def test_each_quality_gate_blocks_invalid_write(
    spark, target, tmp_path, extra_line, count
):
    with pytest.raises(DataQualityError, match=count):
        write_if_valid(clean_lines_with(spark, tmp_path / "data", **extra_line), target)
    assert target.table_names() == []
