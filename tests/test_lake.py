"""Tests for extracts, compaction, keyed tables and scratch space, including crash recovery."""

import os
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from marketloom.errors import MarketloomError
from marketloom.plans import queries
from marketloom.plans.compaction import compact_lake, compact_table
from marketloom.plans.extract import extract_new_rows, extract_tables
from marketloom.quality.profiles import reconcile_contents, reconcile_counts
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.lake import Lake, append_files
from marketloom.sources.scratch import materialize, scratch_folder
from marketloom.sources.storage import Location
from tests.comparison import to_sorted_rows
from tests.frames import create_df


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "bronze"))


def create_fragmented_df(spark):
    return spark.range(0, 3_000, 1, 20).selectExpr(
        "nullif(id % 1000, 0) AS n", "md5(string(id % 1000)) AS text"
    )


def with_injected_failure(df):
    return df.filter("raise_error('stopped') IS NULL")


def test_full_extract_overwrites_previous_extract(spark, lake):
    for size in (5, 3):
        extract_tables({"numbers": spark.range(size)}.get, lake, ["numbers"])
    assert to_sorted_rows(lake.read("numbers")) == [(0,), (1,), (2,)]


def test_incremental_extract_recovers_from_crash_before_watermark_commit(
    spark, lake, monkeypatch
):
    def extract(end_id):
        return extract_new_rows(
            spark.range(-2, end_id).selectExpr("id", "pmod(id, 3) AS day"),
            lake,
            "t",
            "id",
            "day",
        )

    def crash_on_commit(marker, touch=Location.touch):
        if marker.path.endswith(".saved"):
            raise SimulatedCrash
        touch(marker)

    assert extract(0) == 2
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "touch", crash_on_commit)
        extract(10)
    extract(15)
    files = lake.read("t").inputFiles()
    assert extract(15) == 0
    assert sorted(lake.read("t").inputFiles()) == sorted(files)
    assert to_sorted_rows(lake.read("t")) == [
        (number, number % 3) for number in range(-2, 15)
    ]


def test_incremental_extract_ignores_task_output_from_killed_run(spark, lake):
    source_df = spark.range(6).selectExpr("id", "id % 2 AS day")
    source_df.write.parquet(
        f"{lake.path('t')}/_temporary/0/task_202401010000_0001_m_000000",
        partitionBy="day",
    )
    extract_new_rows(source_df, lake, "t", "id", "day")
    assert to_sorted_rows(lake.read("t")) == to_sorted_rows(source_df)


def test_compaction_preserves_rows_and_schema_and_meets_target_size(spark, lake):
    original_df = lake.write("t", create_fragmented_df(spark))
    schema = original_df.schema
    expected = to_sorted_rows(original_df)
    assert 1 < compact_table(lake, "t", target_bytes=40_000)["files_after"] <= 4
    assert (
        max(file.stat().st_size for file in Path(lake.path("t")).glob("*.parquet"))
        <= 40_000
    )
    [report] = compact_lake(lake).collect()
    assert (report.rows_before, report.rows_after, report.files_after) == (
        3_000,
        3_000,
        1,
    )
    assert (lake.read("t").schema, to_sorted_rows(lake.read("t"))) == (schema, expected)
    assert {
        file.parent.name
        for file in Path(f"{lake.root}/_compaction/t").rglob("*.parquet")
    } == {"replaced"}


def test_compaction_does_not_rewrite_well_sized_file(spark, lake):
    [large_file] = lake.write("t", create_fragmented_df(spark).coalesce(1)).inputFiles()
    append_files(create_fragmented_df(spark).limit(30).repartition(5), lake.path("t"))
    report = compact_table(lake, "t", target_bytes=30_000)
    assert report == {
        "rows_before": 3_030,
        "rows_after": 3_030,
        "files_before": 6,
        "files_after": 2,
    }
    assert large_file in lake.read("t").inputFiles()


@pytest.mark.parametrize("stop_at", [7, 20])
@pytest.mark.parametrize("replaced_meanwhile", [False, True])
def test_interrupted_compaction_recovers_on_next_run(
    spark, lake, monkeypatch, replaced_meanwhile, stop_at
):
    move_counter = count()

    def crash_during_swap(self, target, move_to=Location.move_to):
        if next(move_counter) == stop_at:
            raise SimulatedCrash
        move_to(self, target)

    expected = to_sorted_rows(lake.write("t", create_fragmented_df(spark)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", crash_during_swap)
        compact_table(lake, "t")
    assert len(list(Path(lake.path("t")).glob("*.parquet"))) == 20 - stop_at
    if replaced_meanwhile:
        expected = to_sorted_rows(lake.write("t", spark.range(4)))
    compact_lake(lake)
    assert to_sorted_rows(lake.read("t")) == expected


def test_partitioned_tables_are_not_compacted(spark, lake):
    spark.range(4).selectExpr("id", "id % 2 AS day").write.parquet(
        lake.path("t"), partitionBy="day"
    )
    assert compact_lake(lake).isEmpty()
    with pytest.raises(MarketloomError, match="partitioned"):
        compact_table(lake, "t")


def test_keyed_table_applies_only_successful_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("k",), max_changes=2)
    expected = {}
    for step in range(5):
        updates_df = create_df(spark, "v int, k int", [(step, 0), (None, step + 1)])
        with pytest.raises(Exception, match="stopped"):
            table.upsert(with_injected_failure(updates_df))
        assert table.exists() == (step > 0)
        table.upsert(updates_df)
        expected |= {0: step, step + 1: None}
        assert to_sorted_rows(table.read().select("k", "v")) == sorted(expected.items())


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1))
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=1)
    for step in range(1, 5):
        table.upsert(spark.range(step, step + 1))
    expected = {0: "full", 4: "full", 5: "changes", 6: "full", 7: "changes"}
    versions = [name.split("-")[:2] for name in sorted(os.listdir(tmp_path))]
    assert {int(number): kind for number, kind in versions} == expected
    assert [Path(path).name[:10] for path in table.superseded()] == [
        f"{number:010d}" for number in (0, 4, 5)
    ]
    assert to_sorted_rows(table.read()) == to_sorted_rows(spark.range(5))


def test_small_changes_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    def to_kv_df(ids_df, value):
        return ids_df.selectExpr("md5(string(id)) AS key", f"{value} AS value")

    KeyedTable(spark, str(tmp_path), ["key"]).upsert(
        to_kv_df(spark.range(0, 400_000, 1, 1), 0)
    )
    pruned_df = KeyedTable(spark, str(tmp_path), ["key"]).read_near(
        to_kv_df(spark.range(1), 0)
    )
    assert len(pruned_df.collect()) == 1
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 400_000 / 10

    initial_size = Location(spark, str(tmp_path)).size()
    for step in range(1, 7):
        table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
        table.upsert(to_kv_df(spark.range(step, step + 2), step))
    assert Location(spark, str(tmp_path)).size() < 1.01 * initial_size
    assert sorted(
        row.value for row in table.read_near(to_kv_df(spark.range(8), 0)).collect()
    ) == [0, 1, 2, 3, 4, 5, 6, 6]
    assert (
        table.read_near(to_kv_df(spark.range(2_000), 0))
        .join(to_kv_df(spark.range(2_000), 0), "key")
        .count()
        == 2_000
    )


def test_upsert_orders_is_idempotent(spark, odd_data, tmp_path):
    first, second = (
        queries.upsert_orders(spark, odd_data, str(tmp_path)) for _ in range(2)
    )
    assert to_sorted_rows(second.drop("action")) == to_sorted_rows(first.drop("action"))
    assert to_sorted_rows(first.select("action").distinct()) == [
        ("inserted",),
        ("unchanged",),
        ("updated",),
    ]
    assert to_sorted_rows(second.select("action").distinct()) == [("unchanged",)]


def test_content_reconciliation_detects_mismatch_when_counts_match(spark):
    def make_df(*rows):
        return create_df(spark, "a string, b string", list(rows))

    sources = {
        "same": make_df(("x", "y"), ("z", None)),
        "shifted": make_df(("x", None)),
        "new": make_df(),
    }
    targets = {
        "same": make_df(("z", None), ("x", "y")).select("b", "a"),
        "shifted": make_df((None, "x")),
    }
    counts = to_sorted_rows(reconcile_counts(sources, targets))
    assert counts == [
        ("new", 0, None, False),
        ("same", 2, 2, True),
        ("shifted", 1, 1, True),
    ]
    assert [
        row[-1] for row in to_sorted_rows(reconcile_contents(sources, targets))
    ] == [False, True, False]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MarketloomError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "work")


@pytest.mark.parametrize("name", ["", "..", "../other"])
def test_table_name_validation_prevents_path_traversal(spark, lake, name):
    with pytest.raises(MarketloomError, match="not a table name"):
        lake.write(name, spark.range(1))
