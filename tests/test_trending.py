"""Test the refresh of trending products on each micro-batch. All click data is synthetic."""

from datetime import timedelta

import pytest
from marketloom.streaming import shopping
from marketloom.streaming.late_rows import execute_keeping_input
from tests.frames import with_read_counter
from tests.odd_data import START
from tests.test_late_rows import run_incrementally


def view(minutes: int, product_id: str | None, session_id: str | None) -> dict:
    event_time = START + timedelta(minutes=minutes)
    return {
        "event_type": "page_view",
        "event_time": event_time,
        "product_id": product_id,
        "session_id": session_id,
    }


def rank(spark, base_dir, batches, **options):
    def job(run):
        return shopping.rank_trending_products(run, f"{base_dir}/out", **options)

    return run_incrementally(spark, base_dir, "click_events", batches, job)


def test_counts_are_scanned_once_per_batch(spark, tmp_path, monkeypatch):
    scans_per_batch = []

    def execute_with_read_counter(run, results, rows, event_time, refresh, *options):
        def refresh_and_count_scans(counts_df, views_df, batch_id):
            read_counter = spark.sparkContext.accumulator(0)
            refresh(with_read_counter(counts_df, read_counter), views_df, batch_id)
            scans_per_batch.append(read_counter.value / counts_df.count())

        execute_keeping_input(
            run, results, rows, event_time, refresh_and_count_scans, *options
        )

    monkeypatch.setattr(shopping, "execute_keeping_input", execute_with_read_counter)
    rank(
        spark,
        tmp_path,
        [
            [view(0, product_id, session_id) for product_id in "abcde"]
            for session_id in "st"
        ],
    )
    assert scans_per_batch == [1, 1, 1]


def test_null_event_time_is_not_late_and_null_sessions_count_as_one(spark, tmp_path):
    null_time_view = {**view(0, "untimed", "s"), "event_time": None}
    batches = [
        [view(600, "a", None)],
        [view(600, "a", None), null_time_view, view(0, "late", "s")],
    ]
    table = rank(spark, tmp_path, batches, delay_seconds=60)
    assert [
        row.product_id
        for row in spark.read.parquet(f"{tmp_path}/checkpoint/late").collect()
    ] == ["late"]
    counts = sorted(table.read().select("product_id", "session_count").collect())
    assert counts == [("a", 1)] * 4 + [("late", 1)] * 4
