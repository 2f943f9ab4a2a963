"""Test that streams match their single-batch results with incremental input, restarts and replayed batches."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import batched, groupby
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from marketloom.clickstream.summaries import (
    BotRule,
    decode_summaries,
    flatten_summaries,
)
from marketloom.plans.order_changes import open_orders_table
from marketloom.plans.queries import upsert_orders
from marketloom.schema import (
    CLICK_EVENT_SCHEMA,
    CLICK_MESSAGE_SCHEMA,
    ORDER_EXPORT_SCHEMA,
)
from marketloom.sources.dataset import Dataset
from marketloom.sources.topics import FolderTopic, ParquetFolder
from marketloom.streaming import alerts, ingest, sessions
from marketloom.streaming.run import StreamRun, StopCondition
from marketloom.streaming.sinks import read_batch_folders
from tests.comparison import fetch_sql_rows, to_sorted_rows
from tests.odd_data import START, edge_case_tables, write_table

# Watermark delay: long enough to accept late clicks, and short enough that windows close between batches.
DELAY_SECONDS = 6 * 3600
SCHEMAS = {
    "click_messages": CLICK_MESSAGE_SCHEMA,
    "click_events": CLICK_EVENT_SCHEMA,
    "raw_order_changes": ORDER_EXPORT_SCHEMA,
}


def split_into_batches(table: str) -> list[list[dict]]:
    """Split a table into three batches.

    Click events arrive hours out of order, and messages are split inside their two busiest windows.
    """
    rows = edge_case_tables()[table]
    if table == "click_messages":
        by_window = groupby(
            range(len(rows)), lambda index: rows[index]["arrived_at"].timestamp() // 30
        )
        windows = [list(indexes) for _, indexes in by_window]
        first_split, second_split = sorted(
            window[3] for window in sorted(windows, key=len)[-2:]
        )
        return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]
    if table == "click_events":
        delayed = sorted(
            enumerate(rows),
            key=lambda row: row[1]["event_time"]
            + timedelta(hours=5 * (row[0] % 4 == 0)),
        )
        rows = [row for _, row in delayed]
    return [list(batch) for batch in batched(rows, len(rows) // 3 + 1)]


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint.glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def aside(tmp_path):
    return str(tmp_path / "aside")


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job once per input batch from a shared checkpoint, replaying a micro-batch before the last input."""

    def run_batches(table, job, after_second=lambda: None):
        source = ParquetFolder(spark, str(tmp_path / "in"), SCHEMAS[table])
        for i, batch in enumerate(split_into_batches(table)):
            write_table(tmp_path / "in" / f"{i}.parquet", table, batch)
            stop_condition = (
                StopCondition.DRAINED if i == 2 else StopCondition.CAUGHT_UP
            )
            result = job(
                StreamRun(source, str(tmp_path / "checkpoint"), stop_condition)
            )
            if i == 1:
                after_second()
                delete_last_commit(tmp_path / "checkpoint")
        return result

    return run_batches


def read_summaries(spark, path):
    return flatten_summaries(decode_summaries(spark.read.parquet(path)))


def make_message(offset: int, seconds: float, session_id: str = "s") -> dict:
    payload = json.dumps({"session_id": session_id, "event_type": "search"})
    return {
        "message_offset": offset,
        "arrived_at": START + timedelta(seconds=seconds),
        "payload": payload,
    }


def test_bot_alert_is_emitted_immediately_and_only_once(spark, tmp_path, out):
    run = StreamRun(
        FolderTopic(spark, str(tmp_path / "in")),
        str(tmp_path / "checkpoint"),
        StopCondition.CAUGHT_UP,
    )
    batches = [range(4), range(4, 5), range(5, 8), [90_000], range(180_000, 180_010)]
    for i, seconds in enumerate(batches):
        write_table(
            tmp_path / "in" / f"{i}.parquet",
            "click_messages",
            [make_message(sec, sec) for sec in seconds],
        )
        alerts.raise_bot_alerts(run, out)
        assert to_sorted_rows(
            read_batch_folders(spark, out).select("message_offset")
        ) == ([(5,)] if i >= 2 else [])


def test_streaming_order_merge_matches_batch_upsert(
    spark, odd_data, deliver, out, aside
):
    orders = open_orders_table(spark, out, Dataset(spark, odd_data).keyed("orders"))
    deliver(
        "raw_order_changes", lambda run: ingest.merge_order_exports(run, orders, aside)
    )
    assert to_sorted_rows(orders.read().drop("line_no")) == to_sorted_rows(
        upsert_orders(spark, odd_data).drop("action")
    )
    invalid_rows = fetch_sql_rows(
        "SELECT line_no FROM typed_order_changes WHERE order_id IS NULL", odd_data
    )
    assert (
        to_sorted_rows(read_batch_folders(spark, aside).select("line_no"))
        == invalid_rows
    )


def test_invalid_message_fails_job_without_quarantine(spark, odd_data, tmp_path, out):
    topic = FolderTopic(spark, f"{odd_data}/click_messages.parquet")
    run = StreamRun(topic, str(tmp_path / "checkpoint"), StopCondition.DRAINED)
    with pytest.raises(
        StreamingQueryException, match="Invalid click message at offset"
    ):
        sessions.summarise_by_arrival(run, out)
    assert spark.streams.active == []


def test_rate_limited_source_is_fully_read_before_windows_are_drained(
    spark, tmp_path, out
):
    for i in range(3):
        write_table(
            tmp_path / "in" / f"{i}.parquet", "click_messages", [make_message(i, i)]
        )
    topic = FolderTopic(spark, str(tmp_path / "in"), batch_limit=1)
    run = StreamRun(topic, str(tmp_path / "checkpoint"), StopCondition.DRAINED)
    sessions.summarise_by_arrival(run, out)
    assert [row.event_count for row in read_summaries(spark, out).collect()] == [3]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint/results/offsets/0").read_text()
    )

    write_table(
        tmp_path / "in" / "after_the_end.parquet",
        "click_messages",
        [make_message(3, 100)],
    )
    summaries_df = decode_summaries(sessions.summarise_by_arrival(run, out).read())
    assert to_sorted_rows(summaries_df.select("event_count")) == [(1,), (3,)]


def test_wall_clock_windows_close_while_topic_is_idle(spark, tmp_path, out):
    write_table(
        tmp_path / "in" / "0.parquet",
        "click_messages",
        [make_message(i, 100 * i) for i in range(6)],
    )
    run = StreamRun(
        FolderTopic(spark, str(tmp_path / "in")),
        str(tmp_path / "checkpoint"),
        interval="1 second",
    )
    emitted, deadline = [], time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            sessions.summarise_by_wall_clock, run, out, rule=BotRule(seconds=2)
        )
        while not emitted and not future.done() and time.monotonic() < deadline:
            time.sleep(1)
            try:
                emitted = to_sorted_rows(
                    read_summaries(spark, out).select(
                        "session_id", "event_count", "status"
                    )
                )
            except AnalysisException:
                continue
        for query in spark.streams.active:
            query.stop()
    future.result()
    assert emitted == [("s", 6, "SUSPICIOUS (bot-like)")]
