"""Tests that streaming jobs handle late-arriving rows without data loss, using synthetic messages."""

import json
from dataclasses import dataclass
from datetime import timedelta

import pytest

from marketloom.clickstream.summaries import (
    BotRule,
    decode_summaries,
    flatten_summaries,
)
from marketloom.sources.topics import ParquetFolder, from_kafka_records
from marketloom.streaming import alerts, ingest, sessions
from marketloom.streaming.replay import replay
from marketloom.streaming.run import StreamRun, StopCondition
from marketloom.streaming.sinks import read_batch_folders
from tests.comparison import to_sorted_rows
from tests.frames import create_df
from tests.odd_data import START, write_table
from tests.test_streaming import SCHEMAS, delete_last_commit, make_message

KAFKA_SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


@dataclass(frozen=True)
class FakeKafkaSource(ParquetFolder):
    """A Parquet-backed source of rows in the Kafka connector's format."""

    def read_stream(self):
        return from_kafka_records(super().read_stream())


def run_incrementally(spark, base_dir, table, batches, job):
    for index, batch in enumerate(batches):
        write_table(base_dir / "in" / f"{index}.parquet", table, list(batch))
        delete_last_commit(base_dir / "checkpoint")
        until = (
            StopCondition.DRAINED
            if index == len(batches) - 1
            else StopCondition.CAUGHT_UP
        )
        result = job(
            StreamRun(
                ParquetFolder(spark, f"{base_dir}/in", SCHEMAS[table]),
                f"{base_dir}/checkpoint",
                until,
            )
        )
    return result


def test_bot_detection_window_includes_events_arriving_days_late(spark, tmp_path):
    def run_job(job, name):
        early = [make_message(i, i) for i in range(4)]
        late = [make_message(i, i) for i in (5, 6, 7)]
        batches = [[*early, make_message(4, 500_000, "other")], late]
        return run_incrementally(
            spark,
            tmp_path / name,
            "click_messages",
            batches,
            lambda run: job(run, f"{tmp_path}/{name}/out"),
        )

    run_job(alerts.raise_bot_alerts, "alerts")
    assert [
        row[:2]
        for row in to_sorted_rows(read_batch_folders(spark, f"{tmp_path}/alerts/out"))
    ] == [("s", 6)]
    status_df = run_job(sessions.track_session_status, "status").read()
    assert to_sorted_rows(status_df.select("event_count", "flagged_windows")) == [
        (1, 0),
        (7, 1),
    ]


def test_lagging_kafka_partition_causes_no_data_loss_or_duplicates(spark, tmp_path):
    def make_record(partition, offset, event, hours):
        payload = json.dumps(
            {"event_id": f"e{event}", "session_id": "s", "event_type": f"type{event}"}
        )
        return partition, offset, START + timedelta(hours=hours), payload.encode()

    def make_job_args(name):
        return (
            StreamRun(topic, f"{tmp_path}/checkpoints/{name}", until),
            f"{tmp_path}/{name}",
        )

    leading = [make_record(0, 900 + event, event, 3) for event in range(4)]
    lagging = [make_record(1, event, event, 0) for event in range(3, 6)]
    topic = FakeKafkaSource(spark, f"{tmp_path}/in", KAFKA_SCHEMA)
    rule = BotRule(seconds=10**9)
    for records, until in (
        (leading, StopCondition.CAUGHT_UP),
        (lagging, StopCondition.DRAINED),
    ):
        create_df(spark, KAFKA_SCHEMA, records).write.parquet(topic.path, "append")
        ingest.deduplicate_clicks(*make_job_args("clicks"))
        alerts.raise_bot_alerts(*make_job_args("alerts"), rule)
        status = sessions.track_session_status(*make_job_args("status"), rule)
        summaries = sessions.summarise_by_arrival(*make_job_args("summaries"))
    deduplicated_df = read_batch_folders(spark, f"{tmp_path}/clicks")
    assert to_sorted_rows(deduplicated_df.select("event_id")) == [
        (f"e{event}",) for event in range(6)
    ]
    assert read_batch_folders(spark, f"{tmp_path}/alerts").count() == 1
    assert to_sorted_rows(
        status.read().select("event_count", "last_event_type", "flagged_windows")
    ) == [(7, "type5", 1)]
    assert (
        sum(row.event_count for row in decode_summaries(summaries.emitted()).collect())
        == 7
    )
