"""Tests for click messages, topics, summaries and PII masking, using synthetic clicks and secrets."""

import json
from datetime import timedelta

import pytest

from marketloom.clickstream import privacy, queries
from marketloom.clickstream.messages import (
    CLICK_COLUMNS,
    decode_messages,
    encode_events,
    nullify_inapplicable_fields,
    parse_valid_clicks,
)
from marketloom.clickstream.summaries import encode_summaries, summarise_windows
from marketloom.schema import CLICK_EVENT_SCHEMA
from marketloom.sources.dataset import Dataset
from marketloom.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.comparison import to_sorted_rows
from tests.frames import create_df
from tests.odd_data import START


def test_search_payload_omits_product_and_quantity(spark):
    event = create_df(
        spark,
        CLICK_EVENT_SCHEMA,
        [("e", "search", None, "s", START, "", "10.0.0.1", "p", 'ação "x"', 2)],
    )
    assert list(json.loads(encode_events(event).first().payload).items()) == [
        ("event_id", "e"),
        ("event_type", "search"),
        ("session_id", "s"),
        ("timestamp", START.isoformat()),
        ("user_agent", ""),
        ("ip_address", "10.0.0.1"),
        ("search_query", 'ação "x"'),
    ]


def test_published_clicks_round_trip_with_unique_offsets(spark, odd_data, tmp_path):
    events = Dataset(spark, odd_data).click_events()
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for num_partitions in (3, 1):
        topic.publish(encode_events(events.repartition(num_partitions)))
    received = parse_valid_clicks(topic.read(), strict=True)
    assert to_sorted_rows(received.select(*CLICK_COLUMNS)) == to_sorted_rows(
        nullify_inapplicable_fields(events.union(events))
    )
    assert received.select("message_offset").distinct().count() == 2 * events.count()


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_decoding_key_subset_matches_full_decode(spark, request, data):
    messages = FolderTopic(
        spark, Dataset(spark, request.getfixturevalue(data)).path("click_messages")
    ).read()
    for keys in ([], ["timestamp"]):
        projected_df = decode_messages(messages, keys)
        assert "user_agent" not in projected_df.columns
        assert to_sorted_rows(projected_df) == to_sorted_rows(
            decode_messages(messages).select(*projected_df.columns)
        )


def test_kafka_reads_from_earliest_with_offsets_unique_across_partitions(spark):
    topic = KafkaTopic(spark, "broker.example:9092", batch_limit=500)
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "clickstream-events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.write_options()["kafka.acks"] == "all"
    records = [
        (0, 8, START, b"third"),
        (1, 7, START, "ação".encode()),
        (0, 7, START, None),
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages = from_kafka_records(create_df(spark, schema, records))
    assert [payload for *_, payload in to_sorted_rows(messages)] == [
        None,
        "ação",
        "third",
    ]


def test_kafka_message_key_is_opt_in(spark):
    messages = create_df(spark, "payload string", [('{"session_id":"s"}',)])
    assert KafkaTopic(spark, "broker.example:9092").records(messages).columns == [
        "value"
    ]
    assert (
        KafkaTopic(spark, "broker.example:9092", key_by_session=True)
        .records(messages)
        .first()
        .key
        == "s"
    )


def test_bot_flag_requires_six_events_in_one_window(spark):
    seconds = {"five": range(5), "six": range(6), "split": range(27, 33)}
    clicks = [
        (name, START + timedelta(seconds=s), f"t{s}")
        for name, span in seconds.items()
        for s in reversed(span)
    ]
    events = create_df(
        spark, "session_id string, at timestamp, event_type string", clicks
    )
    summaries = summarise_windows(events, "at", ["at"])
    assert [
        list(json.loads(payload).values())
        for *_, payload in to_sorted_rows(encode_summaries(summaries))
    ] == [
        ["five", 5, ["t0", "t1", "t2", "t3", "t4"], "normal"],
        ["six", 6, ["t0", "t1", "t2", "t3", "t4", "t5"], "SUSPICIOUS (bot-like)"],
        ["split", 3, ["t27", "t28", "t29"], "normal"],
        ["split", 3, ["t30", "t31", "t32"], "normal"],
    ]


def test_secret_does_not_leak_into_printed_or_logged_plans(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    masked_df = privacy.mask_personal_data(
        dataset.click_events(), dataset.keyed("customers"), "hush-hush"
    )
    assert any(row.person_token for row in masked_df.collect())
    execution = masked_df._jdf.queryExecution()
    # The Spark event log records both the plan strings and the SparkPlanInfo tree.
    plan_info = getattr(spark._jvm, "org.apache.spark.sql.execution.SparkPlanInfo$")
    nodes = [getattr(plan_info, "MODULE$").fromSparkPlan(execution.executedPlan())]
    plan_texts = [execution.toString()]
    while nodes:
        node = nodes.pop()
        plan_texts += [node.simpleString(), node.metadata().toString()]
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    assert "sha2" in str(plan_texts) and "hush" not in str(plan_texts)


def test_tokens_depend_on_secret_without_exposing_it(spark, odd_data):
    first, second = (
        to_sorted_rows(queries.mask_personal_data(spark, odd_data, secret=key))
        for key in ("it's-one", "other")
    )
    assert {row[3] for row in first} & {row[3] for row in second} == {None}
    assert "s-one" not in str(first)
    with pytest.raises(ValueError, match="secret"):
        queries.mask_personal_data(spark, odd_data, secret="")
