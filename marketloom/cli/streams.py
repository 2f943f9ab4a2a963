"""Commands that publish clicks and run the streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketloom.cli.options import Command, open_topic, option, setting
from marketloom.clickstream.messages import encode_events
from marketloom.clickstream.summaries import DEFAULT_RULE, BotRule
from marketloom.errors import MarketloomError
from marketloom.plans.extract import bronze_layer
from marketloom.plans.order_changes import open_orders_table
from marketloom.schema import CLICK_EVENT_SCHEMA, ORDER_EXPORT_SCHEMA
from marketloom.sources.topics import ParquetFolder
from marketloom.streaming import alerts, ingest, sessions, shopping
from marketloom.streaming.late_rows import CorrectedTable
from marketloom.streaming.run import StreamRun, StopCondition


def publish(spark: SparkSession, events: str, topic: str, **kafka) -> None:
    """Publish stored click records to the topic as JSON messages."""
    open_topic(spark, topic, **kafka).publish(encode_events(spark.read.parquet(events)))


def summarise(
    spark: SparkSession,
    clock: str,
    output: str,
    quarantine: str | None,
    threshold: int,
    window: int,
    delay: int,
    console: bool,
    save: str | None,
    **run,
) -> None:
    """Summarise each session per window and flag bot-like activity."""
    stream = _build_stream_run(spark, **run)
    rule = BotRule(threshold, window)
    if clock == "event" and not quarantine:
        raise MarketloomError(
            "Event time needs --quarantine for the messages that come too late"
        )
    if clock != "wall":
        job = (
            sessions.summarise_by_arrival
            if clock == "arrival"
            else sessions.summarise_by_event_time
        )
        _save_results(
            job(stream, output, quarantine, rule, delay_seconds=delay, console=console),
            save,
        )
    elif save:
        raise MarketloomError(
            "Nothing is late by the wall clock, so --output is whole and there is nothing to --save"
        )
    else:
        sessions.summarise_by_wall_clock(stream, output, quarantine, rule, console)


def track_sessions(
    spark: SparkSession, output: str, threshold: int, window: int, **run
) -> None:
    """Maintain a table of every session's totals and bot status."""
    sessions.track_session_status(
        _build_stream_run(spark, **run), output, BotRule(threshold, window)
    )


def alert_bots(
    spark: SparkSession, output: str, threshold: int, window: int, **run
) -> None:
    """Raise one alert per session when it first crosses the bot threshold."""
    alerts.raise_bot_alerts(
        _build_stream_run(spark, **run), output, BotRule(threshold, window)
    )


def land_clicks(spark: SparkSession, output: str, quarantine: str, **run) -> None:
    """Ingest the topic into the lake as typed rows, exactly once."""
    ingest.ingest_clicks(_build_stream_run(spark, **run), output, quarantine)


def dedupe_clicks(spark: SparkSession, output: str, **run) -> None:
    """Deduplicate the clicks read from the topic."""
    ingest.deduplicate_clicks(_build_stream_run(spark, **run), output)


def enrich_clicks(spark: SparkSession, output: str, lake: str, **run) -> None:
    """Add customer state and product category to each click."""
    lookup_tables = map(
        bronze_layer(spark, lake).read,
        ("customers", "products", "category_translation"),
    )
    ingest.enrich_clicks(_build_stream_run(spark, **run), output, *lookup_tables)


def close_sessions(
    spark: SparkSession, output: str, delay: int, save: str | None, **run
) -> None:
    """Close sessions after 30 minutes of inactivity."""
    stream = _build_stream_run(spark, schema=CLICK_EVENT_SCHEMA, **run)
    _save_results(
        sessions.close_idle_sessions(stream, output, delay_seconds=delay), save
    )


def match_carts(
    spark: SparkSession, output: str, delay: int, save: str | None, **run
) -> None:
    """Match each cart add with its checkout, or report it as abandoned."""
    stream = _build_stream_run(spark, schema=CLICK_EVENT_SCHEMA, **run)
    _save_results(
        shopping.match_carts_to_checkouts(stream, output, delay_seconds=delay), save
    )


def rank_trending(
    spark: SparkSession, output: str, delay: int, save: str | None, **run
) -> None:
    """Maintain a ranking of the most viewed products of the past hour."""
    stream = _build_stream_run(spark, schema=CLICK_EVENT_SCHEMA, **run)
    _save_results(
        shopping.rank_trending_products(stream, output, delay_seconds=delay), save
    )


def merge_orders(
    spark: SparkSession, output: str, lake: str, quarantine: str, **run
) -> None:
    """Merge incoming export files into an orders table seeded from the lake."""
    orders = open_orders_table(spark, output, bronze_layer(spark, lake).read("orders"))
    ingest.merge_order_exports(
        _build_stream_run(spark, schema=ORDER_EXPORT_SCHEMA, **run), orders, quarantine
    )


def _build_stream_run(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    until: str,
    interval: str,
    batch_limit: int | None,
    schema: str | None = None,
    kafka_options: Sequence[tuple[str, str]] = (),
) -> StreamRun:
    """Build a ``StreamRun`` that reads ``source`` as a topic, or as a Parquet directory if ``schema`` is given."""
    if schema:
        stream = ParquetFolder(spark, source, schema, batch_limit)
    else:
        stream = open_topic(spark, source, batch_limit, kafka_options=kafka_options)
    return StreamRun(stream, checkpoint, StopCondition(until), interval)


def _save_results(table: CorrectedTable, path: str | None) -> None:
    if path:
        table.read().write.parquet(path)


TOPIC_HELP = "kafka://host:port[/topic], or a folder standing in for it"
RUN_OPTIONS = (
    option("--checkpoint", "folder on shared storage from which the job resumes"),
    option(
        "--until",
        "when to end",
        choices=[until.value for until in StopCondition],
        default=StopCondition.STOPPED.value,
    ),
    option(
        "--interval", "pause between a live run's batches", default=StreamRun.interval
    ),
    option(
        "--batch-limit",
        "most files, or Kafka messages, per batch",
        type=int,
        default=None,
    ),
)
KAFKA_OPTION = option(
    "--kafka-option",
    "a setting of the Kafka connector, such as kafka.group.id=NAME or kafka.security.protocol=SSL; may be repeated",
    type=setting,
    action="append",
    dest="kafka_options",
    default=[],
)
TOPIC_SOURCE_OPTIONS = (
    option("--topic", TOPIC_HELP, dest="source"),
    KAFKA_OPTION,
    *RUN_OPTIONS,
)
EVENTS_SOURCE_OPTIONS = (
    option("--events", "folder where Parquet click records arrive", dest="source"),
    *RUN_OPTIONS,
)
EXPORTS_SOURCE_OPTIONS = (
    option("--exports", "folder where Parquet order exports arrive", dest="source"),
    *RUN_OPTIONS,
)
BOT_RULE_OPTIONS = (
    option(
        "--threshold",
        "more events in a window are bot-like",
        type=int,
        default=DEFAULT_RULE.threshold,
    ),
    option(
        "--window", "window length in seconds", type=int, default=DEFAULT_RULE.seconds
    ),
)
OUTPUT_OPTION = option("--output", "folder for the results")
DELAY_HELP = "seconds that a window waits for rows that come out of order"
STORAGE_DELAY_OPTION = option(
    "--delay", DELAY_HELP, type=int, default=sessions.STORAGE_DELAY_SECONDS
)
SAVE_OPTION = option(
    "--save",
    "when the run ends, write all results, corrected for late rows, to this folder",
    default=None,
)
QUARANTINE_OPTION = option("--quarantine", "folder for the input that is set aside")
LAKE_OPTION = option("--lake", "root folder of the lake that holds the order tables")

COMMANDS = (
    Command(
        publish,
        option("--events", "Parquet click records"),
        option("--topic", TOPIC_HELP),
        option(
            "--key-by-session",
            "keep each session in one Kafka partition",
            action="store_true",
            default=False,
        ),
        KAFKA_OPTION,
    ),
    Command(
        summarise,
        *TOPIC_SOURCE_OPTIONS,
        *BOT_RULE_OPTIONS,
        option(
            "--clock",
            "the time that windows follow",
            choices=["arrival", "event", "wall"],
            default="arrival",
        ),
        option("--delay", DELAY_HELP, type=int, default=sessions.ARRIVAL_SKEW_SECONDS),
        OUTPUT_OPTION,
        SAVE_OPTION,
        option(
            "--console", "also print each summary", action="store_true", default=False
        ),
        option(
            "--quarantine",
            "folder for invalid messages; without it the first stops the job",
            default=None,
        ),
    ),
    Command(track_sessions, *TOPIC_SOURCE_OPTIONS, *BOT_RULE_OPTIONS, OUTPUT_OPTION),
    Command(alert_bots, *TOPIC_SOURCE_OPTIONS, *BOT_RULE_OPTIONS, OUTPUT_OPTION),
    Command(land_clicks, *TOPIC_SOURCE_OPTIONS, OUTPUT_OPTION, QUARANTINE_OPTION),
    Command(dedupe_clicks, *TOPIC_SOURCE_OPTIONS, OUTPUT_OPTION),
    Command(enrich_clicks, *TOPIC_SOURCE_OPTIONS, OUTPUT_OPTION, LAKE_OPTION),
    Command(
        close_sessions,
        *EVENTS_SOURCE_OPTIONS,
        OUTPUT_OPTION,
        STORAGE_DELAY_OPTION,
        SAVE_OPTION,
    ),
    Command(
        match_carts,
        *EVENTS_SOURCE_OPTIONS,
        OUTPUT_OPTION,
        STORAGE_DELAY_OPTION,
        SAVE_OPTION,
    ),
    Command(
        rank_trending,
        *EVENTS_SOURCE_OPTIONS,
        OUTPUT_OPTION,
        STORAGE_DELAY_OPTION,
        SAVE_OPTION,
    ),
    Command(
        merge_orders,
        *EXPORTS_SOURCE_OPTIONS,
        OUTPUT_OPTION,
        LAKE_OPTION,
        QUARANTINE_OPTION,
    ),
)
