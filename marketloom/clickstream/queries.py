"""Batch clickstream jobs, exposed as named queries over a directory of landed tables.

Jobs that write data take an ``output`` directory, which defaults to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.clickstream import (
    bots,
    messages,
    networks,
    privacy,
    sessions,
    shopping,
    summaries,
    traffic,
)
from marketloom.sources.catalog import publish_table
from marketloom.sources.dataset import Dataset
from marketloom.sources.lake import Lake
from marketloom.sources.scratch import scratch_folder
from marketloom.sources.topics import FolderTopic


def publish_click_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every stored click as a JSON message to a file-based topic, and describe the topic's messages."""
    topic = FolderTopic(spark, output or scratch_folder(spark, "topic"))
    topic.publish(messages.encode_events(Dataset(spark, data_dir).click_events()))
    return messages.describe_messages(topic.read())


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid JSON click messages into typed click records."""
    return messages.parse_valid_clicks(Dataset(spark, data_dir).click_messages()).drop(
        "arrived_at"
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid click messages with their raw payload and rejection reason."""
    quarantine = Lake(spark, output or scratch_folder(spark, "quarantine"))
    invalid = messages.find_invalid_messages(Dataset(spark, data_dir).click_messages())
    return quarantine.write("click_messages", invalid.hint("rebalance"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30-second session summaries and bot flags from stored clicks, by event time."""
    events = Dataset(spark, data_dir).click_events()
    return summaries.flatten_summaries(
        summaries.summarise_windows(events, "event_time", ["event_time", "event_id"])
    )


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per browsing session, with its account, time range, event counts and bot flag."""
    return sessions.build_session_facts(Dataset(spark, data_dir).click_events())


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's clicks into visits by inactivity gap, regardless of session id."""
    return sessions.sessionize_customer_visits(Dataset(spark, data_dir).click_events())


def bot_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with more than five events in any 30-second sliding window."""
    return bots.detect_bot_bursts(Dataset(spark, data_dir).click_events())


def bot_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the sources of bot-like sessions, and how much normal traffic blocking them would affect."""
    return bots.find_bot_traffic_sources(Dataset(spark, data_dir).click_events())


def bot_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many sessions and clicks each possible bot threshold would flag."""
    return bots.sweep_bot_thresholds(Dataset(spark, data_dir).click_events())


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that go from page view to cart to checkout, by day and bot flag."""
    return shopping.compute_conversion_funnel(Dataset(spark, data_dir).click_events())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that a session added to its cart and then neither removed nor checked out."""
    return shopping.find_abandoned_carts(Dataset(spark, data_dir).click_events())


def product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's non-bot views, cart adds and checkouts with units sold in the same period."""
    dataset = Dataset(spark, data_dir)
    return shopping.compute_product_engagement(
        dataset.click_events(),
        *map(dataset.keyed, ("products", "order_items", "orders"))
    )


def top_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top ten search queries by session count."""
    return shopping.rank_search_queries(Dataset(spark, data_dir).click_events())


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the browsing session whose checkout led to it."""
    dataset = Dataset(spark, data_dir)
    return shopping.attribute_orders(dataset.keyed("orders"), dataset.click_events())


def check_event_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag click events that reference a customer or product missing from the order files."""
    dataset = Dataset(spark, data_dir)
    return traffic.check_event_references(
        dataset.click_events(), dataset.typed("customers"), dataset.typed("products")
    )


def check_event_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks whose optional fields are inconsistent with their event type."""
    return traffic.check_event_shapes(Dataset(spark, data_dir).click_events())


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions, accounts and IP addresses per day, and accounts over the trailing week."""
    return traffic.estimate_daily_visitors(Dataset(spark, data_dir).click_events())


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter IP addresses that send a large share of all click traffic."""
    return traffic.find_heavy_hitter_ips(Dataset(spark, data_dir).click_events())


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for late, out-of-order and duplicate click messages."""
    return traffic.measure_message_lateness(
        messages.parse_valid_clicks(Dataset(spark, data_dir).click_messages())
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked through shared IP addresses to identify households and bot rings."""
    return networks.find_linked_accounts(Dataset(spark, data_dir).click_events())


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over visitors' transitions between product pages."""
    return networks.compute_product_pagerank(Dataset(spark, data_dir).click_events())


def mask_personal_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish ``analytics.masked_clicks``: clicks with PII masked, still linkable per person."""
    dataset = Dataset(spark, data_dir)
    secret = privacy.get_secret_from_env() if secret is None else secret
    masked = privacy.mask_personal_data(
        dataset.click_events(), dataset.keyed("customers"), secret
    )
    return publish_table(
        masked, "masked_clicks", output or scratch_folder(spark, "warehouse")
    )
