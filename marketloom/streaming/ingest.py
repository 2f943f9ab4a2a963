"""Streaming ingestion into the data lake: landing, deduplication, enrichment and upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from marketloom.clickstream.messages import find_invalid_messages, parse_valid_clicks
from marketloom.functions import alias_expressions
from marketloom.functions.times import HOUR, to_utc_date
from marketloom.operators.joins import flag_unmatched_keys
from marketloom.plans.order_changes import merge_exports, get_invalid_exports
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.scratch import materialize
from marketloom.streaming.run import NO_EMPTY_BATCHES, StreamRun
from marketloom.streaming.sinks import to_batch_folders, to_folder
from marketloom.warehouse.facts import product_categories


def ingest_clicks(run: StreamRun, folder: str, quarantine: str) -> None:
    """Append valid messages to ``folder`` as typed rows and invalid ones to ``quarantine``, with their arrival date."""
    messages = run.read()

    def with_arrival_date(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{to_utc_date('arrived_at')} AS arrival_date")

    run.execute(
        {
            "clicks": to_folder(
                with_arrival_date(parse_valid_clicks(messages)), folder, "arrival_date"
            ),
            "quarantine": to_folder(
                with_arrival_date(find_invalid_messages(messages)), quarantine
            ),
        }
    )


def landing_report(landed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return row counts and the offset range per arrival date for the two outputs of ``ingest_clicks``."""
    return (
        landed.selectExpr("arrival_date", "message_offset", "true AS landed")
        .unionByName(
            quarantined.selectExpr("arrival_date", "message_offset", "false AS landed")
        )
        .groupBy("arrival_date")
        .agg(
            *alias_expressions(
                landed_rows="count_if(landed)",
                quarantined_rows="count_if(NOT landed)",
                first_offset="min(message_offset)",
                last_offset="max(message_offset)",
            )
        )
    )


def deduplicate_clicks(
    run: StreamRun,
    folder: str,
    retention_seconds: int = 48 * HOUR,
    delay_seconds: int = HOUR,
) -> None:
    """Append each click immediately, unless its event ID was already seen within ``retention_seconds``.

    ``dropDuplicates`` would keep an arbitrary duplicate, shuffle all duplicates to one task and drop late clicks.
    Instead, the state store tracks each ID's first occurrence, ordered by batch and then by offset, in sliding windows
    of twice the retention period with 50% overlap, so any two duplicates within that period share a window. A click
    is dropped only if one of its windows has a different first occurrence, never just for being late. Clicks with a
    null ID are all kept. Full click rows are unioned with the state updates rather than stored in state.
    """
    clicks = parse_valid_clicks(run.read())
    first_occurrences = (
        clicks.filter("event_id IS NOT NULL")
        .selectExpr(
            "event_id",
            "arrived_at",
            "struct(current_timestamp() AS read_at, message_offset) AS send",
        )
        .withWatermark("arrived_at", f"{delay_seconds} seconds")
        .groupBy(
            "event_id",
            window(
                "arrived_at",
                f"{2 * retention_seconds} seconds",
                f"{retention_seconds} seconds",
            ),
        )
        .agg(*alias_expressions(first_send="min(send)"))
        .drop("window")
    )

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy(
                "event_id", expr("IF(event_id IS NULL, click.message_offset, NULL)")
            )
            .agg(
                *alias_expressions(
                    click="min_by(click, click.message_offset)",
                    first_send="min(first_send)",
                )
            )
            .filter(
                "first_send IS NULL OR first_send.message_offset = click.message_offset"
            )
            .select("click.*")
        )

    combined = clicks.selectExpr("event_id", "struct(*) AS click").unionByName(
        first_occurrences, allowMissingColumns=True
    )
    run.execute(
        {
            "clicks": to_batch_folders(combined, folder, deduplicate_batch).outputMode(
                "update"
            )
        },
        NO_EMPTY_BATCHES,
    )


def enrich_clicks(
    run: StreamRun,
    folder: str,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> None:
    """Append clicks enriched with ``customer_state`` and the English ``category``, flagging unmatched IDs.

    The three lookup tables must have one row per key. The required columns are materialized once at startup
    rather than recomputed for every micro-batch.
    """
    customer_lookup = materialize(
        customers.select("customer_id", "customer_state"), "states"
    )
    product_lookup = materialize(product_categories(products, categories), "categories")
    clicks = parse_valid_clicks(run.read())
    enriched = flag_unmatched_keys(
        clicks, customer_lookup, "customer_id", "unknown_customer", "message_offset"
    )
    enriched = flag_unmatched_keys(
        enriched, product_lookup, "product_id", "unknown_product", "message_offset"
    ).selectExpr(
        *clicks.columns,
        "customer_state",
        "category",
        "unknown_customer OR unknown_product AS unknown_reference",
    )
    run.execute({"clicks": to_folder(enriched, folder)})


def merge_order_exports(run: StreamRun, orders: KeyedTable, quarantine: str) -> None:
    """Upsert each micro-batch of export rows into ``orders``, writing rows without an order ID to ``quarantine``.

    A late export never overwrites a newer one, and replaying a batch is idempotent.
    """

    def merge_batch(batch: DataFrame) -> DataFrame:
        merge_exports(orders, batch)
        return get_invalid_exports(batch)

    run.execute({"orders": to_batch_folders(run.read(), quarantine, merge_batch)})
