"""Volume and data quality metrics for clickstream traffic."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketloom.clickstream.messages import OPTIONAL_KEYS, applies_to_event_type
from marketloom.functions import literal, alias_expressions
from marketloom.functions.sketches import (
    MERGE_GROUP,
    estimate_distinct_count,
    build_distinct_sketch,
)
from marketloom.functions.times import MICROS_PER_SECOND, MINUTE, to_utc_date
from marketloom.operators.joins import flag_unmatched_keys
from marketloom.operators.running import aggregate_preceding_rows, with_quantile_slices
from marketloom.sources.scratch import materialize


def check_event_references(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per event, flagging non-null customer and product ids missing from the order tables."""
    flagged = events.select("event_id", "customer_id", "product_id").distinct()
    for entity, table in (("customer", customers), ("product", products)):
        known_ids = table.select(f"{entity}_id").distinct()
        flagged = flag_unmatched_keys(
            flagged, known_ids, f"{entity}_id", f"unknown_{entity}", row_id="event_id"
        )
    return flagged.select(
        "event_id", "customer_id", "product_id", "unknown_customer", "unknown_product"
    )


def check_event_shapes(events: DataFrame) -> DataFrame:
    """Count rows with missing or unexpected values for each event type and optional field.

    Publishing silently drops unexpected values, so this reports data that never reaches the topic's consumers.
    """
    field_structs = ", ".join(
        f"struct({literal(key)} AS field, {applies_to_event_type(key)} AS belongs, count({key}) AS filled)"
        for key in OPTIONAL_KEYS
    )
    return (
        events.groupBy("event_type")
        .agg(*alias_expressions(row_count="count(*)", fields=f"array({field_structs})"))
        .selectExpr("event_type", "row_count", "inline(fields)")
        .selectExpr(
            "event_type",
            "field",
            "row_count",
            "IF(belongs, row_count - filled, 0) AS missing_rows",
            "IF(belongs, 0, filled) AS stray_rows",
        )
    )


def estimate_daily_visitors(events: DataFrame) -> DataFrame:
    """Estimate distinct sessions, customers and IP addresses per UTC date, plus trailing 7-day customers.

    Events are scanned once and only sketches are shuffled. The 7-day estimate unions the daily sketches.
    """
    metric_columns = {
        "sessions": "session_id",
        "customers": "customer_id",
        "addresses": "ip_address",
    }
    sketches = {
        name: build_distinct_sketch(column) for name, column in metric_columns.items()
    }
    daily_estimates = {
        name: estimate_distinct_count(f"IF(age = 0, {name}, NULL)")
        for name in metric_columns
    }
    weekly_estimate = estimate_distinct_count("customers")
    return (
        events.groupBy(*alias_expressions(day=to_utc_date("event_time")))
        .agg(*alias_expressions(row_count="count(*)", **sketches))
        .selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(*alias_expressions(event_date="date_add(day, age)"))
        .agg(
            *alias_expressions(
                row_count="sum(IF(age = 0, row_count, 0))",
                **daily_estimates,
                customers_7d=weekly_estimate,
            )
        )
        .filter("row_count > 0")
    )


def find_heavy_hitter_ips(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every IP address with at least ``min_share`` of the non-null IP rows, and none with under half that.

    Uses a frequent-items sketch instead of exact counts, sized to keep the estimation error below
    one fifth of ``min_share``.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        events.filter("ip_address IS NOT NULL")
        .selectExpr("ip_address", f"{MERGE_GROUP} AS merge_group")
        .groupBy("merge_group")
        .agg(
            *alias_expressions(
                traffic="count(*)",
                sketch=f"approx_top_k_accumulate(ip_address, {max_items_tracked})",
            )
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    return (
        sketches.groupBy(lit("all"))
        .agg(*alias_expressions(traffic="sum(traffic)", leaders=top_k_expr))
        .selectExpr("traffic", "inline(leaders) AS (ip_address, event_estimate)")
        .filter(f"event_estimate >= {0.75 * min_share} * traffic")
        .drop("traffic")
    )


def measure_message_lateness(clicks: DataFrame) -> DataFrame:
    """Count valid messages per UTC arrival date that lack an event time or are early, late, out of order or resent.

    A message is out of order if an earlier offset in its session has a later event time, and resent if an
    earlier offset has the same event id. Use the result to choose watermark delays for event-time streams.
    """
    messages = materialize(
        clicks.selectExpr(
            "message_offset",
            "event_id",
            "session_id",
            "event_time",
            f"{to_utc_date('arrived_at')} AS arrival_date",
            "unix_micros(arrived_at) - unix_micros(event_time) AS delay",
        ),
        "messages",
    )
    with_running_max = aggregate_preceding_rows(
        with_quantile_slices(messages, "message_offset", "stretch"),
        "max",
        "event_time",
        key=["session_id"],
        order="message_offset",
        slice_by="stretch",
        name="latest_before",
    )
    daily_counts = with_running_max.groupBy("arrival_date").agg(
        *alias_expressions(
            message_count="count(*)",
            untimed="count_if(event_time IS NULL)",
            early="count_if(delay < 0)",
            over_30_seconds=f"count_if(delay > {30 * MICROS_PER_SECOND})",
            over_10_minutes=f"count_if(delay > {10 * MINUTE * MICROS_PER_SECOND})",
            out_of_order="count_if(event_time < latest_before)",
            identified="count(event_id)",
        )
    )
    first_send_counts = (
        messages.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(*alias_expressions(arrival_date="min_by(arrival_date, message_offset)"))
        .groupBy("arrival_date")
        .agg(*alias_expressions(first_sends="count(*)"))
    )
    return (
        daily_counts.join(first_send_counts, "arrival_date", "left")
        .selectExpr("*", "identified - coalesce(first_sends, 0) AS resent")
        .drop("identified", "first_sends")
    )
