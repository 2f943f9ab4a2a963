"""Session aggregation and gap-based sessionization. Duplicate events are counted once."""

from pyspark.sql import DataFrame

from marketloom.clickstream.summaries import DEFAULT_RULE, BotRule
from marketloom.functions import alias_expressions
from marketloom.functions.times import MICROS_PER_SECOND, MINUTE, window_number
from marketloom.operators.joins import lookup

# Maps each count column to the event type it counts.
EVENT_TYPE_BY_COUNT_COLUMN = {
    "page_views": "page_view",
    "searches": "search",
    "cart_adds": "add_to_cart",
    "cart_removals": "remove_from_cart",
    "checkouts": "checkout",
}


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and the given columns, then deduplicate. Only those columns are shuffled."""
    # session_id is never null, but the explicit filter lets both sides of a join on it reuse this shuffle.
    return (
        events.filter("session_id IS NOT NULL")
        .selectExpr("event_id", *columns)
        .distinct()
    )


def aggregate_sessions(
    events: DataFrame, rule: BotRule, **measures: tuple[str, str]
) -> DataFrame:
    """Aggregate events to one row per session with ``bot_like`` and the given measures.

    Each measure pairs a per-window aggregate expression with the function that merges a session's window results.
    """
    window_aggs = {name: agg_expr for name, (agg_expr, _) in measures.items()}
    session_aggs = {
        name: f"{merge_func}({name})" for name, (_, merge_func) in measures.items()
    }
    return (
        events.groupBy(
            "session_id", *alias_expressions(window_no=rule.window_number("event_time"))
        )
        .agg(*alias_expressions(window_events="count(*)", **window_aggs))
        .groupBy("session_id")
        .agg(
            *alias_expressions(
                bot_like=rule.is_exceeded("max(window_events)"), **session_aggs
            )
        )
    )


def build_session_facts(events: DataFrame, rule: BotRule = DEFAULT_RULE) -> DataFrame:
    """Build one row per session with its first signed-in account, time range, event counts and bot flag."""
    signed_in_event = (
        "IF(customer_id IS NULL, NULL, struct(event_time, event_id, customer_id))"
    )
    sessions = aggregate_sessions(
        deduplicate_events(
            events, "session_id", "event_time", "event_type", "customer_id"
        ),
        rule,
        first_signed_in=(f"min({signed_in_event})", "min"),
        started_at=("min(event_time)", "min"),
        ended_at=("max(event_time)", "max"),
        event_count=("count(*)", "sum"),
        **{
            name: (f"count_if(event_type = '{event_type}')", "sum")
            for name, event_type in EVENT_TYPE_BY_COUNT_COLUMN.items()
        },
    )
    products_viewed = (
        events.filter("event_type = 'page_view'")
        .groupBy("session_id")
        .agg(*alias_expressions(viewed="count(DISTINCT product_id)"))
    )
    return sessions.join(products_viewed, "session_id", "left").selectExpr(
        "session_id",
        "first_signed_in.customer_id",
        "started_at",
        "ended_at",
        "event_count",
        *EVENT_TYPE_BY_COUNT_COLUMN,
        "coalesce(viewed, 0) AS products_viewed",
        "bot_like",
    )


def sessionize_customer_visits(
    events: DataFrame, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Split each account's clicks into numbered visits at inactivity gaps longer than ``gap_seconds``.

    Events in the same ``gap_seconds`` time bucket always belong to one visit, so the window functions run over an
    account's buckets rather than its events. The number of buckets is bounded by the time range, so it stays small.
    """
    time_range_aggs = alias_expressions(
        started_at="min(started_at)", ended_at="max(ended_at)"
    )
    session_buckets = (
        deduplicate_events(
            events.filter("customer_id IS NOT NULL"),
            "customer_id",
            "session_id",
            "event_time",
        )
        .groupBy(
            "customer_id",
            "session_id",
            *alias_expressions(slot=window_number("event_time", gap_seconds)),
        )
        .agg(
            *alias_expressions(
                started_at="min(event_time)",
                ended_at="max(event_time)",
                events="count(*)",
            )
        )
    )
    window_spec = "PARTITION BY customer_id ORDER BY slot"
    gap_expr = (
        f"unix_micros(started_at) - unix_micros(lag(ended_at) OVER ({window_spec}))"
    )
    visit_numbers = (
        session_buckets.groupBy("customer_id", "slot")
        .agg(*time_range_aggs)
        .selectExpr(
            "*", f"IF({gap_expr} <= {gap_seconds * MICROS_PER_SECOND}, 0, 1) AS starts"
        )
        .selectExpr(
            "customer_id",
            "slot",
            f"CAST(sum(starts) OVER ({window_spec}) AS int) AS visit_no",
        )
    )
    return (
        lookup(session_buckets, visit_numbers, ["customer_id", "slot"])
        .groupBy("customer_id", "visit_no")
        .agg(
            *time_range_aggs,
            *alias_expressions(
                event_count="sum(events)", session_count="count(DISTINCT session_id)"
            ),
        )
    )
