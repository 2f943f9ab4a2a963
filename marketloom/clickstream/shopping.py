"""Search, cart and conversion analytics. Duplicate events are counted once."""

from pyspark.sql import Column, DataFrame

from marketloom.clickstream.bots import with_bot_flag
from marketloom.clickstream.sessions import deduplicate_events
from marketloom.clickstream.summaries import DEFAULT_RULE, BotRule
from marketloom.functions import alias_expressions
from marketloom.functions.orders import PURCHASE_DATE
from marketloom.functions.times import DAY, MICROS_PER_SECOND, to_utc_date, from_utc_ntz
from marketloom.operators.joins import as_of_join, lookup
from marketloom.operators.ranking import top_per_key

ENGAGEMENT_COUNTS = {
    "page_views": "count_if(event_type = 'page_view' AND NOT bot_like)",
    "cart_adds": "count_if(event_type = 'add_to_cart' AND NOT bot_like)",
    "checkouts": "count_if(event_type = 'checkout' AND NOT bot_like)",
    "bot_views": "count_if(event_type = 'page_view' AND bot_like)",
    "units_sold": "count(is_sale)",
}


def compute_conversion_funnel(
    events: DataFrame, rule: BotRule = DEFAULT_RULE
) -> DataFrame:
    """Count sessions at each ordered funnel stage (view, cart add, checkout) by start date and bot flag.

    A session completes the funnel if and only if a cart add falls between its first view and its last
    checkout, so no sort is needed. Events are scanned once for the sessions and once for the cart adds.
    """
    sessions = _build_funnel_sessions(events, rule)
    group_cols = ["session_date", "bot_like"]
    cart_adds = events.filter("event_type = 'add_to_cart'").select(
        "session_id", "event_time"
    )
    converted_sessions = (
        lookup(cart_adds, sessions.filter("carted"), "session_id", "inner")
        .filter("first_view < event_time AND event_time < last_checkout")
        .select("session_id", *group_cols)
        .distinct()
        .selectExpr(*group_cols, "true AS checked_out")
    )
    return (
        sessions.selectExpr(*group_cols, "first_view", "carted")
        .unionByName(converted_sessions, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *alias_expressions(
                session_count="count(carted)",
                viewed="count(first_view)",
                carted="count_if(carted)",
                checked_out="count(checked_out)",
            )
        )
    )


def _build_funnel_sessions(events: DataFrame, rule: BotRule) -> DataFrame:
    """Return each session's date, bot flag, ``first_view``, ``last_checkout`` and ``carted`` (cart add after a view)."""
    return (
        deduplicate_events(events, "session_id", "event_time", "event_type")
        .groupBy(
            "session_id", *alias_expressions(window_no=rule.window_number("event_time"))
        )
        .agg(
            *alias_expressions(
                events="count(*)",
                started_at="min(event_time)",
                first_view="min(event_time) FILTER (WHERE event_type = 'page_view')",
                last_add="max(event_time) FILTER (WHERE event_type = 'add_to_cart')",
                last_checkout="max(event_time) FILTER (WHERE event_type = 'checkout')",
            )
        )
        .groupBy("session_id")
        .agg(
            *alias_expressions(
                session_date=to_utc_date("min(started_at)"),
                bot_like=rule.is_exceeded("max(events)"),
                first_view="min(first_view)",
                last_checkout="max(last_checkout)",
                carted="coalesce(max(last_add) > min(first_view), false)",
            )
        )
    )


def find_abandoned_carts(events: DataFrame) -> DataFrame:
    """Aggregate, per session and product, the cart adds with no later removal or checkout of that product."""
    cart_keys = ["session_id", "product_id"]
    events = events.filter("product_id IS NOT NULL")
    last_cleared = (
        events.filter("event_type IN ('remove_from_cart', 'checkout')")
        .groupBy(*cart_keys)
        .agg(*alias_expressions(cleared="max(struct(event_time, event_id))"))
    )
    cart_adds = deduplicate_events(
        events.filter("event_type = 'add_to_cart'"),
        *cart_keys,
        "event_time",
        "quantity",
        "customer_id",
    )
    return (
        lookup(cart_adds, last_cleared, cart_keys)
        .filter("cleared IS NULL OR struct(event_time, event_id) > cleared")
        .groupBy(*cart_keys)
        .agg(
            *alias_expressions(
                add_count="count(*)",
                quantity="sum(coalesce(quantity, 1))",
                last_added_at="max(event_time)",
                customer_id="max_by(customer_id, struct(event_time, event_id))",
            )
        )
    )


def compute_product_engagement(
    events: DataFrame,
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    rule: BotRule = DEFAULT_RULE,
) -> DataFrame:
    """Count each product's non-bot views, cart adds and checkouts, bot views, and sales in the events' date range.

    Products are unioned with the counts rather than joined. A join would push a filter down to the counting
    branch but not the bot detection branch, preventing the two from reusing the same shuffle.
    """
    clicks = deduplicate_events(
        events, "session_id", "event_time", "event_type", "product_id"
    )
    orders_in_range = orders.withColumn("period", _get_event_time_range(events)).filter(
        f"{PURCHASE_DATE} BETWEEN {to_utc_date('period.first')} AND {to_utc_date('period.last')}"
    )
    sales = lookup(order_items, orders_in_range, "order_id", "left_semi").selectExpr(
        "product_id", "true AS is_sale"
    )
    listed_products = products.selectExpr(
        "product_id", "product_category_name", "true AS is_listed"
    )
    return (
        with_bot_flag(clicks, clicks, rule)
        .unionByName(sales, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(*alias_expressions(**ENGAGEMENT_COUNTS))
        .unionByName(listed_products, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            *alias_expressions(
                product_category_name="max(product_category_name)",
                is_listed="max(is_listed)",
            ),
            *alias_expressions(
                **{name: f"coalesce(max({name}), 0)" for name in ENGAGEMENT_COUNTS}
            ),
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def _get_event_time_range(events: DataFrame) -> Column:
    return events.selectExpr(
        "struct(min(event_time) AS first, max(event_time) AS last)"
    ).scalar()


def rank_search_queries(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top queries, lowercased and trimmed, ranked by distinct sessions so a scraper counts once."""
    query_counts = (
        deduplicate_events(
            events.filter("event_type = 'search' AND trim(search_query) <> ''"),
            "session_id",
            f"{to_utc_date('event_time')} AS search_date",
            "lower(trim(search_query)) AS query",
        )
        .groupBy("search_date", "query")
        .agg(
            *alias_expressions(
                session_count="count(DISTINCT session_id)", search_count="count(*)"
            )
        )
    )
    ranked = top_per_key(
        query_counts, ["search_date"], "session_count DESC, query", top_n, "query_rank"
    )
    return ranked.select(
        "search_date", "query_rank", "query", "session_count", "search_count"
    )


def attribute_orders(
    orders: DataFrame, events: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Attribute each order to its account's latest checkout in the lookback window. Order times are treated as UTC."""
    purchases = (
        orders.selectExpr(
            "order_id",
            "customer_id",
            f"{from_utc_ntz('order_purchase_timestamp')} AS bought_at",
        )
        .withColumn("period", _get_event_time_range(events))
        .filter("customer_id IS NOT NULL AND bought_at >= period.first")
        .drop("period")
    )
    checkouts = events.filter("event_type = 'checkout' AND customer_id IS NOT NULL")
    matched = as_of_join(
        purchases,
        checkouts.select(
            "customer_id", "event_time", "event_id", "session_id"
        ).distinct(),
        key=["customer_id"],
        row_time="bought_at",
        event_time="event_time",
        within_seconds=lookback_seconds,
        name="checkout",
    )
    return matched.filter("checkout IS NOT NULL").selectExpr(
        "order_id",
        "checkout.event_id",
        "checkout.session_id",
        "checkout.event_time AS checkout_at",
        f"(unix_micros(bought_at) - unix_micros(checkout.event_time)) div {MICROS_PER_SECOND} AS lag_seconds",
    )
