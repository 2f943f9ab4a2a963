"""Streaming cart conversion and trending products, from click records that may be late or duplicated."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from marketloom.functions import alias_expressions
from marketloom.functions.times import MICROS_PER_SECOND, MINUTE
from marketloom.operators.joins import as_of_join
from marketloom.operators.ranking import top_per_key
from marketloom.sources.keyed_table import KeyedTable
from marketloom.streaming.late_rows import CorrectedTable, execute_keeping_input
from marketloom.streaming.run import NO_EMPTY_BATCHES, StreamRun
from marketloom.streaming.sessions import STORAGE_DELAY_SECONDS
from marketloom.streaming.sinks import cached, read_batch_folders, write_batch_folder

_CART_KEY = ["session_id", "product_id"]


def match_carts_to_checkouts(
    run: StreamRun,
    folder: str,
    within_seconds: int = 30 * MINUTE,
    delay_seconds: int = STORAGE_DELAY_SECONDS,
) -> CorrectedTable:
    """Append each cart add once, with the first checkout of its session and product within ``within_seconds``, if any.

    A stream-stream join would pair every add with every checkout for a hot key. Instead, events are only buffered
    in state until their window closes. Sliding windows span twice ``within_seconds`` with 50% overlap, and each add
    is assigned to the window whose first half contains it, so it is emitted together with every candidate checkout.
    An as-of join then selects the match. The returned table also includes events that exceeded the watermark delay.
    """
    events = run.read().filter(
        "event_type IN ('add_to_cart', 'checkout') AND product_id IS NOT NULL"
    )
    events = events.selectExpr(
        *_CART_KEY, "event_id", "event_time", "event_type = 'add_to_cart' AS is_add"
    )
    buffered_events = (
        run.with_watermark(events, "event_time", delay_seconds)
        .select(
            window(
                "event_time",
                f"{2 * within_seconds} seconds",
                f"{within_seconds} seconds",
            ),
            *_CART_KEY,
            "event_id",
            "is_add",
            *alias_expressions(micros="unix_micros(event_time)"),
        )
        .filter(
            f"NOT is_add OR micros < unix_micros(window.start) + {within_seconds * MICROS_PER_SECOND}"
        )
        .groupBy("window", *_CART_KEY, "event_id", "micros", "is_add")
        .count()
        .selectExpr(
            "window.start AS opened",
            *_CART_KEY,
            "event_id",
            "timestamp_micros(micros) AS event_time",
            "is_add",
        )
    )

    def write_results(
        emitted_events: DataFrame, _events: DataFrame, batch_id: int
    ) -> None:
        write_batch_folder(
            _join_carts_to_checkouts(
                emitted_events, ["opened", *_CART_KEY], within_seconds
            ),
            folder,
            batch_id,
        )

    execute_keeping_input(run, buffered_events, events, "event_time", write_results)
    read_emitted = partial(read_batch_folders, run.spark, folder)
    return CorrectedTable(
        run,
        read_emitted,
        lambda df: _join_carts_to_checkouts(df.distinct(), _CART_KEY, within_seconds),
        _CART_KEY,
    )


def _join_carts_to_checkouts(
    events: DataFrame, key: list[str], within_seconds: int
) -> DataFrame:
    matched = as_of_join(
        events.filter("is_add"),
        events.filter("NOT is_add"),
        key=key,
        row_time="event_time",
        event_time="event_time",
        within_seconds=within_seconds,
        forward=True,
        name="checkout",
    )
    return matched.selectExpr(
        "event_id",
        *_CART_KEY,
        "event_time AS added_at",
        "checkout.event_id AS checkout_event_id",
        "checkout.event_time AS checkout_at",
    )


def rank_trending_products(
    run: StreamRun,
    root: str,
    count: int = 3,
    length: str = "1 hour",
    slide_duration: str = "15 minutes",
    delay_seconds: int = STORAGE_DELAY_SECONDS,
) -> CorrectedTable:
    """Maintain the top ``count`` products by distinct viewing sessions per sliding window in the table at ``root``.

    Rankings are updated every micro-batch. Counts never decrease, so only a window's stored top products and those
    whose counts just changed need ranking. The returned table also includes views that exceeded the watermark delay.
    """
    rankings = KeyedTable(run.spark, root, ("window_start", "trend_rank"))
    views = run.read().filter("event_type = 'page_view' AND product_id IS NOT NULL")
    views = views.select("event_time", "product_id", "session_id")

    def assign_windows(df: DataFrame) -> DataFrame:
        return df.select(
            window("event_time", length, slide_duration), "product_id", "session_id"
        )

    def count_distinct_sessions(windowed: DataFrame) -> DataFrame:
        counts = (
            windowed.dropDuplicates()
            .groupBy("window", "product_id")
            .agg(*alias_expressions(session_count="count(*)"))
        )
        return counts.selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )

    def get_top_products(counts: DataFrame) -> DataFrame:
        ranked = top_per_key(
            counts,
            ["window_start"],
            "session_count DESC, product_id",
            count,
            "trend_rank",
        )
        return ranked.select(
            "window_start", "window_end", "trend_rank", "product_id", "session_count"
        )

    def upsert_rankings(counts: DataFrame, _views: DataFrame, _batch_id: int) -> None:
        ranked = get_top_products(counts)
        if not rankings.exists():
            rankings.upsert(ranked)
            return
        # The batch's top products cover all its windows with a few rows each, so cache them to scan the counts once.
        with cached(ranked):
            candidates = (
                ranked.unionByName(rankings.read_near(ranked))
                .repartition("window_start")
                .groupBy("window_start", "window_end", "product_id")
                .agg(*alias_expressions(session_count="max(session_count)"))
            )
            rankings.upsert(get_top_products(candidates))

    updated_counts = count_distinct_sessions(
        assign_windows(views.withWatermark("event_time", f"{delay_seconds} seconds"))
    )
    execute_keeping_input(
        run,
        updated_counts,
        views,
        "event_time",
        upsert_rankings,
        "update",
        NO_EMPTY_BATCHES,
    )
    return CorrectedTable(
        run,
        emitted=rankings.read,
        compute=lambda windowed: get_top_products(count_distinct_sessions(windowed)),
        key=["window_start"],
        keyed=lambda df: assign_windows(df).selectExpr(
            "*", "window.start AS window_start"
        ),
    )
