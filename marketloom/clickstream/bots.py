"""Detect bot-like bursts and identify their traffic sources."""

from pyspark.sql import DataFrame

from marketloom.clickstream.sessions import deduplicate_events, aggregate_sessions
from marketloom.clickstream.summaries import DEFAULT_RULE, BotRule
from marketloom.functions import alias_expressions
from marketloom.functions.times import MICROS_PER_SECOND, window_offset_micros
from marketloom.operators.joins import lookup


def with_bot_flag(
    df: DataFrame, events: DataFrame, rule: BotRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``bot_like`` to ``df`` by ``session_id``. Only flagged sessions are joined, which keeps the lookup small."""
    bot_sessions = (
        events.groupBy(
            "session_id", *alias_expressions(window_no=rule.window_number("event_time"))
        )
        .agg(*alias_expressions(bot_like=rule.is_exceeded("count(*)")))
        .filter("bot_like")
        .drop("window_no")
        .distinct()
    )
    return lookup(df, bot_sessions, "session_id").fillna(False, ["bot_like"])


def detect_bot_bursts(events: DataFrame, rule: BotRule = DEFAULT_RULE) -> DataFrame:
    """Find sessions that exceed the threshold in any sliding window of ``rule.seconds``.

    Duplicates are counted. The count for a sliding window starting at some offset into a tumbling window is that
    tumbling window's total, minus its events before the offset, plus the next one's events before the same offset.
    One running sum per session and tumbling window therefore finds the peak without a self-join or sliding frame.
    """
    offset_expr = window_offset_micros("event_time", rule.seconds)
    window_expr = rule.window_number("event_time")
    offset_counts = (
        events.selectExpr("session_id", "event_time", "explode(array(0, 1)) AS back")
        .groupBy(
            "session_id",
            *alias_expressions(window_no=f"{window_expr} - back", micros=offset_expr),
        )
        .agg(
            *alias_expressions(own="count_if(back = 0)", following="count_if(back = 1)")
        )
    )
    frame = "PARTITION BY session_id, window_no ORDER BY micros ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sliding_windows = offset_counts.selectExpr(
        "session_id",
        "own",
        f"window_no * {rule.seconds * MICROS_PER_SECOND} + micros AS start",
        f"sum(own) OVER ({frame} UNBOUNDED FOLLOWING) AS window_events",
        f"coalesce(sum(following - own) OVER ({frame} 1 PRECEDING), 0) AS gained",
    ).filter("own > 0")
    return (
        sliding_windows.groupBy("session_id")
        .agg(
            *alias_expressions(
                peak="max(struct(window_events + gained AS events, -start AS earliness))",
                window_peak="max(window_events)",
            )
        )
        .filter(rule.is_exceeded("peak.events"))
        .selectExpr(
            "session_id",
            "peak.events AS peak_count",
            "timestamp_micros(-peak.earliness) AS peak_start",
            "window_peak",
            f"NOT {rule.is_exceeded('window_peak')} AS missed_by_windows",
        )
    )


def find_bot_traffic_sources(
    events: DataFrame, rule: BotRule = DEFAULT_RULE
) -> DataFrame:
    """Return each IP and user agent pair used by a bot-like session, with the total traffic a block would affect."""
    events = deduplicate_events(
        events, "session_id", "event_time", "ip_address", "user_agent"
    )
    session_sources = events.groupBy("session_id", "ip_address", "user_agent").agg(
        *alias_expressions(events="count(*)", last_seen="max(event_time)")
    )
    return (
        with_bot_flag(session_sources, events, rule)
        .groupBy("ip_address", "user_agent")
        .agg(
            *alias_expressions(
                event_count="sum(events)",
                bot_events="sum(IF(bot_like, events, 0))",
                session_count="count(*)",
                bot_sessions="count_if(bot_like)",
                last_seen="max(last_seen)",
            )
        )
        .filter("bot_sessions > 0")
    )


def sweep_bot_thresholds(events: DataFrame, rule: BotRule = DEFAULT_RULE) -> DataFrame:
    """Count the sessions and events that each candidate threshold would flag, for threshold tuning.

    Duplicates are counted, as in the streaming job. Returns one row per distinct session peak window count,
    since the outcome only changes at those thresholds. The final window functions run over just these few rows.
    """
    over_higher_peaks = "OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        aggregate_sessions(
            events, rule, threshold=("count(*)", "max"), clicks=("count(*)", "sum")
        )
        .groupBy("threshold")
        .agg(*alias_expressions(sessions="count(*)", events="sum(clicks)"))
        .selectExpr(
            "threshold",
            f"coalesce(sum(sessions) {over_higher_peaks}, 0) AS flagged_sessions",
            f"coalesce(sum(events) {over_higher_peaks}, 0) AS flagged_events",
            f"coalesce(sum(sessions) {over_higher_peaks}, 0) / sum(sessions) OVER () AS session_share",
        )
    )
