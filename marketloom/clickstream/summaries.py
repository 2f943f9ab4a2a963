"""Per-session tumbling-window summaries and a bot detection rule, shared by batch and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import literal, alias_expressions
from marketloom.functions.times import window_number

# Possible values of a summary's status column.
SUSPICIOUS = "SUSPICIOUS (bot-like)"
NORMAL = "normal"
SUMMARY_SCHEMA = (
    "session_id string, event_count bigint, event_types array<string>, status string"
)


@dataclass(frozen=True)
class BotRule:
    """Flags a session with more than ``threshold`` events in an epoch-aligned window of ``seconds`` as bot-like."""

    threshold: int = 5
    seconds: int = 30

    def window(self, time_col: str) -> Column:
        return F.window(time_col, f"{self.seconds} seconds")

    def window_number(self, time_col: str) -> str:
        return window_number(time_col, self.seconds)

    def is_exceeded(self, count_expr: str) -> str:
        return f"{count_expr} > {self.threshold}"


DEFAULT_RULE = BotRule()


def status(bot_condition: str) -> str:
    """Return a SQL expression that maps ``bot_condition`` to a status label."""
    return f"IF({bot_condition}, {literal(SUSPICIOUS)}, {literal(NORMAL)})"


def summarise_windows(
    clicks: DataFrame,
    time_col: str,
    order_by: Sequence[str],
    rule: BotRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the event count, event types sorted by ``order_by``, and status per session and non-empty window.

    Duplicate rows are counted, and each window is evaluated independently. The shuffle key includes the
    window, which limits skew: a scraper's session is split into one group per window, and each group
    collects only the events listed in its output row.
    """
    return (
        clicks.groupBy("session_id", rule.window(time_col))
        .agg(
            *alias_expressions(
                events=f"collect_list(struct({', '.join(order_by)}, event_type))"
            )
        )
        .selectExpr(
            "session_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "CAST(size(events) AS bigint) AS event_count",
            "sort_array(events).event_type AS event_types",
            f"{status(rule.is_exceeded('size(events)'))} AS status",
        )
    )


def encode_summaries(summaries: DataFrame) -> DataFrame:
    """Serialise each summary to a JSON ``summary`` column, keeping the session id and window bounds."""
    summary_expr = (
        "to_json(struct(session_id, event_count, event_types, status)) AS summary"
    )
    return summaries.selectExpr(
        "session_id", "window_start", "window_end", summary_expr
    )


def decode_summaries(encoded: DataFrame) -> DataFrame:
    """Deserialise the output of ``encode_summaries``."""
    return encoded.selectExpr(
        "window_start",
        "window_end",
        f"inline(array(from_json(summary, '{SUMMARY_SCHEMA}')))",
    )


def flatten_summaries(summaries: DataFrame) -> DataFrame:
    """Flatten summaries into report rows with comma-separated event types."""
    event_types_expr = "array_join(event_types, ',') AS event_types"
    return summaries.selectExpr(
        "session_id",
        "window_start",
        "window_end",
        "event_count",
        event_types_expr,
        "status",
    )
