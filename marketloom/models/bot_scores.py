"""Continuous per-session bot scores, trained on labels from the fixed count rule. Scores may disagree with the rule."""

from pyspark.sql import DataFrame

from marketloom.clickstream.sessions import (
    EVENT_TYPE_BY_COUNT_COLUMN,
    deduplicate_events,
    aggregate_sessions,
)
from marketloom.clickstream.summaries import DEFAULT_RULE, BotRule
from marketloom.functions import alias_expressions
from marketloom.functions.times import MICROS_PER_SECOND
from marketloom.models.classifier import fit_and_score, with_features
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize

ORIGIN_TYPES = ("address", "agent")

BOT_FEATURES = {
    "length": "ln(event_count)",
    "pace": f"IF(event_count > 1, log1p((last_micros - first_micros) / {MICROS_PER_SECOND} / (event_count - 1)), 0)",
    "single_event": "event_count = 1",
    "signed_in": "signed_in / event_count",
    **{name: f"{name} / event_count" for name in EVENT_TYPE_BY_COUNT_COLUMN},
    **{
        f"changes_{origin}": f"least_{origin} <> greatest_{origin}"
        for origin in ORIGIN_TYPES
    },
    **{f"{origin}_record": f"{origin}_bot_share" for origin in ORIGIN_TYPES},
}


def score_session_anomalies(
    events: DataFrame, rule: BotRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per session with its event count, rule-based ``bot_like`` flag and ``bot_score`` from 0 to 1.

    The rule's flags serve as noisy labels. Window counts are excluded from the features; the model uses time between
    events, event mix, IP address or user agent changes, and how often the rule flagged *other* sessions from the same
    address and agent. A slow crawler from a known origin therefore scores high even though the rule misses it, and
    a fast human user scores low even though the rule flags them.
    """
    clicks = deduplicate_events(
        events,
        "session_id",
        "event_time",
        "event_type",
        "customer_id IS NOT NULL AS has_account",
        "IF(ip_address IS NULL, NULL, xxhash64(ip_address)) AS address",
        "IF(user_agent IS NULL, NULL, xxhash64(user_agent)) AS agent",
    )
    aggregations = {
        "event_count": ("count(*)", "sum"),
        "first_micros": ("min(unix_micros(event_time))", "min"),
        "last_micros": ("max(unix_micros(event_time))", "max"),
        "signed_in": ("count_if(has_account)", "sum"),
        **{
            name: (f"count_if(event_type = '{event_type}')", "sum")
            for name, event_type in EVENT_TYPE_BY_COUNT_COLUMN.items()
        },
        **{f"least_{origin}": (f"min({origin})", "min") for origin in ORIGIN_TYPES},
        **{f"greatest_{origin}": (f"max({origin})", "max") for origin in ORIGIN_TYPES},
    }
    enriched = sessions = materialize(
        aggregate_sessions(clicks, rule, **aggregations), "sessions"
    )
    for origin in ORIGIN_TYPES:
        origin_stats = sessions.groupBy(f"least_{origin}").agg(
            *alias_expressions(seen="count(*)", flagged="count_if(bot_like)")
        )
        enriched = lookup(enriched, origin_stats, f"least_{origin}").selectExpr(
            *enriched.columns,
            f"coalesce((flagged - CAST(bot_like AS int)) / seen, 0) AS {origin}_bot_share",
        )
    features_df = with_features(materialize(enriched, "features"), BOT_FEATURES)
    return fit_and_score(
        features_df, features_df, "bot_like", "bot_score", penalty=0.01
    ).select(
        "session_id",
        "event_count",
        "address_bot_share",
        "agent_bot_share",
        "bot_like",
        "bot_score",
    )
