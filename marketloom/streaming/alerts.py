"""Low-latency bot alerts, emitted without waiting for the window to close."""

from pyspark.sql import DataFrame

from marketloom.clickstream.messages import parse_valid_clicks
from marketloom.clickstream.summaries import DEFAULT_RULE, BotRule
from marketloom.operators.ranking import first_per_key, top_per_key
from marketloom.sources.keyed_table import KeyedTable
from marketloom.streaming.run import StreamRun
from marketloom.streaming.sinks import BATCH_ID_COLUMN, cached, write_batch_folder
from marketloom.streaming.window_counts import (
    WINDOW_KEY,
    update_window_counts,
    open_window_counts,
)


def raise_bot_alerts(run: StreamRun, folder: str, rule: BotRule = DEFAULT_RULE) -> None:
    """Append one alert per session, in the micro-batch containing the first message to exceed the threshold.

    Messages are counted in batch order and then by offset, regardless of the age of their window. Only the first
    ``threshold + 1`` messages per window in a batch can trigger an alert, so they are selected before the shuffle
    to keep a hot key from overloading a single task.
    """
    alerted_sessions = KeyedTable(
        run.spark, f"{run.checkpoint}/alerted", ["session_id"]
    )
    window_counts = open_window_counts(run)
    trigger_count = rule.threshold + 1
    alert_columns = [
        "session_id",
        "message_offset",
        "alerted_at",
        "customer_id",
        "ip_address",
    ]

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            candidates = top_per_key(
                batch, WINDOW_KEY, "message_offset", trigger_count, "place"
            )
            with_counts = candidates.join(
                update_window_counts(window_counts, batch, batch_id), WINDOW_KEY
            )
            alerts = first_per_key(
                with_counts.filter(f"earlier + place = {trigger_count}"),
                ["session_id"],
                "message_offset",
            )
            if alerted_sessions.exists():
                alerts = alerts.join(
                    alerted_sessions.read_near(batch).filter(
                        f"{BATCH_ID_COLUMN} < {batch_id}"
                    ),
                    "session_id",
                    "left_anti",
                )
            new_alerts = alerted_sessions.upsert(
                alerts.selectExpr(*alert_columns, f"{batch_id}L AS {BATCH_ID_COLUMN}")
            )
        write_batch_folder(new_alerts.drop(BATCH_ID_COLUMN), folder, batch_id)

    clicks = parse_valid_clicks(run.read()).withColumnRenamed(
        "arrived_at", "alerted_at"
    )
    clicks = clicks.selectExpr(
        *alert_columns, f"{rule.window_number('alerted_at')} AS window_no"
    )
    run.execute({"alerts": clicks.writeStream.foreachBatch(write_alerts)})
