"""Streaming session summaries, running totals and gap-based sessionization."""

from functools import partial
from time import sleep, time_ns

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, session_window, window

from marketloom.clickstream.messages import (
    REQUIRED_KEYS,
    decode_messages,
    find_invalid_messages,
    parse_valid_clicks,
)
from marketloom.clickstream.summaries import (
    DEFAULT_RULE,
    BotRule,
    encode_summaries,
    status,
    summarise_windows,
)
from marketloom.functions import alias_expressions
from marketloom.functions.times import HOUR, MICROS_PER_SECOND, MINUTE
from marketloom.sources.keyed_table import KeyedTable
from marketloom.streaming.late_rows import CorrectedTable, execute_keeping_input
from marketloom.streaming.run import StreamRun, StopCondition
from marketloom.streaming.sinks import (
    BATCH_ID_COLUMN,
    cached,
    print_lines,
    read_batch_folders,
    to_folder,
    write_batch_folder,
)
from marketloom.streaming.window_counts import update_window_counts, open_window_counts

# Watermark delays for out-of-order arrival times and for clicks that are stored out of order.
# Rows that exceed the delay are not lost; see ``late_rows``.
ARRIVAL_SKEW_SECONDS = 10
STORAGE_DELAY_SECONDS = 48 * HOUR

_SESSION_WINDOW_AGGREGATES = {
    "started_at": "min(event_time)",
    "ended_at": "max(event_time)",
    "event_count": "count(*)",
    "has_checkout": "bool_or(is_checkout)",
}


def summarise_by_arrival(
    run: StreamRun,
    folder: str,
    quarantine: str | None = None,
    rule: BotRule = DEFAULT_RULE,
    delay_seconds: int = ARRIVAL_SKEW_SECONDS,
    console: bool = False,
) -> CorrectedTable:
    """Emit exactly one JSON summary per session and arrival-time window when the window closes.

    Summaries are written to ``folder``, and also printed if ``console`` is set. Invalid messages are written to
    ``quarantine``; if it is not set, the first invalid message fails the job. Returns the summary table.
    """
    decoded = decode_messages(run.read(), REQUIRED_KEYS, strict=not quarantine)
    return _summarise_sessions(
        run,
        decoded,
        "arrived_at",
        ["message_offset"],
        folder,
        quarantine,
        rule,
        delay_seconds,
        console,
    )


def summarise_by_wall_clock(
    run: StreamRun,
    folder: str,
    quarantine: str | None = None,
    rule: BotRule = DEFAULT_RULE,
    console: bool = False,
) -> None:
    """Like ``summarise_by_arrival``, but by processing time, so no rows are late and replays are not deterministic.

    Each message gets the timestamp of the micro-batch that reads it. Live runs add a heartbeat row to every batch
    to close windows on time even when the topic is idle, so live and bounded runs cannot share a checkpoint.
    When processing a backlog, set a batch limit on the source, or the entire backlog falls into one window.
    """
    messages = run.read()
    clicks = decode_messages(messages, REQUIRED_KEYS, strict=not quarantine)
    if quarantine:
        clicks = clicks.filter("reason IS NULL")
    clicks = clicks.select("message_offset", *REQUIRED_KEYS)
    if run.until is StopCondition.STOPPED:
        heartbeat = (
            run.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        clicks = clicks.unionByName(heartbeat.select(), allowMissingColumns=True)
    watermarked = run.with_watermark(
        clicks.selectExpr("*", "current_timestamp() AS read_at"), "read_at", 0
    )
    # Filter out heartbeats on an aggregated column; a filter on the session ID would be pushed below the watermark.
    summaries = summarise_windows(
        watermarked, "read_at", ["message_offset"], rule
    ).filter("event_types[0] IS NOT NULL")
    outputs = {
        "summaries": encode_summaries(summaries).writeStream.foreachBatch(
            partial(_write_summary_batch, folder, console)
        )
    }
    if quarantine:
        outputs["quarantine"] = to_folder(find_invalid_messages(messages), quarantine)
    run.execute(outputs)


def await_next_window(run: StreamRun, rule: BotRule = DEFAULT_RULE) -> None:
    """Wait for the window in which ``summarise_by_wall_clock`` last read a click to end, if it has not already."""
    window_number = run.last_watermark_millis("summaries") // (1_000 * rule.seconds)
    sleep(max(0, (window_number + 1) * rule.seconds - time_ns() / 1e9))


def summarise_by_event_time(
    run: StreamRun,
    folder: str,
    set_aside: str,
    rule: BotRule = DEFAULT_RULE,
    tolerance_seconds: int = 10 * MINUTE,
    delay_seconds: int = ARRIVAL_SKEW_SECONDS,
    console: bool = False,
) -> CorrectedTable:
    """Emit exactly one JSON summary per session and event-time window when the window closes.

    A message is accepted if its event time is within ``tolerance_seconds`` of its arrival time. The rest are
    quarantined in ``set_aside`` as invalid, ``untimed``, ``late`` or ``future``. This depends only on the message, not
    on batch boundaries. The watermark delay includes twice the tolerance so that it covers all accepted messages.
    """
    lag_expr = "unix_micros(arrived_at) - unix_micros(event_time)"
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    reason_expr = f"""CASE WHEN reason IS NOT NULL THEN reason
                      WHEN event_time IS NULL THEN 'untimed'
                      WHEN {lag_expr} > {tolerance_micros} THEN 'late'
                      WHEN {lag_expr} < -{tolerance_micros} THEN 'future' END"""
    decoded = decode_messages(run.read(), ["timestamp"]).withColumn(
        "reason", expr(reason_expr)
    )
    order_by = ["moment", "message_offset"]
    watermark_delay = 2 * tolerance_seconds + delay_seconds
    return _summarise_sessions(
        run,
        decoded,
        "event_time",
        order_by,
        folder,
        set_aside,
        rule,
        watermark_delay,
        console,
    )


def _summarise_sessions(
    run: StreamRun,
    messages: DataFrame,
    time_column: str,
    order_by: list[str],
    folder: str,
    set_aside: str | None,
    rule: BotRule,
    delay_seconds: int,
    console: bool,
) -> CorrectedTable:
    """Summarise ``messages``. If ``set_aside`` is given, rows with a non-null ``reason`` are quarantined there."""
    rejection_expr = (
        "IF(reason IS NULL, NULL, struct(message_offset, arrived_at, payload, reason))"
    )
    input_rows = messages.selectExpr(
        "*", f"{rejection_expr if set_aside else 'string(NULL)'} AS rejection"
    ).selectExpr(
        "session_id",
        "message_offset",
        "event_type",
        f"IF(rejection IS NULL, {time_column}, NULL) AS moment",
        "rejection",
    )

    def summarise(clicks: DataFrame) -> DataFrame:
        return encode_summaries(summarise_windows(clicks, "moment", order_by, rule))

    def write_results(
        summaries: DataFrame, batch_input: DataFrame, batch_id: int
    ) -> None:
        _write_summary_batch(folder, console, summaries, batch_id)
        if set_aside:
            write_batch_folder(
                batch_input.filter("rejection IS NOT NULL").select("rejection.*"),
                set_aside,
                batch_id,
            )

    def with_window_start(clicks: DataFrame) -> DataFrame:
        return clicks.withColumn("window_start", rule.window("moment").start)

    window_summaries = summarise(
        run.with_watermark(
            input_rows.filter("rejection IS NULL"), "moment", delay_seconds
        )
    )
    execute_keeping_input(run, window_summaries, input_rows, "moment", write_results)
    read_emitted = partial(read_batch_folders, run.spark, folder)
    return CorrectedTable(
        run, read_emitted, summarise, ["session_id", "window_start"], with_window_start
    )


def _write_summary_batch(
    folder: str, console: bool, summaries: DataFrame, batch_id: int
) -> None:
    write_batch_folder(summaries, folder, batch_id)
    if console:
        print_lines(
            summaries.sparkSession.read.parquet(
                f"{folder}/{BATCH_ID_COLUMN}={batch_id}"
            ).select("summary")
        )


def track_session_status(
    run: StreamRun, root: str, rule: BotRule = DEFAULT_RULE
) -> KeyedTable:
    """Upsert each session's running totals and bot status into the table at ``root``, and return the table.

    Each micro-batch updates only the sessions it contains. Rows record the last ``batch_id`` applied to them, so
    replaying a batch is idempotent. There is no watermark, so late messages are always counted.
    """
    sessions = KeyedTable(run.spark, root, ("session_id",))
    window_counts = open_window_counts(run)

    def upsert_session_totals(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            updated_counts = update_window_counts(window_counts, batch, batch_id)
            newly_flagged = updated_counts.filter(
                f"{rule.is_exceeded('events')} AND NOT {rule.is_exceeded('earlier')}"
            )
            partial_totals = batch.selectExpr(
                "session_id",
                "1L AS event_count",
                "arrived_at AS first_arrival",
                "arrived_at AS last_arrival",
                "event_type AS last_event_type",
                "message_offset",
                f"{batch_id}L AS {BATCH_ID_COLUMN}",
            ).unionByName(
                newly_flagged.selectExpr("session_id", "1L AS flagged_windows"),
                allowMissingColumns=True,
            )
            if sessions.exists():
                partial_totals = partial_totals.unionByName(
                    sessions.read_near(batch), allowMissingColumns=True
                )
            sessions.upsert(_compute_updated_totals(partial_totals, batch_id))

    clicks = parse_valid_clicks(run.read()).selectExpr(
        "session_id",
        "message_offset",
        "arrived_at",
        "event_type",
        f"{rule.window_number('arrived_at')} AS window_no",
    )
    run.execute({"status": clicks.writeStream.foreachBatch(upsert_session_totals)})
    return sessions


def _compute_updated_totals(partial_totals: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate messages, newly flagged windows and stored totals for sessions with messages not yet applied."""
    return (
        partial_totals.groupBy("session_id")
        .agg(
            *alias_expressions(
                event_count="sum(event_count)",
                first_arrival="min(first_arrival)",
                last_arrival="max(last_arrival)",
                last_event_type=f"max_by(last_event_type, struct({BATCH_ID_COLUMN}, message_offset))",
                flagged_windows="coalesce(sum(flagged_windows), 0)",
                status=status("sum(flagged_windows) > 0"),
                changed=f"count(message_offset) > 0 AND count_if(message_offset IS NULL AND {BATCH_ID_COLUMN} = {batch_id}) = 0",
            )
        )
        .filter("changed")
        .selectExpr("* EXCEPT (changed)", f"{batch_id}L AS {BATCH_ID_COLUMN}")
    )


def close_idle_sessions(
    run: StreamRun,
    folder: str,
    gap_seconds: int = 30 * MINUTE,
    delay_seconds: int = STORAGE_DELAY_SECONDS,
) -> CorrectedTable:
    """Sessionize a stream of click records, appending each session window after ``gap_seconds`` of inactivity.

    A gap of exactly ``gap_seconds`` continues the window. A late click extends or merges windows by its event time:
    before they are emitted if it is within the watermark delay, and always in the returned table. Windows are merged
    before the shuffle, which reduces a hot key such as a scraper's session to a few rows.
    """
    clicks = run.read().selectExpr(
        "session_id", "event_time", "event_type = 'checkout' AS is_checkout"
    )
    session_windows = (
        run.with_watermark(clicks, "event_time", delay_seconds)
        .groupBy("session_id", session_window("event_time", f"{gap_seconds} seconds"))
        .agg(*alias_expressions(**_SESSION_WINDOW_AGGREGATES))
        .drop("session_window")
    )

    def write_results(
        closed_windows: DataFrame, _clicks: DataFrame, batch_id: int
    ) -> None:
        write_batch_folder(closed_windows, folder, batch_id)

    local_merge_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    execute_keeping_input(
        run,
        session_windows,
        clicks,
        "event_time",
        write_results,
        settings=local_merge_settings,
    )
    read_emitted = partial(read_batch_folders, run.spark, folder)
    return CorrectedTable(
        run, read_emitted, partial(_sessionize_clicks, gap_seconds), ["session_id"]
    )


def _sessionize_clicks(gap_seconds: int, clicks: DataFrame) -> DataFrame:
    """Sessionize a batch of clicks, pre-aggregating in tumbling windows of ``gap_seconds`` before the shuffle."""
    over_clause = "OVER (PARTITION BY session_id ORDER BY started_at)"
    gap_expr = f"unix_micros(started_at) - unix_micros(lag(ended_at) {over_clause})"
    return (
        clicks.groupBy("session_id", window("event_time", f"{gap_seconds} seconds"))
        .agg(*alias_expressions(**_SESSION_WINDOW_AGGREGATES))
        .selectExpr("*", f"{gap_expr} > {gap_seconds * MICROS_PER_SECOND} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) {over_clause} AS stretch")
        .groupBy("session_id", "stretch")
        .agg(
            *alias_expressions(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                event_count="sum(event_count)",
                has_checkout="bool_or(has_checkout)",
            )
        )
        .drop("stretch")
    )
