"""Running event counts per session and window, for jobs that act before a window closes."""

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.sources.keyed_table import KeyedTable
from marketloom.streaming.run import StreamRun
from marketloom.streaming.sinks import BATCH_ID_COLUMN

WINDOW_KEY = ["window_no", "session_id"]


def open_window_counts(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, f"{run.checkpoint}/window_counts", WINDOW_KEY)


def update_window_counts(
    table: KeyedTable, clicks: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert a micro-batch's counts and return its windows with previous (``earlier``) and current (``events``) counts.

    Counts are stored in a table rather than in streaming state, so there is no watermark and late events always count.
    The table is ordered by window, and only the batch's windows are read. Replaying a batch is idempotent.
    """
    counts = (
        clicks.groupBy(*WINDOW_KEY)
        .agg(*alias_expressions(added="count(*)"))
        .selectExpr("*", "0L AS earlier")
    )
    if table.exists():
        previous_count_expr = (
            f"IF({BATCH_ID_COLUMN} = {batch_id}, earlier, events) AS earlier"
        )
        counts = counts.drop("earlier").join(
            table.read_near(clicks).selectExpr(*WINDOW_KEY, previous_count_expr),
            WINDOW_KEY,
            "left",
        )
    counts = counts.fillna(0, "earlier")
    return table.upsert(
        counts.selectExpr(
            *WINDOW_KEY,
            "earlier",
            "earlier + added AS events",
            f"{batch_id}L AS {BATCH_ID_COLUMN}",
        )
    )
