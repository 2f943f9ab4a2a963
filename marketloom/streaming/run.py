"""Streaming job execution: source, checkpoint location and stop condition."""

import json
import threading
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketloom.session import configured
from marketloom.sources.storage import Location
from marketloom.sources.topics import StreamSource

POLL_SECONDS = 5
# A window is emitted in the micro-batch after the one that closes it, which may be a no-data batch. Jobs that emit
# as data arrives can disable no-data batches: they would only evict state, which the next batch with data also does.
EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
NO_EMPTY_BATCHES = dict.fromkeys(EMPTY_BATCHES, "false")
# Spark's default state store keeps all state on the heap. These settings apply unless the session overrides them.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Later than any timestamp with a four-digit year.
_MAX_TIMESTAMP = "timestamp_seconds(300000000000)"
# A query copies the session configuration at startup, so jobs in other threads must not modify it concurrently.
_QUERY_START_LOCK = threading.Lock()


class StopCondition(Enum):
    """Determines when a streaming run terminates."""

    STOPPED = "stopped"
    """Run until explicitly stopped."""

    CAUGHT_UP = "caught-up"
    """Process all available data and keep open windows in state for the next run."""

    DRAINED = "drained"
    """Process all available data and close every window. Any further data read with this checkpoint is late."""


@dataclass(frozen=True)
class StreamRun:
    """The source, checkpoint directory and run settings of a streaming job.

    ``interval`` is the trigger interval of a live run. ``state_partitions`` overrides the session's
    shuffle partition count and cannot be changed after the checkpoint's first batch.
    """

    source: StreamSource
    checkpoint: str
    until: StopCondition = StopCondition.STOPPED
    interval: str = "5 seconds"
    state_partitions: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def read(self) -> DataFrame:
        return self.source.read_stream()

    def with_watermark(
        self, df: DataFrame, time_column: str, delay_seconds: int
    ) -> DataFrame:
        """Apply ``withWatermark`` for a job that emits windows when they close. Call it just before grouping.

        Spark only advances the watermark when a later row arrives, so the final windows of a bounded input
        would never close. A drained run therefore injects a sentinel row with the maximum timestamp, which
        advances the watermark and is then filtered out.
        """
        # The existence of this directory also tells ``execute`` that the job has windows to drain.
        self._end_folder().make_folder()
        sentinel = self.spark.readStream.text(self._end_folder().path).selectExpr(
            f"{_MAX_TIMESTAMP} AS {time_column}"
        )
        return (
            df.unionByName(sentinel, allowMissingColumns=True)
            .withWatermark(time_column, f"{delay_seconds} seconds")
            .filter(f"{time_column} < {_MAX_TIMESTAMP}")
        )

    def watermark_millis(self, query_name: str, batch_id: int) -> int:
        """Return the watermark Spark wrote to the offset log before running a batch. Newer rows are never dropped."""
        log_entry = Location(
            self.spark, f"{self.checkpoint}/{query_name}/offsets/{batch_id}"
        ).read_bytes()
        return json.loads(log_entry.splitlines()[1])["batchWatermarkMs"]

    def last_watermark_millis(self, query_name: str) -> int:
        """Return the watermark of the latest batch, or 0 if no batch has run."""
        log_files = Location(
            self.spark, f"{self.checkpoint}/{query_name}/offsets"
        ).names()
        batch_ids = [int(name) for name in log_files if name.isdigit()]
        return self.watermark_millis(query_name, max(batch_ids)) if batch_ids else 0

    def execute(
        self,
        outputs: Mapping[str, DataStreamWriter],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run the named outputs as concurrent queries until the stop condition is met or one fails."""
        state_store_settings = {
            name: self.spark.conf.get(name, value)
            for name, value in ROCKSDB_STATE_SETTINGS.items()
        }
        settings = {**state_store_settings, **EMPTY_BATCHES, **(settings or {})}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if self.until is StopCondition.DRAINED and self._end_folder().exists():
            if self.source.batch_limit:
                self._execute(outputs, settings | NO_EMPTY_BATCHES)
            self.spark.sql("SELECT 'end'").write.mode("append").text(
                self._end_folder().path
            )
        self._execute(outputs, settings)

    def _execute(
        self, outputs: Mapping[str, DataStreamWriter], settings: Mapping[str, str]
    ) -> None:
        is_live = self.until is StopCondition.STOPPED
        trigger = (
            {"processingTime": self.interval} if is_live else {"availableNow": True}
        )
        queries = []
        try:
            with _QUERY_START_LOCK, configured(self.spark, settings):
                for name, writer in outputs.items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=f"{self.checkpoint}/{name}"
                        )
                    )
            _await_all(queries)
        finally:
            for query in queries:
                query.stop()

    def _end_folder(self) -> Location:
        return Location(self.spark, f"{self.checkpoint}/end_of_input")


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising the first failure."""
    while queries:
        queries = [
            query for query in queries if not query.awaitTermination(POLL_SECONDS)
        ]
