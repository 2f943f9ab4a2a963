"""Sources for the streaming jobs, and publishers for the click topic.

Every topic is read with the same schema: a unique ``message_offset``, ``arrived_at`` and ``payload`` (the raw text).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from marketloom.schema import CLICK_MESSAGE_SCHEMA
from marketloom.sources.lake import append_files
from marketloom.sources.storage import Location

CLICK_TOPIC = "clickstream-events"
# Reserves the low bits of a message offset for the Kafka partition number.
MAX_KAFKA_PARTITIONS = 2**16


class StreamSource(Protocol):
    """A streaming source that reads at most ``batch_limit`` files or messages per micro-batch."""

    spark: SparkSession
    batch_limit: int | None

    def read_stream(self) -> DataFrame: ...


class Topic(StreamSource, Protocol):
    """A streaming message source that also supports publishing."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``payload`` as a message, blocking until all are delivered."""


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet file source. ``path`` is a single file or a directory, which is listed recursively if ``nested``."""

    spark: SparkSession
    path: str
    schema: str
    batch_limit: int | None = None
    nested: bool = False

    def read(self) -> DataFrame:
        """Read all currently available files as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=self.nested
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", self.nested
        )
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        if not Location(self.spark, self.path).is_file():
            return reader.parquet(self.path)
        # The file stream source requires a directory or a glob, so pass a single file as a glob matching only its name.
        parent_dir, separator, file_name = self.path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")


@dataclass(frozen=True)
class FolderTopic(ParquetFolder):
    """A topic backed by a directory of Parquet message files, for replays and offline use."""

    schema: str = CLICK_MESSAGE_SCHEMA

    def publish(self, messages: DataFrame) -> None:
        Location(self.spark, self.path).make_folder()
        next_offset = (
            self.read().selectExpr("coalesce(max(message_offset) + 1, 0)").first()[0]
        )
        messages_with_offsets = messages.selectExpr(
            f"{next_offset} + monotonically_increasing_id() AS message_offset",
            "current_timestamp() AS arrived_at",
            "payload",
        )
        append_files(messages_with_offsets, self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset. Requires Spark's Kafka connector on the classpath.

    ``arrived_at`` is the processing time of the micro-batch that reads a message. It is checkpointed, so it is stable
    across replays, and it does not decrease when a partition lags. Offsets only order messages within a partition,
    so jobs that select a first or last message order by batch and then by offset. Publishing with ``key_by_session``
    sends all of a session's messages to one partition. ``options`` are passed to the connector.
    """

    spark: SparkSession
    servers: str
    name: str = CLICK_TOPIC
    batch_limit: int | None = None
    key_by_session: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read_stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def records(self, messages: DataFrame) -> DataFrame:
        key_exprs = (
            ["get_json_object(payload, '$.session_id') AS key"]
            if self.key_by_session
            else []
        )
        return messages.selectExpr(*key_exprs, "payload AS value")

    def publish(self, messages: DataFrame) -> None:
        self.records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with offsets that are unique across partitions."""
    return records.selectExpr(
        f"`offset` * {MAX_KAFKA_PARTITIONS} + `partition` AS message_offset",
        "current_timestamp() AS arrived_at",
        "CAST(value AS string) AS payload",
    )
