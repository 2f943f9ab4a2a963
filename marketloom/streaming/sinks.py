"""Streaming sinks. Both Parquet sinks provide exactly-once output, even when a micro-batch is replayed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

BATCH_ID_COLUMN = "batch_id"


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a batch for the duration of a ``with`` block so that multiple actions compute it only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def print_lines(lines: DataFrame) -> None:
    """Print a single-column DataFrame for monitoring, fetching one partition at a time to the driver."""
    for (line,) in lines.toLocalIterator():
        print(line)


def to_folder(df: DataFrame, folder: str, *partition_by: str) -> DataStreamWriter:
    """Append to a Parquet directory using Spark's file sink, whose metadata log hides files from failed batches."""
    writer = df.writeStream.format("parquet").option("path", folder)
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_batch_folder(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, which is overwritten on replay."""
    df.write.parquet(f"{folder}/{BATCH_ID_COLUMN}={batch_id}", "overwrite")


def to_batch_folders(
    df: DataFrame, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Append ``transform(batch)`` to a Parquet directory, for final steps that streaming DataFrames do not support."""
    return df.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch_folder(transform(batch), folder, batch_id)
    )


def read_batch_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read all batches written by ``write_batch_folder``."""
    return spark.read.parquet(folder).drop(BATCH_ID_COLUMN)
