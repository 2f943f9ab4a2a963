"""Ordered replay of a stored table through a streaming job, in bounded micro-batches."""

import math
from collections.abc import Callable
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.running import with_quantile_slices
from marketloom.sources.storage import Location
from marketloom.sources.topics import ParquetFolder
from marketloom.streaming.run import StreamRun, StopCondition

Result = TypeVar("Result")

SLICE_BYTES_PER_CORE = 32 * 1024 * 1024
# Each state partition opens and commits a state store per batch; below this input size the overhead is not worth it.
MIN_BYTES_PER_STATE_PARTITION = 4 * 1024 * 1024


def replay(
    backlog: ParquetFolder,
    order_by: str,
    work_dir: str,
    job: Callable[[StreamRun], Result],
    num_slices: int | None = None,
    weight_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> Result:
    """Run ``job`` over all of ``backlog`` in ascending order of the numeric ``order_by``, and return its result.

    A table's files have no guaranteed order, so rows are first range-partitioned into ``num_slices`` equal slices
    under ``work_dir``: by default, enough to keep a batch within ``SLICE_BYTES_PER_CORE``. Each slice is one batch, so
    no rows are late, the watermark evicts state as the replay advances, and an interrupted replay can resume.

    ``weight_fn`` lets consecutive slices share a batch. It receives the rows with their slice number in ``part`` and
    returns one row per ``part`` with the fraction of a batch it uses. ``SLICE_BYTES_PER_CORE`` still applies.
    """
    spark = backlog.spark
    num_cores = backlog.spark.sparkContext.defaultParallelism
    total_bytes = Location(spark, backlog.path).size()
    staging_dir = Location(spark, f"{work_dir}/waiting")
    input_dir = Location(spark, f"{work_dir}/inbox")
    if not input_dir.exists():
        num_slices = num_slices or 1 + math.ceil(
            total_bytes / (num_cores * SLICE_BYTES_PER_CORE)
        )
        df = with_quantile_slices(
            backlog.read().selectExpr("*", f"{order_by} AS _order"),
            "_order",
            "part",
            num_slices,
        )
        df = df.selectExpr(
            "* EXCEPT (_order, part)", "format_string('%09d', int(part)) AS part"
        )
        df.hint("rebalance", "part").write.parquet(
            staging_dir.path, "overwrite", partitionBy="part"
        )
        input_dir.make_folder()

    def publish_slices(slice_names: list[str]) -> None:
        for name in slice_names:
            (staging_dir / name).move_to(input_dir / name.replace("=", "-"))

    source = replace(backlog, path=input_dir.path, batch_limit=None, nested=True)
    num_partitions = min(num_cores, 1 + total_bytes // MIN_BYTES_PER_STATE_PARTITION)
    run = StreamRun(
        source,
        f"{work_dir}/checkpoint",
        StopCondition.CAUGHT_UP,
        state_partitions=num_partitions,
    )
    batches = _group_slices_into_batches(
        spark, staging_dir, num_cores * SLICE_BYTES_PER_CORE, weight_fn
    )
    for slice_names in batches[:-1]:
        publish_slices(slice_names)
        job(run)
    if batches:
        publish_slices(batches[-1])
    elif not input_dir.names():
        # Replay an empty table as one empty batch so that the job still creates its outputs.
        backlog.read().write.parquet(f"{input_dir.path}/empty")
    return job(replace(run, until=StopCondition.DRAINED))


def _group_slices_into_batches(
    spark: SparkSession,
    staging_dir: Location,
    max_batch_bytes: int,
    weight_fn: Callable[[DataFrame], DataFrame] | None,
) -> list[list[str]]:
    """Return the names of the staged slices in order, grouped by micro-batch."""
    slice_names = staging_dir.folder_names()
    if not weight_fn or len(slice_names) < 2:
        return [[name] for name in slice_names]
    weights = dict(weight_fn(spark.read.parquet(staging_dir.path)).collect())
    batches, remaining_capacity = [], 0
    for name in slice_names:
        weight = max(
            weights.get(int(name.removeprefix("part=")), 0),
            (staging_dir / name).size() / max_batch_bytes,
        )
        if weight > remaining_capacity:
            batches.append([])
            remaining_capacity = 1
        batches[-1].append(name)
        remaining_capacity -= weight
    return batches
