"""Scratch directories on shared storage for intermediate tables that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketloom.errors import MarketloomError
from marketloom.sources.storage import Location


class ManagedFolder(Location):
    """A new, uniquely named directory under ``parent``. These are the only directories this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise MarketloomError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = ManagedFolder(spark, _shared_root(spark), label)
    scratch_dir.remove_at_exit()
    return scratch_dir.path


@contextmanager
def temporary_workspace(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder under ``spark.checkpoint.dir`` that lasts for the length of a block."""
    scratch_dir = ManagedFolder(spark, _shared_root(spark), label)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


def materialize(df: DataFrame, label: str, workspace: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table, in ``workspace`` if given, and return a scan of it.

    This truncates the lineage without relying on executor storage, enables column pruning downstream,
    and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    scratch_path = (
        ManagedFolder(spark, workspace, label).path
        if workspace
        else scratch_folder(spark, label)
    )
    df.write.parquet(f"{scratch_path}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch_path}/rows")
