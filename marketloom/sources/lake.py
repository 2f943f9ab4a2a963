"""A data lake layer with one Parquet directory per table under a common root."""

import secrets
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.errors import MarketloomError
from marketloom.functions import identifier
from marketloom.operators.reports import count_table_rows
from marketloom.schema import TABLES
from marketloom.session import configured, in_parallel
from marketloom.sources.storage import Location

# Only Spark's V2 Parquet source can compute counts from file footers, so exclude Parquet from the V1 list.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def append_files(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append ``df`` to a Parquet directory.

    Hadoop commits all completed task output under the job's attempt ID, including output left by a
    killed job. A random attempt ID prevents that stale output from being committed.
    """
    write_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    df.write.options(**write_options).parquet(path, "append", partitionBy=partition_by)


class TableStore(Protocol):
    """Storage interface that batch jobs use to access the order tables in a lake layer or database."""

    def table_names(self) -> list[str]:
        """Return the table names in sorted order."""

    def read(self, name: str) -> DataFrame:
        """Read a full table."""

    def read_beyond(self, name: str, position: str, watermark: int) -> DataFrame:
        """Read rows whose integer ``position`` column exceeds ``watermark``, pushing the filter down to the source."""

    def count_rows(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each given table without fetching its rows."""

    def replace_order_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the contents of all order tables."""


@dataclass(frozen=True)
class Lake:
    """A table store backed by the Parquet directories directly under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        if not name.strip(".") or "/" in name:
            raise MarketloomError(f"{name!r} is not a table name")
        return f"{self.root}/{name}"

    def table_names(self) -> list[str]:
        return Location(self.spark, self.root).folder_names()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_beyond(self, name: str, position: str, watermark: int) -> DataFrame:
        return self.read(name).filter(f"{identifier(position)} > {watermark:d}")

    def count_rows(self, names: Iterable[str]) -> dict[str, int]:
        with configured(self.spark, _COUNT_FROM_FOOTERS):
            tables = {
                name: self.spark.read.schema(StructType()).parquet(self.path(name))
                for name in names
            }
            return dict(count_table_rows(self.spark, {"row_count": tables}).collect())

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a scan of the written files."""
        df.write.parquet(self.path(name), "overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_order_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite all order tables in parallel. The lake enforces no foreign keys, so load order doesn't matter."""
        in_parallel(self.spark, lambda name: self.write(name, tables[name]), TABLES)
