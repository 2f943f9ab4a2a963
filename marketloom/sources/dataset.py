"""Access to the directory of landed input tables that all named queries read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloom.schema import (
    CLICK_EVENT_SCHEMA,
    CLICK_MESSAGE_SCHEMA,
    ORDER_EXPORT_SCHEMA,
    TABLES,
)
from marketloom.sources.order_files import deduplicate_by_primary_key, typed_rows


@dataclass(frozen=True)
class Dataset:
    """Parquet tables stored as ``<name>.parquet`` in ``folder``, each a single file or a directory.

    ``raw_<table>`` holds an order file's raw records with their original headers, ``raw_order_changes``
    the daily order exports, ``click_events`` the clickstream events and ``click_messages`` the topic messages.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def lines(self, name: str) -> DataFrame:
        """Read an order file's raw records as strings, using the schema's column names."""
        table = TABLES[name]
        schema = ", ".join(
            ["line_no bigint", *(f"{field.header} string" for field in table.fields)]
        )
        return self._read(f"raw_{name}", schema).toDF("line_no", *table.columns)

    def typed(self, name: str) -> DataFrame:
        """Return all records cast to the schema's data types."""
        return typed_rows(self.lines(name), TABLES[name])

    def keyed(self, name: str) -> DataFrame:
        """Return the first typed record for each non-null primary key."""
        return deduplicate_by_primary_key(self.lines(name), TABLES[name])

    def all_lines(self) -> dict[str, DataFrame]:
        return {name: self.lines(name) for name in TABLES}

    def all_typed(self) -> dict[str, DataFrame]:
        return {name: self.typed(name) for name in TABLES}

    def order_exports(self) -> DataFrame:
        return self._read("raw_order_changes", ORDER_EXPORT_SCHEMA)

    def click_events(self) -> DataFrame:
        return self._read("click_events", CLICK_EVENT_SCHEMA)

    def click_messages(self) -> DataFrame:
        return self._read("click_messages", CLICK_MESSAGE_SCHEMA)

    def land(self, name: str, raw_df: DataFrame) -> None:
        """Write an order file's raw records, overwriting existing data."""
        headers = {field.name: field.header for field in TABLES[name].fields}
        raw_df.withColumnsRenamed(headers).write.parquet(
            self.path(f"raw_{name}"), "overwrite"
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
