"""Staging views that give downstream consumers a fixed column list for each curated table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketloom.errors import SchemaMismatchError, UnknownSourceError
from marketloom.functions import identifier
from marketloom.schema import TABLES
from marketloom.sources.catalog import (
    ANALYTICS,
    CURATED,
    describe_tables,
    ensure_namespace,
)


def publish_staging_views(
    spark: SparkSession, names: Iterable[str] = tuple(TABLES)
) -> dict[str, DataFrame]:
    """Create or replace ``analytics.stg_<table>`` over ``curated.<table>`` and return the views by table name.

    Views select only the declared columns, so new source columns are not exposed. If any source table or
    declared column is missing, no view is changed.
    """
    names = list(names)
    for name in names:
        source_table = identifier(CURATED, name)
        if not spark.catalog.tableExists(source_table):
            raise UnknownSourceError(f"No source {name} in {CURATED}")
        source_columns = spark.table(source_table).columns
        if missing := [
            column for column in TABLES[name].columns if column not in source_columns
        ]:
            raise SchemaMismatchError(f"{CURATED}.{name}: missing columns {missing}")
    ensure_namespace(spark, ANALYTICS)
    for name in names:
        spark.sql(
            f"CREATE OR REPLACE VIEW {identifier(ANALYTICS, TABLES[name].view)} AS "
            f"SELECT {', '.join(TABLES[name].columns)} FROM {identifier(CURATED, name)}"
        )
    return staging_views(spark, names)


def staging_views(
    spark: SparkSession, names: Iterable[str] = tuple(TABLES)
) -> dict[str, DataFrame]:
    """Return the published staging views, keyed by table name."""
    return {
        name: spark.table(identifier(ANALYTICS, TABLES[name].view)) for name in names
    }


def describe_staging_views(spark: SparkSession) -> DataFrame:
    """Query each staging view and return its name, comma-separated column list and row count."""
    view_names = [table.view for table in TABLES.values()]
    return describe_tables(spark, ANALYTICS, view_names).withColumnRenamed(
        "table_name", "view_name"
    )
