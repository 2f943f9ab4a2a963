"""Catalog namespaces that expose the data to Spark SQL.

``raw`` maps to the source database, ``curated`` maps to the lake's bronze layer, and ``analytics`` holds
the staging views and warehouse tables.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketloom.errors import MarketloomError, UnknownSourceError
from marketloom.functions import identifier, literal
from marketloom.operators.reports import report_rows, union_all
from marketloom.session import in_parallel
from marketloom.sources.database import Database
from marketloom.sources.lake import Lake
from marketloom.sources.storage import Location

RAW = "raw"
CURATED = "curated"
ANALYTICS = "analytics"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {identifier(namespace)}")


def register_lake(lake: Lake, namespace: str = CURATED) -> list[str]:
    """Register each directory in ``lake`` as an external table, inferring the schema from its files.

    Existing external tables are recreated to pick up new files and columns. Returns the table names.
    """
    spark = lake.spark

    def register_table(name: str) -> None:
        table = identifier(namespace, name)
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise MarketloomError(
                    f"{table} exists and is not an external table; it is left as it is"
                )
            spark.sql(f"DROP TABLE {table}")
        location = Location(spark, lake.path(name))
        spark.sql(
            f"CREATE TABLE {table} USING parquet LOCATION {literal(location.uri())}"
        )
        if any("=" in partition for partition in location.folder_names()):
            spark.catalog.recoverPartitions(table)

    if not (table_names := lake.table_names()):
        raise UnknownSourceError(f"{lake.root} holds no table folders")
    ensure_namespace(spark, namespace)
    in_parallel(spark, register_table, table_names)
    return table_names


def register_database(database: Database, namespace: str = RAW) -> list[str]:
    """Register each table in ``database`` as a view that queries it directly. Returns the table names.

    Views store only table and column names, so a new session must supply the credentials again by calling
    ``database.attach()``.
    """
    spark = database.spark
    if not (sources := database.attach()):
        raise UnknownSourceError("The database holds no tables")
    ensure_namespace(spark, namespace)
    for name, source in sources.items():
        columns = (
            f"{identifier(column)} AS {identifier(column.lower())}"
            for column in spark.table(source).columns
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {identifier(namespace, name)} AS SELECT {', '.join(columns)} FROM {source}"
        )
    return sorted(sources)


def publish_table(
    df: DataFrame, name: str, root: str, namespace: str = ANALYTICS
) -> DataFrame:
    """Write ``df`` to ``<root>/<name>`` as the table ``namespace.name``, overwriting existing data."""
    spark = df.sparkSession
    table = identifier(namespace, name)
    ensure_namespace(spark, namespace)
    location = Location(spark, Lake(spark, root).path(name))
    df.write.saveAsTable(table, format="parquet", mode="overwrite", path=location.uri())
    return spark.table(table)


def query_sources(spark: SparkSession, sql: str, namespace: str = CURATED) -> DataFrame:
    """Run a SQL query, resolving unqualified table names against ``namespace``."""
    ensure_namespace(spark, namespace)
    previous_namespace = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        return spark.sql(sql)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        raise UnknownSourceError(
            f"No source {error.getMessageParameters()['relationName']} in {namespace}"
        ) from error
    finally:
        spark.catalog.setCurrentDatabase(previous_namespace)


def describe_tables(
    spark: SparkSession, namespace: str, table_names: list[str]
) -> DataFrame:
    """Return the name, comma-separated column list and row count of each table or view."""
    tables = {name: spark.table(identifier(namespace, name)) for name in table_names}
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{literal(','.join(df.columns))} AS column_list",
            "count(*) AS row_count",
        )
        for name, df in tables.items()
    )


def describe_columns(
    spark: SparkSession, namespace: str, table_names: list[str]
) -> DataFrame:
    """Return the position, data type and non-null count of each column in the given tables."""

    def describe_table_columns(name: str) -> DataFrame:
        df = spark.table(identifier(namespace, name))
        report_exprs = [
            {
                "table_name": literal(name),
                "column_name": literal(column),
                "position": str(position),
                "data_type": literal(data_type),
                "filled_rows": f"count({identifier(column)})",
            }
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return report_rows(df, report_exprs)

    return union_all(map(describe_table_columns, table_names))
