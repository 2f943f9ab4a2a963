"""End-to-end batch pipeline."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions import literal, alias_expressions
from marketloom.operators.reports import materialize_report
from marketloom.plans.extract import bronze_layer, extract_tables
from marketloom.plans.load import load_files
from marketloom.plans.staging import publish_staging_views
from marketloom.quality.data_tests import run_tests
from marketloom.sources.catalog import register_lake
from marketloom.sources.lake import Lake, TableStore


def refresh(
    spark: SparkSession, files: str, source: TableStore, lake_root: str
) -> DataFrame:
    """Load the ``files`` directory into ``source``, extract it to the lake, then catalog, stage and test it.

    Each stage reads the previous stage's output and overwrites its own, so a failure stops the run and
    a retry needs no cleanup. Invalid lines are written to ``<lake_root>/quarantine``. Returns one row per
    table with its row count in each layer and the number of data tests run and failed.
    """
    bronze = bronze_layer(spark, lake_root)
    load_report_df = load_files(
        spark, files, source, Lake(spark, f"{lake_root}/quarantine")
    )
    bronze_tables = extract_tables(source.read, bronze)
    register_lake(bronze)
    views = publish_staging_views(spark)
    test_summary_df = (
        run_tests(views, count_rows=True)
        .groupBy(*alias_expressions(table_name="regexp_replace(model, '^stg_', '')"))
        .agg(
            *alias_expressions(
                staged_rows="max(model_rows)",
                tests_run="count(*)",
                tests_failed="count_if(failures > 0)",
            )
        )
    )
    lake_counts = ", ".join(
        f"{literal(name)}, {count}L"
        for name, count in bronze.count_rows(bronze_tables).items()
    )
    row_counts_df = load_report_df.selectExpr(
        "table_name",
        "rows_in AS file_rows",
        "rows_out AS source_rows",
        f"map({lake_counts})[table_name] AS lake_rows",
    )
    return materialize_report(row_counts_df.join(test_summary_df, "table_name"))
