"""Helpers for building small reports with one row per table, column or test."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions import literal, alias_expressions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def report_rows(df: DataFrame, row_specs: Sequence[Mapping[str, str]]) -> DataFrame:
    """Compute several report rows in one pass; each spec maps column names to constants or aggregates.

    Returns one row per spec even if ``df`` is empty.
    """
    struct_fields = (
        ", ".join(f"{expr} AS {name}" for name, expr in spec.items())
        for spec in row_specs
    )
    structs = ", ".join(f"struct({fields})" for fields in struct_fields)
    return df.selectExpr(f"array({structs}) AS lines").selectExpr("inline(lines)")


def row_counts(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return one row per table with its ``table_name`` and row count."""
    return union_all(
        df.selectExpr(f"{literal(table)} AS table_name", f"count(*) AS {count_col}")
        for table, df in tables.items()
    )


def count_table_rows(
    spark: SparkSession, measures: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Return one row per table with a row count for each measure, defaulting to 0.

    Each DataFrame gets its own plain ``count(*)``, which a data source may be able to answer from metadata.
    """
    empty_df = spark.sql(
        "SELECT '' AS table_name, '' AS measure, 0L AS row_count LIMIT 0"
    )
    count_dfs = (
        df.selectExpr(
            f"{literal(table)} AS table_name",
            f"{literal(measure)} AS measure",
            "count(*) AS row_count",
        )
        for measure, tables in measures.items()
        for table, df in tables.items()
    )
    count_exprs = {
        measure: f"coalesce(sum(IF(measure = {literal(measure)}, row_count, 0)), 0)"
        for measure in measures
    }
    return (
        union_all([empty_df, *count_dfs])
        .groupBy("table_name")
        .agg(*alias_expressions(**count_exprs))
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Evaluate a report eagerly so that it remains valid after its source tables are overwritten.

    Collects to the driver, so use it only for reports bounded by the number of tables, columns or tests.
    """
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)
