"""Lightweight table-level profiling and reconciliation for comparing loads or layers."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from marketloom.functions import identifier, literal, alias_expressions
from marketloom.functions.sketches import (
    MERGE_GROUP,
    estimate_distinct_count,
    build_distinct_sketch,
)
from marketloom.operators.reports import report_rows, union_all

Tables = Mapping[str, DataFrame]


def column_profile(tables: Tables) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per column, in one scan per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        agg_exprs = {"row_count": "count(*)"}
        report_exprs = []
        for index, column in enumerate(df.columns):
            agg_exprs[f"nulls_{index}"] = f"count_if({identifier(column)} IS NULL)"
            agg_exprs[f"sketch_{index}"] = build_distinct_sketch(identifier(column))
            report_exprs.append(
                {
                    "table_name": literal(name),
                    "column_name": literal(column),
                    "row_count": "coalesce(sum(row_count), 0)",
                    "null_count": f"coalesce(sum(nulls_{index}), 0)",
                    "distinct_estimate": estimate_distinct_count(f"sketch_{index}"),
                }
            )
        grouped = df.selectExpr("*", f"{MERGE_GROUP} AS _group").groupBy("_group")
        return report_rows(grouped.agg(*alias_expressions(**agg_exprs)), report_exprs)

    return union_all(profile_table(name, df) for name, df in tables.items())


def reconcile_counts(source_tables: Tables, lake_tables: Tables) -> DataFrame:
    """Compare source and lake row counts per table. A count is null if the table is missing on that side."""
    return _reconcile(source_tables, lake_tables, lambda df: "count(*)")


def reconcile_contents(source_tables: Tables, lake_tables: Tables) -> DataFrame:
    """Like ``reconcile_counts``, but compare table contents by checksum.

    Row counts miss in-place updates. Summing the row hashes detects them without requiring a
    join or a sort.
    """

    def build_checksum_expr(df: DataFrame) -> str:
        # xxhash64 ignores nulls, so hash a null indicator alongside each value.
        hash_inputs = ", ".join(
            f"{column} IS NULL, {column}"
            for column in map(identifier, sorted(df.columns))
        )
        return f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS decimal(28,0))), 0)"

    return _reconcile(source_tables, lake_tables, build_checksum_expr)


def _reconcile(
    source_tables: Tables, lake_tables: Tables, metric_fn: Callable[[DataFrame], str]
) -> DataFrame:
    metrics_df = union_all(
        df.select(
            *alias_expressions(
                table_name=literal(name),
                side=literal(side),
                size="count(*)",
                measure=metric_fn(df),
            )
        )
        for side, tables in (("source", source_tables), ("lake", lake_tables))
        for name, df in tables.items()
    )
    return metrics_df.groupBy("table_name").agg(
        *alias_expressions(
            source_rows="max(size) FILTER (WHERE side = 'source')",
            lake_rows="max(size) FILTER (WHERE side = 'lake')",
            matches="count(*) = 2 AND min(measure) = max(measure)",
        )
    )
