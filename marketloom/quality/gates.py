"""Quality gates that enforce declared constraints for targets with no native support, such as Parquet.

Each gate returns a report with a ``passed`` column. ``write_if_valid`` runs all three before writing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketloom.errors import DataQualityError
from marketloom.functions import literal, alias_expressions
from marketloom.functions.fields import build_field_rules
from marketloom.operators.reports import report_rows, union_all
from marketloom.quality.key_census import (
    KeyFrequencies,
    KeyColumn,
    group_related_columns,
)
from marketloom.schema import TABLES, Field
from marketloom.sources.lake import TableStore
from marketloom.sources.order_files import typed_rows

Tables = Mapping[str, DataFrame]

_RULE_COUNTS = {
    "missing_rows": "null_required",
    "too_long_rows": "too_long",
    "bad_number_rows": "bad_number",
}


def primary_key_gate(typed_tables: Tables) -> DataFrame:
    """Count rows with a null primary key column, duplicated keys and surplus duplicate rows in each table."""

    def check_primary_key(name: str) -> DataFrame:
        key_columns = TABLES[name].key
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        return (
            typed_tables[name]
            .groupBy(*key_columns)
            .agg(*alias_expressions(key_rows="count(*)"))
            .selectExpr(
                f"{literal(name)} AS table_name",
                f"coalesce(sum(IF({key_not_null}, 0, key_rows)), 0) AS null_key_rows",
                f"count_if({key_not_null} AND key_rows > 1) AS repeated_keys",
                f"coalesce(sum(IF({key_not_null}, key_rows - 1, 0)), 0) AS surplus_rows",
            )
        )

    return union_all(map(check_primary_key, typed_tables)).selectExpr(
        "*", "null_key_rows + surplus_rows = 0 AS passed"
    )


def foreign_key_gate(typed_tables: Tables) -> DataFrame:
    """Count non-null rows, orphan rows and distinct orphan values for each declared foreign key."""
    relationships = [
        (
            KeyColumn(name, field.name),
            KeyColumn(field.parent, *TABLES[field.parent].key),
        )
        for name in typed_tables
        for field in TABLES[name].foreign_keys
    ]
    frequencies = KeyFrequencies(typed_tables, group_related_columns(relationships))
    row_exprs = [
        {
            "table_name": literal(child.table),
            "column_name": literal(child.column),
            "parent_table": literal(parent.table),
            "checked_rows": frequencies.filled_rows(child),
            "orphan_rows": frequencies.orphan_rows(child, parent),
            "orphan_keys": frequencies.orphan_values(child, parent),
        }
        for child, parent in relationships
    ]
    return report_rows(frequencies.counts, row_exprs).selectExpr(
        "*", "orphan_rows = 0 AS passed"
    )


def column_rule_gate(lines: Tables) -> DataFrame:
    """Count missing required values, length violations and invalid numbers per declared column of the raw lines."""

    def build_exprs(name: str, field: Field) -> dict[str, str]:
        exprs = {"table_name": literal(name), "column_name": literal(field.name)}
        rules = build_field_rules(field)
        for count_column, rule_name in _RULE_COUNTS.items():
            exprs[count_column] = (
                f"count_if({rules[rule_name]})" if rule_name in rules else "0L"
            )
        return exprs

    reports = (
        report_rows(
            lines[name], [build_exprs(name, field) for field in TABLES[name].fields]
        )
        for name in lines
    )
    return union_all(reports).selectExpr(
        "*", f"{' + '.join(_RULE_COUNTS)} = 0 AS passed"
    )


def require_passed(report_df: DataFrame) -> None:
    """Raise ``DataQualityError`` listing the failed checks if a gate's report contains any."""
    if failed_checks := report_df.filter("NOT passed").drop("passed").collect():
        raise DataQualityError(
            "Write refused:\n" + "\n".join(f"  {row.asDict()}" for row in failed_checks)
        )


def write_if_valid(lines: Tables, target: TableStore) -> None:
    """Overwrite the target tables with the typed input rows only if every gate passes. No repairs are applied."""
    typed_tables = {
        name: typed_rows(lines[name], table).drop("line_no")
        for name, table in TABLES.items()
    }
    require_passed(column_rule_gate(lines))
    require_passed(primary_key_gate(typed_tables))
    require_passed(foreign_key_gate(typed_tables))
    target.replace_order_tables(typed_tables)
