"""Raw order file records and three increasingly strict processing stages.

*Lines* are a file's raw records as strings with the schema's column names and their position in ``line_no``.

* *Typed rows* are all records cast to the schema's types; null tokens and unparseable values become null.
* *Keyed rows* are typed rows deduplicated to the first row per non-null primary key.
* *Loaded rows* are the keyed rows that satisfy all constraints; see ``marketloom.plans.constraints``.
"""

from pyspark.sql import DataFrame

from marketloom.errors import SchemaMismatchError
from marketloom.functions.fields import parse_field
from marketloom.operators.ranking import first_per_key
from marketloom.schema import Table
from marketloom.sources.csv_files import OVERFLOW_COLUMN


def conform_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    """Align a file's columns with the table schema by name, correcting known misspellings.

    Missing optional columns are filled with nulls. Unknown, duplicate or missing required columns raise an error.
    """
    header_to_column = {field.header: field.name for field in table.fields}
    column_names = [header_to_column.get(header, header) for header in raw_df.columns]
    mismatches = {
        "unknown": [
            name
            for name in column_names
            if name not in ("line_no", OVERFLOW_COLUMN, *table.columns)
        ],
        "repeated": [name for name in table.columns if column_names.count(name) > 1],
        "missing": [
            field.name
            for field in table.fields
            if field.required and field.name not in column_names
        ],
    }
    if any(mismatches.values()):
        details = "; ".join(
            f"{kind} columns {columns}"
            for kind, columns in mismatches.items()
            if columns
        )
        raise SchemaMismatchError(f"{table.name}: {details}")
    select_exprs = (
        name if name in column_names else f"CAST(NULL AS string) AS {name}"
        for name in table.columns
    )
    return raw_df.toDF(*column_names).selectExpr(
        "line_no", *select_exprs, *({OVERFLOW_COLUMN} & set(column_names))
    )


def typed_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast schema columns to their declared types. Other columns, such as ``line_no``, pass through."""
    return raw_df.selectExpr(
        *(
            (
                f"{parse_field(table.field(name))} AS {name}"
                if name in table.columns
                else name
            )
            for name in raw_df.columns
        )
    )


def deduplicate_by_primary_key(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast the records, drop those with a null key column and keep the first per primary key in file order."""
    return first_per_key(
        typed_rows(raw_df, table).dropna(subset=list(table.key)), table.key, "line_no"
    )
