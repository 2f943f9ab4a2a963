"""Primary key, column and foreign key constraint checks for order files.

A line is *loaded* if it is the first with its key, passes all column rules, and each of its foreign keys
references a loaded parent row. A later duplicate never replaces an invalid first occurrence.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from marketloom.functions import literal, alias_expressions
from marketloom.functions.fields import build_row_rules, parse_field
from marketloom.operators.joins import flag_unmatched_keys, lookup
from marketloom.operators.reports import union_all
from marketloom.schema import CATEGORY_TRANSLATION, PRODUCTS, TABLES, Field, Table
from marketloom.sources.csv_files import OVERFLOW_COLUMN
from marketloom.sources.order_files import deduplicate_by_primary_key, typed_rows
from marketloom.sources.scratch import materialize

DUPLICATE_REASON = "duplicate_key"
CATEGORY_COLUMN = "product_category_name"

TableByName = Callable[[str], DataFrame]


def _checked_foreign_keys(table: Table) -> list[Field]:
    """Return the foreign keys to validate. The category lookup is backfilled instead, so it needs no join."""
    return [
        field
        for field in table.foreign_keys
        if field.parent != CATEGORY_TRANSLATION.name
    ]


def _valid_line_predicate(table: Table) -> str:
    return (
        "NOT ("
        + " OR ".join(condition for _, _, condition in build_row_rules(table))
        + ")"
    )


def _complete_key_expr(table: Table) -> str:
    """Build an expression for the parsed primary key as a string array, or null if any part is null."""
    key_array = f"array({', '.join(f'string({parse_field(field)})' for field in table.key_fields)})"
    return f"IF({' AND '.join(f'{parse_field(field)} IS NOT NULL' for field in table.key_fields)}, {key_array}, NULL)"


def category_patch(product_lines: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return a lookup row for each product category missing from ``lookup_df``, using its name as the translation.

    Keeping the original name makes the missing translation visible to analysts. The new rows have a null ``line_no``.
    """
    return (
        typed_rows(product_lines, PRODUCTS)
        .select(CATEGORY_COLUMN)
        .dropna()
        .distinct()
        .join(
            lookup_df.select(CATEGORY_COLUMN).distinct(), CATEGORY_COLUMN, "left_anti"
        )
        .selectExpr(
            "CAST(NULL AS bigint) AS line_no",
            CATEGORY_COLUMN,
            f"{CATEGORY_COLUMN} AS product_category_name_english",
        )
    )


def loadable_category_patch(
    product_lines: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Return the ``category_patch`` rows whose names fit the lookup table's length limits."""
    return category_patch(product_lines, lookup_df).filter(
        _valid_line_predicate(CATEGORY_TRANSLATION)
    )


def loaded_rows(read_lines: TableByName, table_name: str) -> DataFrame:
    """Return a table's typed rows that pass all constraints, scanning its file and its ancestors' files once."""
    table = TABLES[table_name]
    lines = read_lines(table_name).selectExpr(
        "*", f"{_valid_line_predicate(table)} AS _sound"
    )
    valid_df = deduplicate_by_primary_key(lines, table).filter("_sound").drop("_sound")
    for field in _checked_foreign_keys(table):
        parent_keys = (
            loaded_rows(read_lines, field.parent)
            .select(*TABLES[field.parent].key)
            .toDF(field.name)
        )
        valid_df = lookup(valid_df, parent_keys, field.name, "left_semi")
    if table is CATEGORY_TRANSLATION:
        valid_df = valid_df.unionByName(
            loadable_category_patch(read_lines(PRODUCTS.name), valid_df)
        )
    return valid_df.selectExpr("line_no", *table.columns)


def flag_duplicates(
    lines_by_table: Mapping[str, DataFrame], workspace: str | None = None
) -> dict[str, DataFrame]:
    """Add a ``_duplicate`` flag to each table, true where an earlier line has the same non-null parsed key.

    Duplicate keys are found for all tables at once, using only the key columns. Mostly clean files have few of
    them, and materializing them lets Spark see that and join them back without shuffling the lines.
    """
    keyed_dfs = {
        name: df.selectExpr("*", f"{_complete_key_expr(TABLES[name])} AS _key")
        for name, df in lines_by_table.items()
    }
    duplicate_keys = materialize(
        union_all(
            df.selectExpr(f"{literal(name)} AS _table", "_key", "line_no")
            for name, df in keyed_dfs.items()
        )
        .filter("_key IS NOT NULL")
        .groupBy("_table", "_key")
        .agg(*alias_expressions(_first_line="min(line_no)", _lines="count(*)"))
        .filter("_lines > 1"),
        "repeated",
        workspace,
    )
    return {
        name: lookup(
            df,
            duplicate_keys.filter(f"_table = {literal(name)}"),
            "_key",
            row_id="line_no",
        ).selectExpr(
            *lines_by_table[name].columns,
            "coalesce(line_no > _first_line, false) AS _duplicate",
        )
        for name, df in keyed_dfs.items()
    }


def validate_lines(
    flagged_df: DataFrame, table: Table, get_parent_keys: TableByName
) -> DataFrame:
    """Annotate each line from ``flag_duplicates`` with its first violation as ``reason`` and ``column_name``.

    Reasons, in order of precedence: ``duplicate_key``, ``too_many_fields``, ``bad_number``, ``too_long``,
    ``null_required`` and ``orphan``; null for a valid line. ``get_parent_keys`` returns a parent table's distinct
    keys. Fields keep their raw string values.
    """
    columns = [column for column in flagged_df.columns if column != "_duplicate"]
    has_extra_fields = (
        f"{OVERFLOW_COLUMN} IS NOT NULL" if OVERFLOW_COLUMN in columns else "false"
    )
    rules = [
        (DUPLICATE_REASON, None, "_duplicate"),
        ("too_many_fields", None, has_extra_fields),
        *build_row_rules(table),
    ]
    for field in _checked_foreign_keys(table):
        parent_keys = get_parent_keys(field.parent).toDF(field.name)
        flagged_df = flag_unmatched_keys(
            flagged_df, parent_keys, field.name, f"_no_{field.parent}", row_id="line_no"
        )
        rules.append(("orphan", field.name, f"_no_{field.parent}"))
    when_clauses = " ".join(
        f"WHEN {condition} THEN array({literal(reason)}, {literal(column) if column else 'NULL'})"
        for reason, column, condition in rules
    )
    return flagged_df.selectExpr("*", f"CASE {when_clauses} END AS _fault").selectExpr(
        *columns, "_fault[0] AS reason", "_fault[1] AS column_name"
    )
