"""Load the eight order files into tables with enforced constraints.

Both load modes validate all input before writing and overwrite the target,
so an interrupted run is safe to retry.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession

from marketloom.errors import UnknownSourceError
from marketloom.functions import literal, alias_expressions
from marketloom.operators.reports import materialize_report, union_all
from marketloom.plans.constraints import (
    DUPLICATE_REASON,
    category_patch,
    flag_duplicates,
    validate_lines,
    loadable_category_patch,
)
from marketloom.schema import (
    CATEGORY_TRANSLATION,
    LOAD_WAVES,
    ORDER_REVIEWS,
    PRODUCTS,
    TABLES,
    Table,
)
from marketloom.session import in_parallel
from marketloom.sources.csv_files import read_csv_tables
from marketloom.sources.lake import Lake, TableStore
from marketloom.sources.order_files import conform_columns, typed_rows
from marketloom.sources.scratch import materialize, temporary_workspace
from marketloom.sources.storage import Location

# Accepted file or directory names for a table, plus aliases for files not named after their table.
FILE_PATTERN = r"((raw_)?({names})|.+_({names})_dataset)(\.csv(\.gz|\.bz2)?)?"
TABLE_ALIASES = {CATEGORY_TRANSLATION.name: "product_category_name_translation"}

_LINE_COUNTS = {
    "rows_in": "count(*)",
    "rows_duplicate": f"count_if(reason = '{DUPLICATE_REASON}')",
    "rows_rejected": f"count_if(reason <> '{DUPLICATE_REASON}')",
}

Lines = Mapping[str, DataFrame]


class ValidatedLines(NamedTuple):
    """A table's valid and quarantined lines, with its input, duplicate, rejected and patched row counts."""

    good: DataFrame
    faulty: DataFrame
    counts: dict[str, int]


def read_order_files(
    spark: SparkSession,
    input_dir: str,
    keep_overfull: bool = False,
    workspace: str | None = None,
) -> dict[str, DataFrame]:
    """Read all order files in ``input_dir`` and validate their headers against the declared schemas."""
    entries = Location(spark, input_dir).names()
    paths = {}
    for name in TABLES:
        pattern = FILE_PATTERN.format(names=f"{name}|{TABLE_ALIASES.get(name, name)}")
        paths[name] = [
            f"{input_dir}/{entry}" for entry in entries if re.fullmatch(pattern, entry)
        ]
        if not paths[name]:
            raise UnknownSourceError(f"{input_dir} has no file for the table {name}")
    raw_tables = read_csv_tables(
        spark, paths, keep_overfull=keep_overfull, workspace=workspace
    )
    return {
        name: conform_columns(raw_tables[name], table) for name, table in TABLES.items()
    }


def load_files(
    spark: SparkSession, input_dir: str, target: TableStore, quarantine: Lake
) -> DataFrame:
    """Run ``load`` on the order files in ``input_dir``, then clean up their temporary parsed copy."""
    with temporary_workspace(spark, "load") as workspace:
        return load(
            read_order_files(spark, input_dir, keep_overfull=True, workspace=workspace),
            target,
            quarantine,
        )


def load(lines: Lines, target: TableStore, quarantine: Lake) -> DataFrame:
    """Load valid lines, quarantine the rest, and report row counts for reconciliation.

    Returns one row per table: ``rows_in``, ``rows_duplicate``, ``rows_rejected``, ``rows_patched`` (added
    to the category lookup) and ``rows_out`` (counted in the target).
    """
    validated = validate_and_quarantine(lines, quarantine)
    target.replace_order_tables(
        {name: _to_typed_rows(validated[name].good, name) for name in TABLES}
    )
    row_counts = target.count_rows(TABLES)
    audit = [
        {"table_name": name, **result.counts, "rows_out": row_counts[name]}
        for name, result in validated.items()
    ]
    return quarantine.spark.createDataFrame(pa.Table.from_pylist(audit))


def validate_and_quarantine(
    lines: Lines, quarantine: Lake
) -> dict[str, ValidatedLines]:
    """Write each table's invalid lines to ``quarantine`` with a reason, collecting row counts in the same pass.

    Parent tables are validated first, so children of a rejected row become orphans. Invalid lines are persisted;
    valid lines are derived from ``lines`` by an anti join, plus the rows patched into the category lookup.
    """
    spark, validated = quarantine.spark, {}
    observations = {name: Observation() for name in TABLES}

    def get_valid_keys(name: str) -> DataFrame:
        return validated[name].good.select(*TABLES[name].key)

    def find_violations(name: str) -> DataFrame:
        checked_df = validate_lines(
            flagged[name], TABLES[name], get_valid_keys
        ).observe(observations[name], *alias_expressions(**_LINE_COUNTS))
        return checked_df.filter("reason IS NOT NULL")

    def quarantine_violations(name: str) -> ValidatedLines:
        invalid_df = quarantine.write(name, violations[name])
        patched_count = 0
        valid_df = lines[name].join(invalid_df, "line_no", "left_anti")
        if name == CATEGORY_TRANSLATION.name:
            patch_df = materialize(
                loadable_category_patch(lines[PRODUCTS.name], valid_df), "patch"
            )
            valid_df = valid_df.unionByName(patch_df, allowMissingColumns=True)
            patched_count = patch_df.count()
        return ValidatedLines(
            valid_df,
            invalid_df,
            {**observations[name].get, "rows_patched": patched_count},
        )

    with temporary_workspace(spark, "duplicates") as workspace:
        flagged = flag_duplicates(lines, workspace)
        for wave in LOAD_WAVES:
            violations = in_parallel(
                spark, find_violations, (table.name for table in wave)
            )
            if _has_shared_parent(wave):
                violations = _materialize_violations(violations, workspace)
            validated.update(in_parallel(spark, quarantine_violations, violations))
    return validated


def _has_shared_parent(tables: Sequence[Table]) -> bool:
    parents = [field.parent for table in tables for field in table.foreign_keys]
    return len(set(parents)) < len(parents)


def _materialize_violations(violations: Lines, workspace: str) -> dict[str, DataFrame]:
    """Materialize several tables' violations in one plan, so Spark scans and shuffles shared parent keys once."""
    labelled_dfs = (
        df.selectExpr(f"{literal(name)} AS _table", "*")
        for name, df in violations.items()
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
    stored_df = materialize(combined_df, "faults", workspace)
    return {
        name: stored_df.filter(f"_table = {literal(name)}").select(*df.columns)
        for name, df in violations.items()
    }


def list_violations(validated: Mapping[str, ValidatedLines]) -> DataFrame:
    """Return ``table_name``, ``line_no``, ``reason`` and ``column_name`` for each invalid line in all tables."""
    return union_all(
        result.faulty.selectExpr(
            f"{literal(name)} AS table_name", "line_no", "reason", "column_name"
        )
        for name, result in validated.items()
    )


def load_strict(lines: Lines, target: TableStore) -> DataFrame:
    """Repair the two known defects, then load the tables only if no constraint violations remain.

    Returns one row per table: ``rows_offered``, ``rows_violating``, ``accepted`` and ``rows_written``.
    A rejected load leaves the target unchanged.
    """
    repaired = _repair_known_defects(flag_duplicates(lines))

    def get_distinct_keys(name: str) -> DataFrame:
        return _to_typed_rows(repaired[name], name).select(*TABLES[name].key).distinct()

    counts_df = materialize_report(
        union_all(
            validate_lines(repaired[name], table, get_distinct_keys).selectExpr(
                f"{literal(name)} AS table_name",
                "count(*) AS rows_offered",
                "count(reason) AS rows_violating",
            )
            for name, table in TABLES.items()
        )
    )
    accepted = counts_df.filter("rows_violating > 0").isEmpty()
    if accepted:
        target.replace_order_tables(
            {name: _to_typed_rows(repaired[name], name) for name in TABLES}
        )
    return counts_df.selectExpr(
        "*",
        f"{accepted} AS accepted",
        f"IF({accepted}, rows_offered, 0) AS rows_written",
    )


def _repair_known_defects(flagged: Lines) -> dict[str, DataFrame]:
    """Deduplicate reviews by review id, keeping the first line, and add missing categories to the lookup."""
    lookup_df = flagged[CATEGORY_TRANSLATION.name]
    patch_df = category_patch(flagged[PRODUCTS.name], lookup_df)
    return {
        **flagged,
        ORDER_REVIEWS.name: flagged[ORDER_REVIEWS.name].filter("NOT _duplicate"),
        CATEGORY_TRANSLATION.name: lookup_df.unionByName(
            patch_df, allowMissingColumns=True
        ),
    }


def _to_typed_rows(lines_df: DataFrame, name: str) -> DataFrame:
    return typed_rows(lines_df.selectExpr(*TABLES[name].columns), TABLES[name])
