"""Declarative data tests for the staging models, with a summary report and failure details per test type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.errors import DataQualityError
from marketloom.functions import literal, alias_expressions
from marketloom.operators.joins import lookup
from marketloom.operators.reports import report_rows, union_all
from marketloom.quality.key_census import (
    KeyFrequencies,
    KeyColumn,
    group_related_columns,
)
from marketloom.schema import TABLES

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class DataTest:
    """A single-column test. Relationship tests check values against the column of the same name in ``parent``."""

    table: str
    column: str
    kind: str
    parent: str | None = None

    @property
    def key(self) -> KeyColumn:
        return KeyColumn(self.table, self.column)

    @property
    def parent_key(self) -> KeyColumn | None:
        return KeyColumn(self.parent, self.column) if self.parent else None


STAGING_TESTS = (
    DataTest("customers", "customer_id", UNIQUE),
    DataTest("customers", "customer_id", NOT_NULL),
    DataTest("sellers", "seller_id", UNIQUE),
    DataTest("sellers", "seller_id", NOT_NULL),
    DataTest("category_translation", "product_category_name", UNIQUE),
    DataTest("category_translation", "product_category_name", NOT_NULL),
    DataTest("products", "product_id", UNIQUE),
    DataTest("products", "product_id", NOT_NULL),
    DataTest(
        "products",
        "product_category_name",
        RELATIONSHIPS,
        parent="category_translation",
    ),
    DataTest("orders", "order_id", UNIQUE),
    DataTest("orders", "order_id", NOT_NULL),
    DataTest("orders", "customer_id", NOT_NULL),
    DataTest("orders", "customer_id", RELATIONSHIPS, parent="customers"),
    DataTest("order_items", "order_id", NOT_NULL),
    DataTest("order_items", "order_id", RELATIONSHIPS, parent="orders"),
    DataTest("order_payments", "order_id", NOT_NULL),
    DataTest("order_payments", "order_id", RELATIONSHIPS, parent="orders"),
    DataTest("order_reviews", "review_id", UNIQUE),
    DataTest("order_reviews", "review_id", NOT_NULL),
    DataTest("order_reviews", "order_id", NOT_NULL),
    DataTest("order_reviews", "order_id", RELATIONSHIPS, parent="orders"),
)

Tables = Mapping[str, DataFrame]


def run_tests(
    tables: Tables, tests: Sequence[DataTest] = STAGING_TESTS, count_rows: bool = False
) -> DataFrame:
    """Run all tests in a single pass and return each test's ``failures`` and ``status`` (pass or fail).

    ``failures`` counts duplicated non-null values for ``unique``, null rows for ``not_null``, and rows whose
    non-null value is missing from the parent for ``relationships``. With ``count_rows``, the same pass also
    computes ``model_rows``, the row count of each test's table.
    """
    frequencies = KeyFrequencies(
        tables, group_related_columns([(test.key, test.parent_key) for test in tests])
    )
    failure_expr_builders = {
        UNIQUE: lambda test: frequencies.repeated_values(test.key),
        NOT_NULL: lambda test: frequencies.null_rows(test.key),
        RELATIONSHIPS: lambda test: frequencies.orphan_rows(test.key, test.parent_key),
    }
    row_exprs = [
        {
            "model": literal(TABLES[test.table].view),
            "column_name": literal(test.column),
            "test": literal(test.kind),
            "failures": failure_expr_builders[test.kind](test),
            **({"model_rows": frequencies.all_rows(test.key)} if count_rows else {}),
        }
        for test in tests
    ]
    return report_rows(frequencies.counts, row_exprs).selectExpr(
        "*", "IF(failures = 0, 'pass', 'fail') AS status"
    )


def require_tests_pass(report_df: DataFrame) -> None:
    """Raise ``DataQualityError`` if any test in a ``run_tests`` report failed."""
    if failed_tests := report_df.filter("failures > 0").collect():
        names = ", ".join(
            f"{row.test}({row.model}.{row.column_name})" for row in failed_tests
        )
        raise DataQualityError(f"{len(failed_tests)} data tests failed: {names}")


def unique_failures(
    tables: Tables, tests: Sequence[DataTest] = STAGING_TESTS
) -> DataFrame:
    """Return each non-null value that fails a uniqueness test, with its occurrence count."""
    values_df = union_all(
        tables[test.table].selectExpr(
            *_label_columns(test), f"{test.column} AS repeated_value"
        )
        for test in tests
        if test.kind == UNIQUE
    )
    return (
        values_df.dropna()
        .groupBy(*values_df.columns)
        .agg(*alias_expressions(occurrences="count(*)"))
        .filter("occurrences > 1")
    )


def not_null_failures(
    tables: Tables, tests: Sequence[DataTest] = STAGING_TESTS
) -> DataFrame:
    """Return each line and column that fails a not-null test. The tables must include ``line_no``."""
    return union_all(
        tables[test.table]
        .filter(f"{test.column} IS NULL")
        .selectExpr(*_label_columns(test), "line_no")
        for test in tests
        if test.kind == NOT_NULL
    )


def relationship_failures(
    tables: Tables, tests: Sequence[DataTest] = STAGING_TESTS
) -> DataFrame:
    """Return each line whose non-null foreign key has no parent row. The tables must include ``line_no``."""

    def find_orphans(test: DataTest) -> DataFrame:
        child_df = tables[test.table].filter(f"{test.column} IS NOT NULL")
        parent_keys_df = tables[test.parent].select(test.column).distinct()
        return lookup(child_df, parent_keys_df, test.column, "left_anti").selectExpr(
            *_label_columns(test),
            "line_no",
            f"{literal(test.parent)} AS parent_table",
            f"{test.column} AS orphan_value",
        )

    failures_df = union_all(
        find_orphans(test) for test in tests if test.kind == RELATIONSHIPS
    )
    return failures_df.select(
        "table_name", "line_no", "column_name", "parent_table", "orphan_value"
    )


def _label_columns(test: DataTest) -> list[str]:
    return [
        f"{literal(test.table)} AS table_name",
        f"{literal(test.column)} AS column_name",
    ]
