"""Rebuild the fact tables from the staging views and publish them only if all pass their data quality checks."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketloom.errors import DataQualityError
from marketloom.functions import literal, alias_expressions
from marketloom.functions.money import total
from marketloom.operators.reports import materialize_report, union_all
from marketloom.plans.staging import staging_views
from marketloom.session import in_parallel
from marketloom.sources.catalog import publish_table
from marketloom.sources.scratch import materialize, temporary_workspace
from marketloom.warehouse.facts import FACT_TABLES


class FactTest(NamedTuple):
    """A fact table's primary key, order count expression, and ``money`` column to reconcile with a view's total."""

    key: tuple[str, ...]
    orders: str
    money: str
    view: str
    view_money: str


FACT_TESTS = {
    "order_facts": FactTest(
        ("order_id",), "count(order_id)", "item_total", "order_items", "price"
    ),
    "order_item_facts": FactTest(
        ("order_id", "order_item_id"),
        "count(DISTINCT order_id)",
        "price",
        "order_items",
        "price",
    ),
    "customer_facts": FactTest(
        ("customer_unique_id",),
        "coalesce(sum(order_count), 0)",
        "paid_total",
        "order_payments",
        "payment_value",
    ),
}


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and validate all fact tables in scratch space, then publish them under ``root`` as ``analytics.<name>``.

    Returns one row per table: ``row_count``, ``order_count``, ``money_total``, ``null_count`` and ``passed``. If any
    fails, raises ``DataQualityError`` and leaves the published tables unchanged. An interrupted run is safe to retry.
    """
    views = staging_views(spark)
    with temporary_workspace(spark, "warehouse") as workspace:

        def build_fact_table(name: str) -> DataFrame:
            builder, input_tables = FACT_TABLES[name]
            return materialize(
                builder(*(views[view] for view in input_tables)), name, workspace
            )

        fact_tables = in_parallel(spark, build_fact_table, FACT_TABLES)
        report = materialize_report(
            union_all(
                _validate_fact_table(name, df, views)
                for name, df in fact_tables.items()
            )
        )
        if failed_tables := [
            row.table_name for row in report.collect() if not row.passed
        ]:
            raise DataQualityError(
                f"Nothing was published: {', '.join(failed_tables)} failed the test of keys and totals"
            )
        in_parallel(
            spark,
            lambda name: publish_table(fact_tables[name], name, root),
            fact_tables,
        )
    return report


def _validate_fact_table(
    name: str, df: DataFrame, views: Mapping[str, DataFrame]
) -> DataFrame:
    test = FACT_TESTS[name]
    sum_exprs = {
        column: f"sum({column})"
        for column in (test.money, "order_count")
        if column in df.columns
    }
    null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
    invalid_key_condition = " OR ".join(
        ["key_rows > 1", *(f"{column} IS NULL" for column in test.key)]
    )
    return (
        df.groupBy(*test.key)
        .agg(
            *alias_expressions(
                key_rows="count(*)", null_values=null_count_expr, **sum_exprs
            )
        )
        .selectExpr(
            f"{literal(name)} AS table_name",
            "coalesce(sum(key_rows), 0) AS row_count",
            f"{test.orders} AS order_count",
            f"{total(test.money)} AS money_total",
            "coalesce(sum(null_values), 0) AS null_count",
            f"count_if({invalid_key_condition}) AS bad_keys",
        )
        .withColumn(
            "expected", views[test.view].selectExpr(total(test.view_money)).scalar()
        )
        .selectExpr(
            "* EXCEPT (bad_keys, expected)",
            "bad_keys = 0 AND money_total = expected AS passed",
        )
    )
