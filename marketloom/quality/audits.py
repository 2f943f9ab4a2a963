"""Audits that report repairs applied silently during the load and detect inconsistent order data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketloom.functions import literal, alias_expressions
from marketloom.functions.fields import is_blank, parse_field
from marketloom.functions.money import coalesce_to_zero, total
from marketloom.functions.times import seconds_between
from marketloom.operators.joins import lookup
from marketloom.operators.reports import report_rows, union_all
from marketloom.schema import ORDER_REVIEWS, TABLES, TIME, Field

ORDER_STEPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def dropped_review_duplicates(reviews_df: DataFrame) -> DataFrame:
    """Return each typed review line dropped by keep-first deduplication, and whether it matches the retained line.

    Duplicate ids are found using only the id and line number; full records are compared only for those ids.
    """
    duplicate_ids_df = (
        reviews_df.filter("review_id IS NOT NULL")
        .groupBy("review_id")
        .agg(*alias_expressions(kept_line_no="min(line_no)", lines="count(*)"))
        .filter("lines > 1")
    )
    records_df = reviews_df.selectExpr(
        "line_no", "review_id", f"struct({', '.join(ORDER_REVIEWS.columns)}) AS review"
    )
    duplicates_df = lookup(records_df, duplicate_ids_df, "review_id", "inner")
    retained_df = duplicates_df.filter("line_no = kept_line_no").selectExpr(
        "kept_line_no", "review AS kept"
    )
    return lookup(
        duplicates_df.filter("line_no > kept_line_no"), retained_df, "kept_line_no"
    ).selectExpr(
        "line_no",
        "review_id",
        "kept_line_no",
        "review.order_id <=> kept.order_id AS same_order",
        "review <=> kept AS identical",
    )


def count_coerced_timestamps(lines: Mapping[str, DataFrame]) -> DataFrame:
    """Count blank, parsed and unparseable (coerced to null) values in each timestamp column of the raw lines."""

    def audit_table(name: str, fields: list[Field]) -> DataFrame:
        parsed_df = lines[name].selectExpr(
            *(f"{is_blank(field)} AS blank_{field.name}" for field in fields),
            *(f"{parse_field(field)} AS {field.name}" for field in fields),
        )
        row_exprs = [
            {
                "table_name": literal(name),
                "column_name": literal(field.name),
                "blank_rows": f"count_if(blank_{field.name})",
                "parsed_rows": f"count({field.name})",
                "coerced_rows": f"count(*) - count_if(blank_{field.name}) - count({field.name})",
                "earliest": f"min({field.name})",
                "latest": f"max({field.name})",
            }
            for field in fields
        ]
        return report_rows(parsed_df, row_exprs)

    timestamp_fields = {
        name: [field for field in TABLES[name].fields if field.data_type == TIME]
        for name in lines
    }
    return union_all(
        audit_table(name, fields) for name, fields in timestamp_fields.items() if fields
    )


def missing_categories(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Return each product category missing from the translation lookup, with its product count."""
    join_key = "product_category_name"
    categorised_df = products_df.filter(f"{join_key} IS NOT NULL")
    return (
        lookup(
            categorised_df,
            categories_df.select(join_key).distinct(),
            join_key,
            "left_anti",
        )
        .groupBy(join_key)
        .agg(*alias_expressions(product_count="count(DISTINCT product_id)"))
    )


def order_timeline_anomalies(orders_df: DataFrame) -> DataFrame:
    """Return order steps timestamped earlier than the nearest preceding non-null step."""
    steps = {
        step: f"IF({step} IS NULL, NULL, struct({literal(step)} AS name, {step} AS at))"
        for step in ORDER_STEPS
    }
    step_pairs = (
        f"struct({step} AS this, coalesce({', '.join(reversed(ORDER_STEPS[:index]))}) AS previous)"
        for index, step in enumerate(ORDER_STEPS)
        if index
    )
    return (
        orders_df.select("order_id", *alias_expressions(**steps))
        .selectExpr("order_id", f"inline(array({', '.join(step_pairs)}))")
        .filter("this.at < previous.at")
        .selectExpr(
            "order_id",
            "this.name AS step",
            "previous.name AS previous_step",
            f"{seconds_between('this.at', 'previous.at')} AS seconds_early",
        )
    )


def payment_reconciliation(items_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Return orders whose payments differ from their total price plus freight, or that lack items or payments."""
    due_df = items_df.selectExpr(
        "order_id", "coalesce(price, 0) + coalesce(freight_value, 0) AS due"
    )
    paid_df = payments_df.selectExpr("order_id", "coalesce(payment_value, 0) AS paid")
    finding = """CASE WHEN items = 0 THEN 'no_items'
                      WHEN payments = 0 THEN 'no_payments'
                      WHEN amount_paid > amount_due THEN 'overpaid'
                      WHEN amount_paid < amount_due THEN 'underpaid' END"""
    return (
        due_df.unionByName(paid_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *alias_expressions(
                amount_due=total("due"),
                amount_paid=total("paid"),
                items="count(due)",
                payments="count(paid)",
            )
        )
        .select(
            "order_id",
            "amount_due",
            "amount_paid",
            *alias_expressions(
                difference=coalesce_to_zero("amount_paid - amount_due"), finding=finding
            ),
        )
        .filter("finding IS NOT NULL")
    )
