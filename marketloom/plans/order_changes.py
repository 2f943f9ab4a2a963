"""Maintain the orders table and its status history from daily exports.

Each export line is a full snapshot of an order as of its ``export_date``. Exports can arrive late, duplicated
or out of order, so the latest date takes precedence, with ties resolved by earliest arrival.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions import alias_expressions
from marketloom.functions.fields import is_blank
from marketloom.operators.ranking import first_per_key
from marketloom.schema import ORDERS
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.order_files import typed_rows

_MISSING_ORDER_ID = is_blank(ORDERS.field("order_id"))
# Newer records sort first. Rows never updated by an export have a null date and sort last.
_LATEST_FIRST_ORDER = (
    "struct(export_date IS NULL AS undated, -unix_date(export_date) AS age, line_no)"
)


def open_orders_table(
    spark: SparkSession, root: str, initial_df: DataFrame | None = None
) -> KeyedTable:
    """Open the orders table at ``root``, seeding it from ``initial_df`` (one row per order) if it does not exist.

    Besides the declared columns, each row stores the ``export_date`` and ``line_no`` of its latest change.
    """
    table = KeyedTable(spark, root, ORDERS.key)
    if initial_df is not None and not table.exists():
        table.upsert(
            initial_df.selectExpr(
                *ORDERS.columns,
                "CAST(NULL AS date) AS export_date",
                "CAST(NULL AS bigint) AS line_no",
            )
        )
    return table


def get_invalid_exports(exports_df: DataFrame) -> DataFrame:
    """Return the raw export lines that have no order id."""
    return exports_df.filter(_MISSING_ORDER_ID)


def _parse_changes(exports_df: DataFrame) -> DataFrame:
    return typed_rows(exports_df.filter(f"NOT {_MISSING_ORDER_ID}"), ORDERS)


def merge_exports(table: KeyedTable, exports_df: DataFrame) -> None:
    """Upsert orders that are new or have a newer record in ``exports_df``. No rows are deleted.

    Only exported orders are looked up, and only changed ones are written. The merge is idempotent and
    independent of the order in which lines are applied.
    """
    existing_df = table.read_near(_parse_changes(exports_df))
    table.upsert(
        first_per_key(_parse_changes(exports_df), ORDERS.key, _LATEST_FIRST_ORDER)
        .join(
            existing_df.selectExpr("order_id", f"{_LATEST_FIRST_ORDER} AS _stored"),
            "order_id",
            "left",
        )
        .filter(f"_stored IS NULL OR {_LATEST_FIRST_ORDER} < _stored")
        .selectExpr(*existing_df.columns)
    )


def upsert_orders(
    table: KeyedTable, exports_df: DataFrame, quarantine_path: str
) -> DataFrame:
    """Merge ``exports_df`` into ``table`` and write lines without an order id to ``quarantine_path``.

    Returns the merged table with an ``action`` column: inserted, updated or unchanged in this run.
    """
    before_df = table.read().selectExpr(
        "order_id", f"struct({', '.join(ORDERS.columns)}) AS _before"
    )
    get_invalid_exports(exports_df).write.parquet(quarantine_path, "overwrite")
    merge_exports(table, exports_df)
    action = f"""CASE WHEN _before IS NULL THEN 'inserted'
                      WHEN _before <=> struct({", ".join(ORDERS.columns)}) THEN 'unchanged'
                      ELSE 'updated' END"""
    merged_df = table.read().join(before_df, "order_id", "left")
    return merged_df.selectExpr(*ORDERS.columns, "export_date", f"{action} AS action")


def status_history(orders_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses, each version valid from its export date to the next change.

    ``orders_df`` provides the initial status, with a null date. Late-arriving exports are ordered by export
    date. Deduplicating to one record per order and date bounds the size of each window partition.
    """
    daily_df = first_per_key(
        _parse_changes(exports_df), ["order_id", "export_date"], "line_no"
    )
    statuses_df = orders_df.selectExpr(
        "order_id", "order_status", "CAST(NULL AS date) AS valid_from"
    ).unionByName(
        daily_df.selectExpr("order_id", "order_status", "export_date AS valid_from")
    )
    window = "OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)"
    starts_version = (
        f"row_number() {window} = 1 OR NOT order_status <=> lag(order_status) {window}"
    )
    return (
        statuses_df.selectExpr("*", f"{starts_version} AS starts_version")
        .filter("starts_version")
        .selectExpr(
            "order_id",
            f"row_number() {window} AS version",
            "order_status",
            "valid_from",
            f"lead(valid_from) {window} AS valid_to",
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def summarise_exports(changes_df: DataFrame) -> DataFrame:
    """Summarise typed changes by export date: row count, distinct order count and line number range."""
    return changes_df.groupBy("export_date").agg(
        *alias_expressions(
            row_count="count(*)",
            order_count="count(DISTINCT order_id)",
            first_line_no="min(line_no)",
            last_line_no="max(line_no)",
        )
    )
