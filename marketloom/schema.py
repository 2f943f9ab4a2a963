"""Schema definitions for all tables.

One definition per order table drives file reading, type casting, constraint checks, database DDL and the
staging views, so new columns and tables only need to be added here.
"""

from dataclasses import dataclass

TEXT = "string"
INT = "int"
MONEY = "decimal(10,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``parent`` is the referenced table if the column is a foreign key. ``misspelt`` is the header used in
    the source files when it differs from ``name``.
    """

    name: str
    data_type: str
    max_length: int | None = None
    required: bool = False
    parent: str | None = None
    misspelt: str | None = None

    @property
    def header(self) -> str:
        return self.misspelt or self.name


@dataclass(frozen=True)
class Table:
    """A table definition: name, primary key and ordered columns."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_fields(self) -> list[Field]:
        return [self.field(name) for name in self.key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def view(self) -> str:
        """The name of the table's staging view."""
        return f"stg_{self.name}"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


CATEGORY_TRANSLATION = Table(
    "category_translation",
    ("product_category_name",),
    (
        Field("product_category_name", TEXT, 100, required=True),
        Field("product_category_name_english", TEXT, 100),
    ),
)
CUSTOMERS = Table(
    "customers",
    ("customer_id",),
    (
        Field("customer_id", TEXT, 32, required=True),
        Field("customer_unique_id", TEXT, 32, required=True),
        Field("customer_zip_code_prefix", TEXT, 10),
        Field("customer_city", TEXT, 100),
        Field("customer_state", TEXT, 2),
    ),
)
SELLERS = Table(
    "sellers",
    ("seller_id",),
    (
        Field("seller_id", TEXT, 32, required=True),
        Field("seller_zip_code_prefix", TEXT, 10),
        Field("seller_city", TEXT, 100),
        Field("seller_state", TEXT, 2),
    ),
)
PRODUCTS = Table(
    "products",
    ("product_id",),
    (
        Field("product_id", TEXT, 32, required=True),
        Field("product_category_name", TEXT, 100, parent="category_translation"),
        Field("product_name_length", INT, misspelt="product_name_lenght"),
        Field("product_description_length", INT, misspelt="product_description_lenght"),
        Field("product_photos_qty", INT),
        Field("product_weight_g", INT),
        Field("product_length_cm", INT),
        Field("product_height_cm", INT),
        Field("product_width_cm", INT),
    ),
)
ORDERS = Table(
    "orders",
    ("order_id",),
    (
        Field("order_id", TEXT, 32, required=True),
        Field("customer_id", TEXT, 32, required=True, parent="customers"),
        Field("order_status", TEXT, 20),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", TIME),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    ("order_id", "order_item_id"),
    (
        Field("order_id", TEXT, 32, required=True, parent="orders"),
        Field("order_item_id", INT, required=True),
        Field("product_id", TEXT, 32, required=True, parent="products"),
        Field("seller_id", TEXT, 32, required=True, parent="sellers"),
        Field("shipping_limit_date", TIME),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
)
ORDER_PAYMENTS = Table(
    "order_payments",
    ("order_id", "payment_sequential"),
    (
        Field("order_id", TEXT, 32, required=True, parent="orders"),
        Field("payment_sequential", INT, required=True),
        Field("payment_type", TEXT, 20),
        Field("payment_installments", INT),
        Field("payment_value", MONEY),
    ),
)
ORDER_REVIEWS = Table(
    "order_reviews",
    ("review_id",),
    (
        Field("review_id", TEXT, 32, required=True),
        Field("order_id", TEXT, 32, required=True, parent="orders"),
        Field("review_score", INT),
        Field("review_comment_title", TEXT),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
)

# Parent tables are always in an earlier wave, so the tables within a wave can be loaded in parallel.
LOAD_WAVES = (
    (CATEGORY_TRANSLATION, CUSTOMERS, SELLERS),
    (PRODUCTS, ORDERS),
    (ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS),
)
TABLES = {table.name: table for wave in LOAD_WAVES for table in wave}

ORDER_EXPORT_SCHEMA = "line_no bigint, export_date date, " + ", ".join(
    f"{column} string" for column in ORDERS.columns
)
CLICK_EVENT_SCHEMA = (
    "event_id string, event_type string, customer_id string, session_id string, event_time timestamp, "
    "user_agent string, ip_address string, product_id string, search_query string, quantity int"
)
CLICK_MESSAGE_SCHEMA = "message_offset bigint, arrived_at timestamp, payload string"
