"""Encode, decode and validate the topic's JSON click messages."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, from_json, inline

from marketloom.functions import literal, alias_expressions
from marketloom.functions.times import to_utc_ntz

# The JSON keys of a message, in serialization order.
MESSAGE_KEYS = (
    "event_id",
    "event_type",
    "customer_id",
    "session_id",
    "timestamp",
    "user_agent",
    "ip_address",
    "product_id",
    "search_query",
    "quantity",
)
# The event types that each optional key applies to.
OPTIONAL_KEYS = {
    "product_id": ("page_view", "add_to_cart", "remove_from_cart", "checkout"),
    "search_query": ("search",),
    "quantity": ("add_to_cart", "checkout"),
}
CLICK_COLUMNS = tuple(
    "event_time" if key == "timestamp" else key for key in MESSAGE_KEYS
)
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
# A message missing any of these keys is invalid.
REQUIRED_KEYS = ("session_id", "event_type")

# Parse quantity as a variant so that a non-numeric value does not mark the whole message as corrupt.
_WIRE_TYPES = dict.fromkeys(MESSAGE_KEYS, "string") | {"quantity": "variant"}
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def applies_to_event_type(key: str) -> str:
    """Return a SQL predicate that checks whether an optional key applies to the row's event type."""
    return f"event_type IN ({', '.join(map(literal, OPTIONAL_KEYS[key]))})"


def nullify_inapplicable_fields(events: DataFrame) -> DataFrame:
    """Set optional fields to null where they do not apply to the event type."""
    return events.withColumns(
        {
            key: expr(f"IF({applies_to_event_type(key)}, {key}, NULL)")
            for key in OPTIONAL_KEYS
        }
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each click record to a JSON ``payload``, omitting null and inapplicable fields.

    Timestamps are ISO 8601 in UTC, with six fractional digits unless the fraction is zero.
    """
    timestamp_expr = (
        f"date_format({to_utc_ntz('event_time')}, {literal(TIMESTAMP_FORMAT)})"
    )
    return (
        nullify_inapplicable_fields(events)
        .selectExpr(
            "*", f"replace({timestamp_expr}, '.000000', '') || '+00:00' AS timestamp"
        )
        .selectExpr(
            f"to_json(struct({', '.join(MESSAGE_KEYS)}), map('ignoreNullFields', 'true')) AS payload"
        )
    )


def decode_messages(
    messages: DataFrame, keys: Collection[str] = MESSAGE_KEYS, strict: bool = False
) -> DataFrame:
    """Parse ``payload`` and add the click fields and a rejection ``reason``, which is null for valid messages.

    A valid message is a JSON object with a session id and an event type; with ``strict``, an invalid one fails the
    job. Only those two fields and ``keys`` are decoded. An unparseable time or quantity nulls only that field.
    ``timestamp`` holds the raw string and ``event_time`` the parsed value. Supports batch and streaming DataFrames.
    """
    keys = [key for key in MESSAGE_KEYS if key in (*keys, *REQUIRED_KEYS)]
    schema = ", ".join(
        [*(f"{key} {_WIRE_TYPES[key]}" for key in keys), "_malformed string"]
    )
    # Exploding a one-element array blocks predicate pushdown, which would re-parse the JSON for downstream filters.
    parsed = messages.select(
        "*",
        explode(array(from_json("payload", schema, _STRICT_JSON_OPTIONS))).alias(
            "_json"
        ),
    )
    fields = {key: f"_json.{key}" for key in keys}
    if "quantity" in keys:
        is_integer = "schema_of_variant(_json.quantity) = 'BIGINT'"
        fields["quantity"] = (
            f"IF({is_integer}, try_variant_get(_json.quantity, '$', 'int'), NULL)"
        )
    if "timestamp" in keys:
        is_iso_timestamp = f"_json.timestamp RLIKE {literal(ISO_TIMESTAMP_PATTERN)}"
        fields["event_time"] = (
            f"IF({is_iso_timestamp}, try_cast(_json.timestamp AS timestamp_ltz), NULL)"
        )
    reason_expr = """CASE WHEN payload IS NULL OR payload = '' THEN 'empty'
                     WHEN _json IS NULL OR _json._malformed IS NOT NULL THEN 'not_object'
                     WHEN _json.session_id IS NULL THEN 'no_session_id'
                     WHEN _json.event_type IS NULL THEN 'no_event_type' END"""
    decoded = parsed.select(
        *messages.columns, *alias_expressions(**fields, reason=reason_expr)
    )
    error_expr = "raise_error(format_string('Invalid click message at offset %d: %s', message_offset, reason))"
    return (
        decoded.filter(f"IF(reason IS NULL, true, {error_expr})") if strict else decoded
    )


def parse_valid_clicks(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid messages into typed click records with their offset and arrival time.

    Invalid messages are dropped, or fail the job if ``strict`` is set.
    """
    valid = (
        decode_messages(messages, strict=True)
        if strict
        else decode_messages(messages).filter("reason IS NULL")
    )
    return valid.selectExpr("message_offset", "arrived_at", *CLICK_COLUMNS)


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that ``parse_valid_clicks`` drops, unchanged, with the first matching rejection reason."""
    return (
        decode_messages(messages, REQUIRED_KEYS)
        .filter("reason IS NOT NULL")
        .selectExpr(*messages.columns, "reason")
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's ordered JSON keys, raw timestamp string and optional fields."""
    schema = "event_id string, timestamp string, product_id string, search_query string, quantity int"
    return messages.select(
        "payload", inline(array(from_json("payload", schema)))
    ).selectExpr(
        "event_id",
        "array_join(json_object_keys(payload), ',') AS key_list",
        "timestamp AS timestamp_text",
        *OPTIONAL_KEYS,
        "payload AS message",
    )
