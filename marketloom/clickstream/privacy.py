"""PII masking for click events."""

import os

import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.clickstream.sessions import deduplicate_events
from marketloom.errors import MarketloomError
from marketloom.functions import literal
from marketloom.operators.joins import lookup

IPV4_PATTERN = r"\A([0-9]{1,3}\.){3}[0-9]{1,3}\z"
MASK_SECRET_ENV_VAR = "MARKETLOOM_MASK_SECRET"


def get_secret_from_env() -> str:
    if not (secret := os.environ.get(MASK_SECRET_ENV_VAR)):
        raise MarketloomError(f"Set {MASK_SECRET_ENV_VAR}")
    return secret


def mask_personal_data(
    events: DataFrame, customers: DataFrame, secret: str
) -> DataFrame:
    """Return one row per event with the account pseudonymized, the zip code truncated and the IP masked to /24.

    The token is the SHA-256 of ``secret`` followed by ``customer_unique_id``, so one person's events stay
    linkable across accounts and the token cannot be recomputed without the secret. The secret is passed as a
    scalar subquery rather than a literal to keep it out of query plans and event logs.
    """
    if not secret:
        raise ValueError("The masking secret must not be empty")
    secret_col = events.sparkSession.createDataFrame(
        pa.table({"secret": [secret]})
    ).scalar()
    masked_customers = customers.withColumn("_secret", secret_col).selectExpr(
        "customer_id",
        "sha2(_secret || customer_unique_id, 256) AS person_token",
        "left(customer_zip_code_prefix, 2) AS zip_area",
        "customer_state",
    )
    network_expr = f"IF(ip_address RLIKE {literal(IPV4_PATTERN)}, substring_index(ip_address, '.', 3) || '.0', NULL)"
    clicks = deduplicate_events(
        events,
        "event_type",
        "event_time",
        "customer_id",
        f"{network_expr} AS ip_network",
    )
    return lookup(clicks, masked_customers, "customer_id", row_id="event_id").select(
        "event_id",
        "event_type",
        "event_time",
        "person_token",
        "zip_area",
        "customer_state",
        "ip_network",
    )
