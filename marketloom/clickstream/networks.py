"""Clickstream graph analysis: accounts linked by shared IP addresses, and product-to-product navigation."""

from pyspark.sql import DataFrame

from marketloom.clickstream.sessions import deduplicate_events
from marketloom.functions import alias_expressions
from marketloom.functions.times import MINUTE, window_number
from marketloom.operators.graph import connected_components, page_rank
from marketloom.operators.joins import lookup
from marketloom.operators.running import aggregate_preceding_rows
from marketloom.sources.scratch import materialize


def find_linked_accounts(events: DataFrame) -> DataFrame:
    """Group accounts into connected components based on shared IP addresses.

    Each account is linked only to the smallest account id on each of its IPs, so a busy gateway adds one edge per
    account instead of one per pair. The group id is the smallest account id in the component.
    """
    account_ips = events.select("customer_id", "ip_address").filter(
        "customer_id IS NOT NULL AND ip_address IS NOT NULL"
    )
    min_account_by_ip = account_ips.groupBy("ip_address").agg(
        *alias_expressions(owner="min(customer_id)")
    )
    edges = materialize(
        lookup(account_ips.distinct(), min_account_by_ip, "ip_address").select(
            "customer_id", "owner"
        ),
        "owners",
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "customer_id", "component"
    )
    accounts = materialize(
        edges.groupBy("customer_id")
        .agg(*alias_expressions(addresses="count_if(owner = customer_id)"))
        .join(components, "customer_id", "left")
        .selectExpr(
            "customer_id", "addresses", "coalesce(component, customer_id) AS component"
        ),
        "accounts",
    )
    groups = accounts.groupBy("component").agg(
        *alias_expressions(
            group_id="min(customer_id)",
            group_accounts="count(*)",
            group_addresses="sum(addresses)",
        )
    )
    return lookup(accounts, groups, "component").select(
        "customer_id", "group_id", "group_accounts", "group_addresses"
    )


def compute_product_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute product PageRank over the transitions between consecutive page views within a session.

    Edges are weighted by distinct session count, so a scraper that repeats a transition counts once.
    """
    views = events.filter("event_type = 'page_view' AND product_id IS NOT NULL")
    transitions = aggregate_preceding_rows(
        deduplicate_events(views, "session_id", "event_time", "product_id"),
        "max",
        "struct(event_time, event_id, product_id)",
        key=["session_id"],
        order="event_time, event_id",
        slice_by=window_number("event_time", MINUTE),
        name="previous",
    )
    edges = (
        transitions.filter("previous.product_id <> product_id")
        .groupBy(*alias_expressions(source="previous.product_id", target="product_id"))
        .agg(*alias_expressions(weight="count(DISTINCT session_id)"))
    )
    ranks = page_rank(
        views.select("product_id"), materialize(edges, "links"), iterations
    )
    return ranks.withColumnRenamed("node", "product_id")
