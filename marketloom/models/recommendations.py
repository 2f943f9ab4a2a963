"""Product recommendations from clickstream data.

Products that accounts visit consecutively are grouped into clusters (the ``shelf`` column), and each account is
recommended the most popular unseen products in the clusters it interacts with. The ranking within a cluster is
the same for every account, so an account's exact top N lie near the top of its clusters or of the global
ranking. This avoids a cross join of accounts and products, so cost scales only with the number of interactions.

Edges and candidates outnumber interactions several times over and are shuffled repeatedly, so accounts, products
and clusters use integer indices until the final step. Product indices follow product id order, which breaks all ties.
"""

from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.functions.times import HOUR, window_number
from marketloom.operators.joins import lookup
from marketloom.operators.ranking import top_per_key
from marketloom.operators.running import aggregate_preceding_rows
from marketloom.sources.scratch import materialize

INTERACTION_EVENT_TYPES = ("page_view", "add_to_cart", "checkout")
POSITIONS_PER_BLOCK = 1_000
PRODUCTS_PER_SLICE = 50_000
CLUSTERING_PASSES = 3
# Weight of global popularity, as a pseudo-count of catalogue-wide interactions per account.
GLOBAL_WEIGHT = 5
# Smoothing term added to each cluster's popularity, so that products in tiny clusters do not get inflated scores.
CLUSTER_PRIOR = 200
# Cannot collide with other cluster ids, which are non-negative product indices.
_GLOBAL_CLUSTER_ID = -1


def recommend_products(events: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Rank the top ``count`` unseen products per account, using interactions before ``cutoff`` (UTC)."""
    interactions = (
        events.filter(
            f"event_type IN {INTERACTION_EVENT_TYPES} AND event_time < TIMESTAMP '{cutoff} 00:00:00Z'"
        )
        .dropna(subset=["customer_id", "product_id"])
        .select("customer_id", "product_id", "event_time")
    )
    account_index = _index_values(interactions, "customer_id", "account")
    product_index = _index_values(interactions, "product_id", "product")
    seen = materialize(
        lookup(
            lookup(interactions, account_index, "customer_id", "inner"),
            product_index,
            "product_id",
            "inner",
        )
        .groupBy(*alias_expressions(customer_id="account", product_id="product"))
        .agg(*alias_expressions(first_seen="min(event_time)")),
        "seen",
    )
    ranked = _recommend_top_products(seen, count).withColumnsRenamed(
        {"customer_id": "account", "product_id": "product"}
    )
    ranked = lookup(ranked, product_index, "product", "inner").join(
        account_index, "account"
    )
    return ranked.select("customer_id", "item_rank", "product_id", "score")


def _index_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """Map each distinct value of ``column`` to a non-negative, order-preserving index in the column ``name``."""
    values = df.select(column).distinct().orderBy(column)
    return materialize(
        values.selectExpr(column, f"monotonically_increasing_id() AS {name}"),
        f"{name}-numbers",
    )


def _recommend_top_products(seen: DataFrame, count: int) -> DataFrame:
    """Return each account's top unseen products with ``score`` and ``item_rank``. Both ids are integer indices."""
    products = _cluster_products(seen)
    cluster_interactions = (
        lookup(seen, products, "product_id")
        .selectExpr(
            "customer_id", f"explode(array(shelf, {_GLOBAL_CLUSTER_ID})) AS shelf"
        )
        .groupBy("customer_id", "shelf")
        .agg(*alias_expressions(picks="count(*)"))
    )
    positions = candidate_cluster_positions(cluster_interactions, count)
    candidates = lookup(
        positions, _rank_by_popularity(products), ["shelf", "place"], "inner"
    ).withColumn("shop_accounts", products.selectExpr("sum(accounts)").scalar())
    affinity = f"IF(shelf = {_GLOBAL_CLUSTER_ID}, 0, picks / (shelf_accounts + {CLUSTER_PRIOR}))"
    scores = (
        candidates.groupBy("customer_id", "product_id")
        .agg(
            *alias_expressions(
                score=f"max(accounts * ({affinity} + {GLOBAL_WEIGHT} / shop_accounts))"
            )
        )
        .join(seen, ["customer_id", "product_id"], "left_anti")
    )
    return top_per_key(
        scores, ["customer_id"], "score DESC, product_id", count, "item_rank"
    )


def candidate_cluster_positions(
    cluster_interactions: DataFrame, count: int
) -> DataFrame:
    """Return one row per cluster position (``place``) that may hold one of an account's top ``count`` unseen products.

    The account has seen ``picks`` products in the cluster, so the first ``picks + count`` positions suffice. For a
    scraper that is most of the catalogue, so positions are repartitioned in blocks before exploding to avoid skew.
    """
    last_position = f"picks + {count - 1}"
    block_start = f"block * {POSITIONS_PER_BLOCK}"
    positions = f"explode(sequence({block_start}, least({last_position}, {block_start} + {POSITIONS_PER_BLOCK - 1}))) AS place"
    num_partitions = int(
        cluster_interactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        cluster_interactions.selectExpr(
            "*",
            f"explode(sequence(0, ({last_position}) div {POSITIONS_PER_BLOCK})) AS block",
        )
        .repartition(num_partitions, "customer_id", "shelf", "block")
        .selectExpr(*cluster_interactions.columns, positions)
    )


def _build_transition_edges(seen: DataFrame) -> DataFrame:
    """Build symmetric edges weighted by how often two products were first seen consecutively, with any time gap."""
    transitions = aggregate_preceding_rows(
        seen,
        "max",
        "struct(first_seen, product_id)",
        key=["customer_id"],
        order="first_seen, product_id",
        slice_by=window_number("first_seen", HOUR),
        name="previous",
    )
    return (
        transitions.filter("previous IS NOT NULL")
        .selectExpr("product_id", "previous.product_id AS neighbour")
        .selectExpr(
            "stack(2, product_id, neighbour, neighbour, product_id) AS (product_id, neighbour)"
        )
        .groupBy("product_id", "neighbour")
        .agg(*alias_expressions(weight="count(*)"))
    )


def _cluster_products(seen: DataFrame) -> DataFrame:
    """Cluster products by label propagation, returning their popularity (``accounts``) and cluster (``shelf``).

    Each product joins the cluster where its edge weight most exceeds the weight expected from the cluster's volume.
    A self-loop weighted like the product's strongest edge keeps two neighbours from swapping labels indefinitely.
    """
    edges = materialize(_build_transition_edges(seen), "links")
    degrees = edges.groupBy("product_id").agg(
        *alias_expressions(degree="sum(weight)", strongest="max(weight)")
    )
    self_loops = degrees.selectExpr(
        "product_id", "product_id AS neighbour", "strongest AS weight", "degree"
    )
    votes = materialize(
        lookup(edges, degrees.drop("strongest"), "product_id").unionByName(self_loops),
        "votes",
    )
    total_weight = edges.selectExpr("coalesce(sum(weight), 1)").first()[0]

    labels = (
        lookup(
            votes,
            degrees.selectExpr("product_id AS neighbour", "degree AS reach"),
            "neighbour",
        )
        .groupBy("product_id", "degree")
        .agg(
            *alias_expressions(shelf="max(struct(weight, reach, neighbour)).neighbour")
        )
    )
    for _ in range(CLUSTERING_PASSES - 1):
        labels = materialize(labels, "shelves")
        cluster_weights = (
            lookup(
                votes,
                labels.selectExpr("product_id AS neighbour", "shelf"),
                "neighbour",
            )
            .groupBy("product_id", "degree", "shelf")
            .agg(*alias_expressions(weight="sum(weight)"))
        )
        labels = (
            lookup(
                cluster_weights,
                labels.groupBy("shelf").agg(*alias_expressions(volume="sum(degree)")),
                "shelf",
            )
            .groupBy("product_id", "degree")
            .agg(
                *alias_expressions(
                    shelf=f"max(struct(weight - degree * (volume / {total_weight}) AS surplus, shelf)).shelf"
                )
            )
        )
    popularity = seen.groupBy("product_id").agg(*alias_expressions(accounts="count(*)"))
    return materialize(
        popularity.join(labels, "product_id", "left").selectExpr(
            "product_id", "accounts", "coalesce(shelf, product_id) AS shelf"
        ),
        "products",
    )


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Rank products by popularity, then id, within their cluster and globally. ``place`` is the zero-based rank."""
    memberships = products.selectExpr(
        "product_id",
        "accounts",
        f"explode(array(shelf, {_GLOBAL_CLUSTER_ID})) AS shelf",
    )
    ranked = aggregate_preceding_rows(
        memberships,
        "sum",
        "1",
        key=["shelf"],
        order="accounts DESC, product_id",
        slice_by=f"struct(-accounts AS rarity, product_id div {PRODUCTS_PER_SLICE} AS stretch)",
        name="place",
    )
    return lookup(
        ranked,
        products.groupBy("shelf").agg(
            *alias_expressions(shelf_accounts="sum(accounts)")
        ),
        "shelf",
    )
