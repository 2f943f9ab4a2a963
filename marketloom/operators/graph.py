"""Connected components and PageRank, implemented with joins and aggregations that tolerate high-degree nodes."""

from itertools import count

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize

WALK_STEPS = 3
ITERATIONS_PER_CHECKPOINT = 5
_TELEPORT_NODE_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component``, given the undirected edges ``(a, b)``.

    Each component is labelled by one of its nodes. Nodes with only self-loops are excluded. Each
    iteration contracts every node into a neighbour and keeps only the edges between the merged groups, so
    the graph shrinks geometrically and even a long chain takes a logarithmic number of iterations
    (based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    for iteration in count():
        edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = materialize(edges, "edges")
        if contractions and edges.isEmpty():
            break
        contraction = materialize(_contract_nodes(edges, seed=iteration), "merges")
        contractions.append(contraction)
        edges = lookup(
            lookup(edges, contraction.toDF("a", "group_a"), "a"),
            contraction.toDF("b", "group_b"),
            "b",
        )
        edges = edges.selectExpr("group_a AS a", "group_b AS b")
    labels = contractions.pop()
    while contractions:
        labels = lookup(
            contractions.pop(), labels.toDF("component", "merged_into"), "component"
        )
        labels = labels.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative by following the lowest-hash neighbour for ``WALK_STEPS`` steps.

    The walk eventually alternates between two nodes, so the lower-hash of its last two nodes is
    chosen. A star graph of any size contracts in a single iteration.
    """

    def priority_expr(node: str) -> str:
        return f"struct(xxhash64({seed}, {node}) AS hash, {node} AS node)"

    # Nodes are never null, but the explicit filter lets every step of the walk reuse the same shuffle.
    pointers = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*alias_expressions(stop=f"min({priority_expr('neighbour')}).node"))
    )
    walks = pointers
    for _ in range(WALK_STEPS - 1):
        walks = lookup(walks, pointers.toDF("stop", "next_stop"), "stop")
        walks = walks.selectExpr("node", "stop AS stop_before", "next_stop AS stop")
    return walks.selectExpr(
        "node",
        f"least({priority_expr('stop_before')}, {priority_expr('stop')}).node AS component",
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores, returning ``in_links`` and ``score`` per ``node``.

    ``nodes`` has a single column of node ids, and ``edges`` has one row per ``(source, target,
    weight)``. Dangling nodes (no outgoing edges) distribute their score evenly to all nodes, so scores sum to 1.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0, target, 0 * weight, 1) AS (node, out_weight, in_links)"
    )
    indexed_nodes = materialize(
        endpoints.unionByName(
            nodes.toDF("node").selectExpr("node", "0 AS out_weight", "0 AS in_links")
        )
        .groupBy("node")
        .agg(*alias_expressions(out_weight="sum(out_weight)", in_links="sum(in_links)"))
        .selectExpr("*", "monotonically_increasing_id() AS id"),
        "nodes",
    )
    num_nodes, num_dangling = indexed_nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(out_weight = 0)"
    ).first()
    transitions = materialize(
        _build_transition_matrix(indexed_nodes, edges, num_nodes, damping), "flows"
    )

    teleport_sql = f"SELECT {_TELEPORT_NODE_ID}L AS id, {1 - damping + damping * num_dangling / num_nodes!r}D AS score"
    scores = indexed_nodes.selectExpr("id", f"1D / {num_nodes} AS score").unionByName(
        nodes.sparkSession.sql(teleport_sql)
    )
    for iteration in range(1, iterations + 1):
        scores = (
            lookup(transitions, scores, "id", "inner")
            .groupBy("receiver")
            .agg(
                *alias_expressions(
                    score=f"sum(share * score) + IF(receiver = {_TELEPORT_NODE_ID}, {1 - damping!r}D, 0)"
                )
            )
            .toDF("id", "score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return indexed_nodes.join(scores, "id").select("node", "in_links", "score")


def _build_transition_matrix(
    indexed_nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Return the ``share`` of its score that each ``id`` sends to each ``receiver`` in one iteration.

    A virtual teleport node holds the score to be distributed evenly, and contributions to dangling nodes are
    also credited to it. Each iteration is then one join and one sum, with no total to collect in between.
    """
    senders = indexed_nodes.selectExpr("node AS source", "id", "out_weight")
    receivers = indexed_nodes.selectExpr(
        "node AS target", "id AS receiver", "out_weight = 0 AS dead_end"
    )
    edge_shares = lookup(
        lookup(edges, senders, "source"), receivers, "target"
    ).selectExpr(
        "id", "receiver", "dead_end", f"{damping!r}D * weight / out_weight AS share"
    )
    teleport_shares = receivers.selectExpr(
        f"{_TELEPORT_NODE_ID}L AS id",
        "receiver",
        "dead_end",
        f"1D / {num_nodes} AS share",
    )
    dangling_share_expr = (
        f"struct({_TELEPORT_NODE_ID}L AS receiver, {damping!r}D * share AS share)"
    )
    return edge_shares.unionByName(teleport_shares).selectExpr(
        "id",
        f"inline(slice(array(struct(receiver, share), {dangling_share_expr}), 1, IF(dead_end, 2, 1)))",
    )
