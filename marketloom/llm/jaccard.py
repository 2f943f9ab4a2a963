"""Exact Jaccard similarity self-join on document word shingles, without materializing the matching pairs.

1. Deduplicate identical texts and build an ordered shingle set and prefix signatures for each (see ``shingles``).
2. Assign each set a leader: the lowest-rarity set that shares a signature with it. Followers within half the distance
   threshold of their leader form its core. By the triangle inequality, all sets in a core match each other.
3. Follow leader pointers up to an ancestor (``head``). The head's core and each large core form their own candidate
   groups (``ward``), and all other sets under that head share one. A cluster of loosely similar documents therefore
   has few candidate groups, regardless of how many leaders it has.
4. Hash-partition each candidate group into cells of bounded size. Replicate each set to the cells of every group it
   shares a signature with, and verify each pair of cells as one tile.

Large clusters of nearly identical documents take linear work. Only loosely similar sets are compared pairwise, in
dense tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.llm.documents import TEXT_EXPR, select_id_and_text, select_retained_docs
from marketloom.llm.shingles import build_ordered_sets
from marketloom.operators.graph import connected_components
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize

# Target number of shingles per cell. Each set counts as at least ``MIN_SET_WEIGHT`` shingles.
CELL_WEIGHT = 500_000
MIN_SET_WEIGHT = 500
MATRIX_ENTRIES = 4_000_000
# The next two settings affect only where a pair is verified, not the result. Capping the steps from a leader to its
# head prevents a long chain of gradually changing texts from becoming a single candidate group.
LEADER_RESOLUTION_STEPS = 4
# Below this size, replicating a whole group to a core costs more than comparing the core's sets pairwise.
LARGE_CORE_THRESHOLD = 200


def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, cell_weight: int = CELL_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept`` and ``text_sha256`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct ``width``-word
    n-grams, or a single shingle of all its words if it is shorter. Shingles are compared by 64-bit hash. Two documents
    match if their Jaccard similarity is at least ``percent`` / 100. ``n_links`` is the number of other rows a row
    matches. ``component_id`` is the smallest id in its connected component, and that document is marked ``kept``.

    Null, empty or blank text has no shingles and no matches. A null id represents a component only if it has no other
    id. Duplicate rows match each other, and rows that share an id are each evaluated on their own full text.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is from 1 to 100 percent"
        )
    texts_df = select_id_and_text(docs).selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest"
    )
    digests_df = materialize(
        texts_df.selectExpr("doc_id", "digest", "octet_length(text) AS bytes"),
        "members",
    )
    text_bytes = digests_df.selectExpr(
        "coalesce(sum(bytes + length(digest)), 0)"
    ).first()[0]
    sets_df = materialize(
        build_ordered_sets(texts_df, text_bytes, width, percent), "sets"
    )
    followers_df = materialize(_assign_leaders(sets_df, percent), "followers")
    components_df = _resolve_components(
        materialize(
            _build_similarity_edges(followers_df, percent, cell_weight), "links"
        ),
        followers_df,
    )

    labelled_df = sets_df.select("digest", "node", "size", "copies", "first_id").join(
        components_df, "node", "left"
    )
    component_id_expr = "CASE WHEN size = 0 THEN doc_id WHEN keeper IS NULL THEN first_id ELSE keeper.first_id END"
    return lookup(digests_df, labelled_df, "digest", "inner").selectExpr(
        "doc_id",
        "size AS n_shingles",
        f"{component_id_expr} AS component_id",
        "IF(size = 0, 0, copies - 1 + coalesce(partners, 0)) AS n_links",
        f"doc_id <=> {component_id_expr} AND coalesce(keeper.digest = digest, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return exactly one full row per ``find_near_duplicates`` component, even if the retained row is repeated."""
    return select_retained_docs(
        docs,
        find_near_duplicates(docs, width, percent).filter("kept"),
        f"sha2({TEXT_EXPR}, 256)",
    )


def _assign_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Return sets with shared signatures (``postings``), their ``leader`` and a core membership flag (``close``)."""
    postings_df = sets.selectExpr(
        "node", "rarity", "indexed", "posexplode(signatures) AS (place, signature)"
    )
    postings_df = postings_df.selectExpr(
        "signature", "node", "rarity", "place < indexed AS indexed"
    )
    buckets_df = (
        postings_df.groupBy("signature")
        .agg(
            *alias_expressions(
                typical="min(struct(rarity, node))",
                meeting="count(*) > 1 AND bool_or(indexed)",
            )
        )
        .filter("meeting")
    )
    followers_df = (
        lookup(postings_df, buckets_df, "signature", "inner")
        .groupBy("node")
        .agg(
            *alias_expressions(
                leader="min(typical).node",
                postings="collect_list(struct(signature, indexed))",
            )
        )
    )
    eligible_df = sets.filter("rarity IS NOT NULL").select(
        "node", "digest", "first_id", "copies", "size", "shared"
    )
    leader_sets_df = eligible_df.selectExpr("node AS leader", "shared AS centre")
    distance_expr = (
        "size + array_size(centre) - 2 * array_size(array_intersect(shared, centre))"
    )
    return (
        lookup(
            eligible_df.join(followers_df, "node"), leader_sets_df, "leader", "inner"
        )
        .selectExpr(
            "*",
            f"{100 + percent} * ({distance_expr}) <= {100 - percent} * size AS close",
        )
        .selectExpr("*", f"greatest(array_size(shared), {MIN_SET_WEIGHT}) AS weight")
        .drop("centre")
    )


def _build_candidate_groups(followers_df: DataFrame, cell_weight: int) -> DataFrame:
    """Map each (``leader``, ``close``) pair to its candidate group (``ward``) and that group's number of ``cells``.

    If the group is a ``core``, ``hub`` is its representative node and ``ward_copies`` is its row count.
    """
    subgroups_df = followers_df.groupBy("leader", "close").agg(
        *alias_expressions(
            head="leader",
            sets="count(*)",
            weight="sum(weight)",
            hub="min(node)",
            ward_copies="sum(copies)",
        )
    )
    for _ in range(LEADER_RESOLUTION_STEPS):
        subgroups_df = lookup(
            subgroups_df,
            followers_df.selectExpr("node AS head", "leader AS above"),
            "head",
            "inner",
        )
        subgroups_df = subgroups_df.drop("head").withColumnRenamed("above", "head")
    subgroups_df = subgroups_df.selectExpr(
        "*", f"close AND (leader = head OR sets >= {LARGE_CORE_THRESHOLD}) AS core"
    )
    subgroups_df = materialize(
        subgroups_df.selectExpr("*", "IF(core, 2 * leader + 1, 2 * head) AS ward"),
        "wards",
    )
    cell_counts_df = subgroups_df.groupBy("ward").agg(
        *alias_expressions(cells=f"least(sum(sets), ceil(sum(weight) / {cell_weight}))")
    )
    return lookup(subgroups_df, cell_counts_df, "ward", "inner").drop(
        "head", "sets", "weight"
    )


def _build_similarity_edges(
    followers_df: DataFrame, percent: int, cell_weight: int
) -> DataFrame:
    """Return edges from a ``node`` to a ``root`` in its component, each with a partial match count (``partners``)."""
    assigned_df = lookup(
        followers_df,
        _build_candidate_groups(followers_df, cell_weight),
        ["leader", "close"],
        "inner",
    )
    assigned_df = assigned_df.selectExpr("*", "pmod(xxhash64(node), cells) AS cell")
    postings_df = assigned_df.selectExpr(
        "node", "ward", "core", "cell", "cells", "inline(postings)"
    )
    target_groups_df = postings_df.groupBy(
        "signature", *alias_expressions(host="ward")
    ).agg(
        *alias_expressions(
            host_cells="max(cells)", host_indexed="bool_or(indexed)", holders="count(*)"
        )
    )
    source_cell_expr = "struct(ward, cell)"
    target_cell_expr = "struct(host AS ward, host_cell AS cell)"
    candidates_df = (
        lookup(postings_df, target_groups_df, "signature", "inner")
        .filter(
            "(indexed OR host_indexed) AND (host <> ward OR NOT core AND holders > 1)"
        )
        .select("node", "ward", "cell", "host", "host_cells")
        .distinct()
        .join(followers_df.select("node", "copies", "size", "shared"), "node")
        .selectExpr("*", "explode(sequence(0, host_cells - 1)) AS host_cell")
        .selectExpr(
            "node",
            "copies",
            "size",
            "shared",
            f"sort_array(array({source_cell_expr}, {target_cell_expr})) AS tile",
            f"{source_cell_expr} AS home",
        )
        .selectExpr(
            "* EXCEPT (home)", "home = tile[0] AS is_row", "home = tile[1] AS is_column"
        )
    )
    verified_edges_df = candidates_df.groupBy("tile").applyInArrow(
        lambda tile: _verify_tile(tile, percent),
        "node bigint, root bigint, partners bigint",
    )
    core_edges_df = assigned_df.filter("core").selectExpr(
        "node", "hub AS root", "ward_copies - copies AS partners"
    )
    return verified_edges_df.unionByName(core_edges_df)


def _resolve_components(edges_df: DataFrame, followers_df: DataFrame) -> DataFrame:
    """Return each matched ``node`` with its match count (``partners``) and component representative (``keeper``)."""
    labelled_df = (
        connected_components(edges_df.selectExpr("node AS a", "root AS b"))
        .join(
            edges_df.groupBy("node").agg(*alias_expressions(partners="sum(partners)")),
            "node",
        )
        .join(followers_df.select("node", "first_id", "digest"), "node")
    )
    labelled_df = materialize(labelled_df, "components")
    representatives_df = labelled_df.groupBy("component").agg(
        *alias_expressions(keeper="min(struct(first_id IS NULL, first_id, digest))")
    )
    return lookup(labelled_df, representatives_df, "component", "inner").select(
        "node", "partners", "keeper"
    )


def _verify_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Count matches between two cells (or within one) and emit an edge from each matched set to its local root."""
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    rows = np.flatnonzero(tile["is_row"])
    columns = np.flatnonzero(tile["is_column"])
    intersection_sizes = _compute_intersection_sizes(
        tile["shared"].combine_chunks(), rows, columns
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(rows, columns)] = (
        100 + percent
    ) * intersection_sizes >= percent * (sizes[rows, None] + sizes[columns])
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    roots = np.full(len(nodes), -1)
    for start in matched_indices[np.argsort(nodes[matched_indices])]:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = nodes[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pa.table(
        {
            "node": nodes[matched_indices],
            "root": roots[matched_indices],
            "partners": adjacency[matched_indices] @ tile["copies"].to_numpy(),
        }
    )


def _compute_intersection_sizes(
    sets: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as chunked incidence matrix products over shingles in two or more sets."""
    _, shingles, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingles] > 1
    set_indices = sets.value_parent_indices().to_numpy()[is_shared]
    shingles = np.cumsum(counts > 1)[shingles[is_shared]] - 1
    num_shared = np.count_nonzero(counts > 1)
    chunk_size = max(1, MATRIX_ENTRIES // len(sets))
    sizes = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, num_shared, chunk_size):
        in_chunk = (shingles >= start) & (shingles < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[set_indices[in_chunk], shingles[in_chunk] - start] = 1
        sizes += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return sizes
