"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from marketloom.errors import SchemaMismatchError
from marketloom.operators.graph import connected_components, page_rank
from marketloom.operators.joins import as_of_join, lookup
from marketloom.operators.pairs import find_frequent_pairs
from marketloom.operators.ranking import first_per_key
from marketloom.operators.running import aggregate_preceding_rows, with_quantile_slices
from tests.comparison import to_sorted_rows
from tests.frames import create_df
from tests.odd_data import START


def test_first_per_key_keeps_entire_first_row_including_nulls(spark):
    df = create_df(
        spark,
        "k string, v string, n long",
        [("a", "later", 9), ("a", None, 2), ("b", "only", 5)],
    )
    assert to_sorted_rows(first_per_key(df.repartition(3), ["k"], "n")) == [
        ("a", None, 2),
        ("b", "only", 5),
    ]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(SchemaMismatchError):
        lookup(
            create_df(spark, "k int", [(1,)]), create_df(spark, "k long", [(1,)]), "k"
        )


@pytest.mark.parametrize("fold", ["sum", "min", "max"])
def test_aggregate_preceding_rows_matches_brute_force(spark, fold):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), i**3, rng.choice([None, *range(-50, 50)]))
        for i in range(200)
    ]
    sliced_df = with_quantile_slices(
        create_df(spark, "k string, n long, v long", rows), "n", "part"
    )
    result_df = aggregate_preceding_rows(
        sliced_df, fold, "v", key=["k"], order="n", slice_by="part", name="so_far"
    )

    def compute_expected(key, position):
        preceding = [
            v for k, n, v in rows if k == key and n < position and v is not None
        ]
        return (
            sum(preceding)
            if fold == "sum"
            else {"min": min, "max": max}[fold](preceding, default=None)
        )

    assert to_sorted_rows(result_df.select("n", "so_far")) == [
        (n, compute_expected(k, n)) for k, n, _ in rows
    ]
    assert (
        max(count for _, count in sliced_df.groupBy("part").count().collect())
        < len(rows) / 4
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force(spark, forward):
    rng = random.Random(2)
    rows, events = (
        [
            (rng.choice("aab"), START + timedelta(seconds=20 * rng.randrange(150)), i)
            for i in range(count)
        ]
        for count in (150, 50)
    )
    joined_df = as_of_join(
        create_df(spark, "k string, asked timestamp, id int", rows),
        create_df(spark, "k string, seen timestamp, event int", events + events[:5]),
        key=["k"],
        row_time="asked",
        event_time="seen",
        within_seconds=100,
        forward=forward,
    )

    def find_match(key, row_ts):
        sign, nearest = (1, min) if forward else (-1, max)
        candidates = [
            (ts, n)
            for k, ts, n in events
            if k == key and 0 <= sign * (ts - row_ts).total_seconds() <= 100
        ]
        return nearest(candidates)[1] if candidates else None

    assert to_sorted_rows(joined_df.select("id", "match.event")) == [
        (n, find_match(k, ts)) for k, ts, n in rows
    ]


@pytest.mark.parametrize("giant_sizes", [(), (60,), (60, 45, 30)])
def test_frequent_pairs_are_exact_with_and_without_oversized_baskets(
    spark, giant_sizes
):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(70), size))
        for size in (*giant_sizes, *rng.choices(range(1, 5), k=150))
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = create_df(
        spark, "b int, i int", [*basket_items, *basket_items[:20], (0, None), (None, 1)]
    )
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    support = Counter(item for _, item in basket_items)
    expected = [
        (a, b, n, support[a], support[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert to_sorted_rows(find_frequent_pairs(df, "b", "i", ordinary_size=5)) == sorted(
        expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(300), 300)
    star = range(1_000, 1_200)
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), (5_000, 5_000)]
    labelled = connected_components(create_df(spark, "a int, b int", edges)).collect()
    components = {
        frozenset(row.node for row in labelled if row.component == label)
        for _, label in labelled
    }
    assert components == {frozenset(chain), frozenset(star)}
    assert len(labelled) == 500


def test_page_rank_matches_power_iteration(spark):
    nodes = "abcde"
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("c", "a", 2), ("c", "d", 2)]
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 0.2)
    for _ in range(7):
        dangling_share = (
            sum(scores[node] for node in nodes if not out_weights[node]) / 5
        )
        scores = {
            node: 0.03
            + 0.85
            * (
                dangling_share
                + sum(scores[s] * w / out_weights[s] for s, t, w in edges if t == node)
            )
            for node in nodes
        }
    ranks_df = page_rank(
        create_df(spark, "n string", list(nodes)),
        create_df(spark, "source string, target string, weight long", edges),
        7,
    )
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        scores, rel=1e-12
    )
