"""Exact co-occurrence counts for item pairs that appear in at least two baskets of any size.

Enumerating a basket's pairs is quadratic, so it is done only for regular-sized baskets. A pair in a large basket
matters only if it also appears in a second basket. Either that basket is regular and has already generated the
pair, or it is also large and the pair lies in their intersection. Large baskets are therefore only
probed and intersected, never exploded into all their pairs.
"""

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize

MAX_REGULAR_BASKET_SIZE = 100
# Pair generation for the intersection of two large baskets is split into this many tiles.
OVERLAP_TILES = 64


def find_frequent_pairs(
    df: DataFrame, basket: str, item: str, ordinary_size: int = MAX_REGULAR_BASKET_SIZE
) -> DataFrame:
    """Return one row per pair ``item_a < item_b`` that appears in at least two baskets.

    ``together`` counts the baskets with both items, ``baskets_a`` and ``baskets_b`` those with each item, and
    ``all_baskets`` those with any item. Items are deduplicated within each basket, and nulls are ignored.
    """
    basket_items = materialize(
        df.selectExpr(f"{basket} AS basket", f"{item} AS item").dropna().distinct(),
        "baskets",
    )
    basket_sizes = basket_items.groupBy("basket").agg(
        *alias_expressions(size="count(*)")
    )
    # Safe to collect: n basket-item rows have fewer than sqrt(2n) distinct basket sizes.
    histogram = dict(basket_sizes.groupBy("size").count().collect())
    size_threshold = _find_basket_size_threshold(histogram, ordinary_size)

    frequent_items = (
        basket_items.groupBy("item")
        .agg(*alias_expressions(baskets="count(*)"))
        .filter("baskets > 1")
    )
    basket_items = lookup(basket_items, frequent_items, "item", "inner").selectExpr(
        "basket", "struct(item, baskets) AS member"
    )
    if max(histogram, default=0) <= size_threshold:
        pair_counts = (
            _generate_basket_pairs(basket_items)
            .groupBy("a", "b")
            .agg(*alias_expressions(together="count(*)"))
        )
    else:
        large_baskets = basket_sizes.filter(f"size > {size_threshold}")
        pair_counts = _count_pairs_with_large_baskets(
            lookup(basket_items, large_baskets, "basket", "left_anti"),
            lookup(basket_items, large_baskets, "basket", "left_semi"),
        )
    return pair_counts.filter("together > 1").selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "together",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        f"{sum(histogram.values())}L AS all_baskets",
    )


def _find_basket_size_threshold(histogram: dict[int, int], ordinary_size: int) -> int:
    """Return the size above which a basket is large, meaning its items outnumber the baskets at least as big.

    This bounds both the number of large baskets and the size of regular ones by sqrt(n), for n basket-item rows.
    The threshold is never below ``ordinary_size``.
    """
    cumulative_count = 0
    for size in sorted(histogram, reverse=True):
        cumulative_count += histogram[size]
        if size <= cumulative_count:
            return max(size, ordinary_size)
    return ordinary_size


def _explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    return df.selectExpr(
        "*", f"posexplode({array_col}) AS (_index, {first_col})"
    ).selectExpr(
        "*",
        f"explode(slice({array_col}, _index + 2, size({array_col}))) AS {second_col}",
    )


def _generate_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        *alias_expressions(members="sort_array(collect_list(member))")
    )
    return _explode_pairs(baskets, "members", "a", "b").select("a", "b")


def _count_pairs_with_large_baskets(
    regular_df: DataFrame, large_df: DataFrame
) -> DataFrame:
    inverted_index = materialize(
        large_df.groupBy("member").agg(
            *alias_expressions(giants="sort_array(collect_list(basket))")
        ),
        "giants",
    )
    candidates = (
        _generate_basket_pairs(regular_df)
        .selectExpr("a", "b", "1 AS listed")
        .unionByName(
            _find_large_basket_pairs(inverted_index).selectExpr("a", "b", "0 AS listed")
        )
        .groupBy("a", "b")
        .agg(*alias_expressions(listed="sum(listed)"))
    )
    joined = lookup(
        lookup(candidates, inverted_index.toDF("a", "giants_a"), "a"),
        inverted_index.toDF("b", "giants_b"),
        "b",
    )
    large_basket_count = "coalesce(array_size(array_intersect(giants_a, giants_b)), 0)"
    return joined.selectExpr("a", "b", f"listed + {large_basket_count} AS together")


def _find_large_basket_pairs(inverted_index: DataFrame) -> DataFrame:
    """Return the item pairs shared by two large baskets, all of which meet the minimum support."""
    join_keys = ["first", "second", "tile"]
    num_partitions = int(
        inverted_index.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    overlaps = _explode_pairs(inverted_index, "giants", "first", "second")
    left = overlaps.selectExpr(
        "first", "second", f"pmod(hash(member), {OVERLAP_TILES}) AS tile", "member AS a"
    )
    right = overlaps.selectExpr(
        "first",
        "second",
        f"explode(sequence(0, {OVERLAP_TILES - 1})) AS tile",
        "member AS b",
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter("a < b")
    )
