"""Exact frequent itemset mining up to a given itemset size, for baskets of any size.

Only frequent itemsets are extended, one item at a time (Eclat; Zaki, 2000). For each frequent prefix and each basket
containing it, a list stores the items that extend the prefix to a frequent itemset. Each pair of items in a list forms
a candidate of the next size. Items are ordered by ascending support, which keeps the lists short and means that the
most frequent item is never a prefix.

Two optimizations limit skew from large baskets. Neither affects the support counts:

* A frequent itemset needs `min_count` baskets, so the `min_count - 1` largest cannot make one frequent on their own.
  If oversized, they are excluded from candidate generation. Each item instead has a bitmask with one bit per excluded
  basket, and a candidate's support is incremented for each bit that is set in all of its items.
* Any remaining oversized basket is split into tiles, so that no row holds a long list and each pair of tiles can be
  processed in any task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, desc, expr, lit, when

from tillstone.operators.joins import join_null_safe, join_on_id
from tillstone.sources.scratch import materialize, materialize_with_metrics

# Item count above which a basket is oversized. Also the approximate tile size.
LIST_SIZE = 256

_BITS_PER_ITEM = 63

# A candidate is a prefix plus two items; `shared` is the bitwise AND of all its items' bitmasks.
_CANDIDATE_COLUMNS = ["first", "second", "prefix"]


@dataclass(frozen=True)
class Itemsets:
    """Result of `frequent_itemsets`.

    basket_count: the number of baskets.
    items: `item` and `baskets` (support count) for all items, including infrequent ones.
    by_size: frequent itemsets keyed by size (2 and up), as `items` in ascending order and `baskets`.
    """

    basket_count: int
    items: DataFrame
    by_size: dict[int, DataFrame]


def frequent_itemsets(
    df: DataFrame, min_count: int, max_size: int, list_size: int = LIST_SIZE
) -> Itemsets:
    """Find the itemsets of 2 to `max_size` items that occur in at least `min_count` baskets.

    `df` has the non-null integer columns `basket` and `item`. Duplicate rows are ignored.
    """
    df = materialize(
        df.selectExpr("bigint(basket) AS basket", "bigint(item) AS item").distinct()
    )
    sizes, metrics = materialize_with_metrics(
        df.groupBy("basket").count(),
        baskets="count(*)",
        oversized=f"count_if(count > {list_size})",
    )
    excluded_count = min(metrics["oversized"], min_count - 1, _BITS_PER_ITEM)
    excluded_baskets = [
        row.basket
        for row in sizes.orderBy(desc("count"), "basket").take(excluded_count)
    ]
    is_tiled = metrics["oversized"] > excluded_count

    items = materialize(_count_items(df, excluded_baskets))
    frequent_items = items.where(f"baskets >= {min_count}")
    members = join_on_id(
        df.where(~col("basket").isin(excluded_baskets)), frequent_items, "item"
    )
    if is_tiled:
        tiles = sizes.where(f"count > {list_size}").selectExpr(
            "basket", f"int(ceil(count / {list_size})) AS tiles"
        )
        members = join_on_id(members, tiles, "basket", "left")
    members = members.selectExpr(
        "CAST(array() AS array<bigint>) AS prefix",
        "basket",
        "coalesce(tiles, 1) AS tiles" if is_tiled else "1 AS tiles",
        "struct(baskets, item, bits) AS member",
    )

    by_size = {}
    for size in range(2, max_size + 1):
        item_lists = _collect_item_lists(members)
        candidates = _generate_candidates(
            materialize(item_lists) if size < max_size or is_tiled else item_lists,
            is_tiled,
        )
        support = candidates.groupBy(*_CANDIDATE_COLUMNS).agg(
            expr("count(*) + bit_count(min(shared)) AS baskets")
        )
        frequent = materialize(support.where(f"baskets >= {min_count}"))
        by_size[size] = frequent.selectExpr(
            "sort_array(concat(prefix, array(first, second))) AS items", "baskets"
        )
        members = join_null_safe(
            candidates, frequent.select(*_CANDIDATE_COLUMNS), _CANDIDATE_COLUMNS, "semi"
        ).selectExpr(
            "concat(prefix, array(first)) AS prefix",
            "basket",
            "tiles",
            "struct(second_baskets AS baskets, second AS item, shared AS bits) AS member",
        )
    return Itemsets(metrics["baskets"], items.drop("bits"), by_size)


def _count_items(df: DataFrame, excluded_baskets: list[int]) -> DataFrame:
    basket_bit = lit(0).cast("bigint")
    for position, basket in enumerate(excluded_baskets):
        basket_bit = when(col("basket") == basket, 1 << position).otherwise(basket_bit)
    return df.groupBy("item").agg(
        expr("count(*) AS baskets"), bit_or(basket_bit).alias("bits")
    )


def _collect_item_lists(members: DataFrame) -> DataFrame:
    """Collect a sorted item list per prefix, basket and tile. Drop untiled single-item lists, which yield no pairs."""
    tiled = members.selectExpr("*", "pmod(hash(member.item), tiles) AS tile")
    # Spark sorts by the grouping keys, which is much faster when the first is a high-cardinality numeric column.
    lists = tiled.groupBy("basket", "prefix", "tiles", "tile").agg(
        expr("sort_array(collect_list(member)) AS list")
    )
    return lists.where("size(list) > 1 OR tiles > 1")


def _generate_candidates(item_lists: DataFrame, is_tiled: bool) -> DataFrame:
    """Return one row per candidate and basket containing it, with the less frequent of the two new items first."""
    keys = ["prefix", "basket", "tiles"]
    first_items = item_lists.selectExpr("*", "posexplode(list) AS (place, a)")
    pairs = first_items.selectExpr(
        *keys, "a", "explode(slice(list, place + 2, size(list))) AS b"
    )
    if is_tiled:
        tiles = item_lists.where("tiles > 1")
        earlier_tiles = "explode(sequence(0, tile - 1)) AS tile"
        replicated_tiles = tiles.where("tile > 0").selectExpr(
            *keys, "list AS guests", earlier_tiles
        )
        # A tile pair is a small row that is expensive to expand, so repartition across all shuffle partitions
        # instead of letting Spark coalesce them by size in bytes.
        n_partitions = int(
            item_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tile_pairs = join_null_safe(
            replicated_tiles, tiles, [*keys, "tile"]
        ).repartition(n_partitions, "prefix", "basket", "tile", col("guests")[0])
        cross_pairs = tile_pairs.selectExpr("*", "explode(guests) AS x").selectExpr(
            *keys, "x", "explode(list) AS y"
        )
        pairs = pairs.unionByName(
            cross_pairs.selectExpr(*keys, "least(x, y) AS a", "greatest(x, y) AS b")
        )
    return pairs.selectExpr(
        *keys,
        "a.item AS first",
        "b.item AS second",
        "b.baskets AS second_baskets",
        "a.bits & b.bits AS shared",
    )
