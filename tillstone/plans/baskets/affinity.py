"""Product affinity: frequent pairs, bundles and centrality in the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone.operators.graphs import page_rank
from tillstone.operators.itemsets import Itemsets, frequent_itemsets
from tillstone.operators.joins import join_on_id

# Minimum support count. Co-occurrence in fewer baskets is treated as noise.
MIN_BASKETS = 5


def find_product_pairs(
    facts_df: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence in both directions and lift."""
    itemsets = _mine_itemsets(facts_df, min_baskets, 2)
    pairs_df = itemsets.by_size[2].selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS basket_count"
    )
    for side in "ab":
        item_counts_df = itemsets.items.selectExpr(
            f"item AS product_{side}", f"baskets AS baskets_{side}"
        )
        pairs_df = join_on_id(pairs_df, item_counts_df, f"product_{side}")
    return pairs_df.selectExpr(
        "product_a",
        "product_b",
        "basket_count",
        "basket_count / baskets_a AS confidence_ab",
        "basket_count / baskets_b AS confidence_ba",
        f"basket_count / baskets_a * {itemsets.basket_count} / baskets_b AS lift",
    )


def find_product_bundles(
    facts_df: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return frequent itemsets of three or four products, with ids ascending. `product_d` is null for sets of three."""
    itemsets = _mine_itemsets(facts_df, min_baskets, 4)
    product_exprs = [
        f"get(items, {index}) AS product_{suffix}"
        for index, suffix in enumerate("abcd")
    ]
    return (
        itemsets.by_size[3]
        .unionByName(itemsets.by_size[4])
        .selectExpr(*product_exprs, "baskets AS basket_count")
    )


def compute_product_centrality(
    facts_df: DataFrame,
    min_baskets: int = MIN_BASKETS,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Compute the PageRank of every product sold, using frequent pairs as edges weighted by basket count."""
    itemsets = _mine_itemsets(facts_df, min_baskets, 2)
    edges_df = itemsets.by_size[2].selectExpr(
        "items[0] AS node", "items[1] AS other", "baskets AS weight"
    )
    ranks_df = page_rank(
        itemsets.items.selectExpr("item AS node"), edges_df, damping, iterations
    )
    return ranks_df.withColumnRenamed("node", "product_id")


def _mine_itemsets(facts_df: DataFrame, min_baskets: int, max_size: int) -> Itemsets:
    return frequent_itemsets(
        facts_df.selectExpr("order_id AS basket", "product_id AS item"),
        min_baskets,
        max_size,
    )
