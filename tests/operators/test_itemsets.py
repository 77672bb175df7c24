from __future__ import annotations

import random

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df
from tillstone.operators.itemsets import frequent_itemsets


@pytest.mark.parametrize(
    ("min_count", "list_size"),
    [
        pytest.param(3, 256, id="no basket is oversized"),
        pytest.param(5, 10, id="the oversized baskets are set aside"),
        pytest.param(3, 4, id="further baskets are tiled"),
        pytest.param(1, 4, id="none can be set aside"),
    ],
)
def test_counts_are_exact_for_every_large_basket_strategy(spark, min_count, list_size):
    rng = random.Random(0)
    basket_sizes = [40, 35, 30, 30, *rng.choices(range(1, 9), k=40)]
    rows = [
        (basket, item)
        for basket, size in enumerate(basket_sizes)
        for item in rng.choices(range(-3, 15), k=size)
    ]
    result = frequent_itemsets(
        create_df(spark, "basket bigint, item bigint", rows), min_count, 4, list_size
    )
    assert result.basket_count == len(basket_sizes)
    assert_same_rows(
        result.items.selectExpr("array(item)", "baskets"),
        brute_force.itemsets(rows, 1, 1),
    )
    for size in (2, 3, 4):
        assert_same_rows(
            result.by_size[size], brute_force.itemsets(rows, size, min_count)
        )


def test_basket_with_all_items_is_not_exploded_into_pairs(spark):
    num_items = 60_000
    small_baskets_df = spark.range(num_items).selectExpr(
        "id DIV 2 AS basket", "id AS item"
    )
    full_basket_df = spark.range(num_items).selectExpr("-1 AS basket", "id AS item")
    pairs_df = frequent_itemsets(small_baskets_df.union(full_basket_df), 2, 2).by_size[
        2
    ]
    assert_same_rows(
        pairs_df, [((item, item + 1), 2) for item in range(0, num_items, 2)]
    )
