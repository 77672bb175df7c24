from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df
from tillstone.operators.graphs import connected_components, page_rank

RNG = random.Random(0)

GRAPHS = {
    "no edges": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (-(2**63), 2**63 - 1)],
    "shuffled chain": list(pairwise(RNG.sample(range(200), 200))),
    "hub with the largest id": [(leaf, 999) for leaf in range(100)],
    "sparse": [(RNG.randrange(150), RNG.randrange(150)) for _ in range(90)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_labels_nodes_with_min_id(spark, edges):
    components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "node bigint, other bigint", edges)),
        expected,
    )


@pytest.mark.parametrize(
    "edges", [[], [(0, 1, 5), (1, 2, 1), (0, 2, 2), (2, 3, 9), (5, 6, 1)]]
)
def test_page_rank_with_weights_and_isolated_nodes(shuffling_spark, edges):
    nodes_df = shuffling_spark.range(9).toDF("node")
    ranks_df = page_rank(
        nodes_df,
        create_df(shuffling_spark, "node bigint, other bigint, weight bigint", edges),
        0.85,
        7,
    )
    assert_same_rows(ranks_df, brute_force.page_rank(range(9), edges, 0.85, 7))
