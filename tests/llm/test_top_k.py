from __future__ import annotations

import random

import pytest

from tests.llm.brute_force import top_k_candidates
from tests.llm.corpus import add_conflicting_columns
from tillstone.llm.top_k import TopK, quantize

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def search(spark, top_k, queries, candidates):
    dfs = (spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (queries, candidates))
    return sorted(
        map(
            tuple,
            top_k.search(
                *(add_conflicting_columns(df, "low", "row") for df in dfs)
            ).collect(),
        )
    )


@pytest.mark.parametrize(("largest", "bin_bits"), [(2, 2), (200, 10), (2**28, 15)])
def test_search_matches_brute_force_with_many_ties(shuffling_spark, largest, bin_bits):
    rng = random.Random(largest)
    vectors = [
        (n, [rng.randint(-largest, largest) if n % 3 else largest for _ in range(4)])
        for n in range(-5, 300)
    ]
    vectors += [vectors[5], (10, [1, 1]), (500, []), (510, [0, 0, 0, 0, largest])]
    queries = [row for row in vectors if row[0] % 10 == 0]
    top_k = TopK(5, bin_bits, block_queries=12, stripe_candidates=70)
    assert search(shuffling_spark, top_k, queries, vectors) == top_k_candidates(
        queries, vectors, 5
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = [(n, [1 - n, 2]) for n in range(count)]
    assert search(spark, TopK(5), vectors, vectors) == top_k_candidates(
        vectors, vectors, 5
    )


def test_raises_when_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        search(spark, TopK(1), [(1, [2**40])], [(2, [2**40])])


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    invalid_rows = [
        (2, None),
        (3, [1.0, None]),
        (4, [float("nan")]),
        (5, [-float("inf")]),
        (None, [1.0]),
    ]
    df = spark.createDataFrame(
        [(1, [0.5, -0.001, 0.0039]), *invalid_rows],
        "vec_id long, embedding array<float>",
    )
    assert list(
        map(tuple, quantize(add_conflicting_columns(df, "vector"), 256).collect())
    ) == [(1, [128, -1, 0])]
