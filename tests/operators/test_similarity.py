from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.brute_force import edit_distance
from tests.support import assert_same_rows, get_final_plan, create_df
from tillstone.operators.similarity import MAX_SEGMENTS, find_pairs_within_one_edit

SCHEMA = "id bigint, block int, text string"


def with_typo(text: str, rng: random.Random) -> str:
    position = rng.choice([0, len(text) - 1, len(text), rng.randrange(len(text))])
    return (
        text[:position]
        + rng.choice(["", "a", "😀"])
        + text[position + rng.randint(0, 1) :]
        or "a"
    )


@pytest.mark.parametrize("length", [2, 6, MAX_SEGMENTS, 2 * MAX_SEGMENTS + 7])
def test_finds_each_pair_within_one_edit_exactly_once(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé", k=length))]
    for _ in range(45):
        texts.append(with_typo(rng.choice(texts[:6]), rng))
    rows = [(row_id, rng.randint(0, 1), text) for row_id, text in enumerate(texts, -5)]
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    pairs_df = find_pairs_within_one_edit(
        create_df(spark, SCHEMA, rows), ["block"], shard_rows=2
    )
    assert {distance for *_, distance in distances} > {0, 1}
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= 1])


def test_large_block_avoids_all_pairs_comparison(spark):
    dissimilar_df = spark.range(60_000).selectExpr(
        "id", "0 AS block", "left(md5(string(id)), 12) AS text"
    )
    near_duplicates_df = create_df(
        spark, SCHEMA, [(-1, 0, "ann lee"), (-2, 0, "anne lee")]
    )
    assert_same_rows(
        find_pairs_within_one_edit(dissimilar_df.union(near_duplicates_df), ["block"]),
        [(-2, -1, 1)],
    )


def test_texts_and_signatures_are_not_broadcast(spark):
    near_duplicates_df = spark.range(2000).selectExpr(
        "id", "0 AS block", "md5(string(id DIV 2)) || id % 2 AS text"
    )
    assert "BroadcastExchange" not in get_final_plan(
        find_pairs_within_one_edit(near_duplicates_df, ["block"])
    )
