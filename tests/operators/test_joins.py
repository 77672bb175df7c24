from __future__ import annotations

import pytest

from tests.support import assert_same_rows, get_final_plan, create_df
from tillstone.operators.joins import (
    BLOOM_FILTER_BITS,
    flag_parent_exists,
    join_id_list,
    join_on_id_bucket,
    join_null_safe,
    join_on_id,
    join_id_bitmap,
    build_id_bitmap,
    split_by_bloom_filter,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tillstone.sources.scratch import materialize

IDS = [1, 1, 2, None, -(2**63)]


@pytest.fixture
def sides(shuffling_spark):
    left_df = create_df(shuffling_spark, "row_no int, id bigint", enumerate(IDS))
    labels = [(1, "a"), (1, "b"), (None, "c"), (-(2**63), "d"), (3, "e")]
    right_df = create_df(shuffling_spark, "id bigint, label string", labels)
    return left_df, right_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_on_id_matches_builtin_join(sides, how):
    left_df, right_df = sides
    joined_df = join_on_id(left_df, right_df, "id", how)
    assert joined_df.columns[:2] == left_df.columns
    assert_same_rows(
        joined_df, left_df.join(right_df, "id", how).select(*joined_df.columns)
    )


def test_null_safe_semi_and_anti_joins_match_null_keys(sides):
    left_df, right_df = sides
    assert_same_rows(
        semi_join_null_safe(left_df, right_df.select("id")),
        [row for row in enumerate(IDS) if row[1] != 2],
    )
    assert_same_rows(anti_join_null_safe(left_df, right_df.select("id")), [(2, 2)])


def test_flag_parent_exists_preserves_row_count_and_never_matches_null(sides):
    flagged_df = flag_parent_exists(*sides, "id", "known").drop("id")
    assert_same_rows(flagged_df, enumerate([True, True, None, None, True]))


@pytest.mark.parametrize(
    "join",
    [
        join_on_id,
        lambda left_df, right_df, key: join_null_safe(left_df, right_df, [key]),
    ],
)
def test_skew_join_applies_between_aggregations_on_join_key(spark, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS amount"
    )
    distinct_keys_df = session.range(1000).selectExpr("id DIV 2 AS key").distinct()
    assert "skew=true" in get_final_plan(
        join(skewed_df, distinct_keys_df, "key").groupBy("key").sum("amount")
    )


def test_bitmap_list_and_bucket_joins_match_builtin_joins_on_boundary_ids(
    shuffling_spark,
):
    boundary_ids = [
        None,
        -(2**63),
        -65,
        -64,
        -17,
        -1,
        0,
        15,
        16,
        63,
        64,
        2**32,
        2**63 - 1,
    ]
    left_df = create_df(
        shuffling_spark, "id bigint", zip([*boundary_ids, *range(-70, 70)])
    )
    right_df = create_df(shuffling_spark, "id bigint", zip([*boundary_ids, 63, 63, 0]))
    for how in ("semi", "anti"):
        assert_same_rows(
            join_id_bitmap(left_df, build_id_bitmap(right_df, "id"), "id", how),
            left_df.join(right_df, "id", how),
        )
    assert_same_rows(
        join_id_list(left_df, right_df, "id", materialize), left_df.join(right_df, "id")
    )
    assert_same_rows(
        join_on_id_bucket(left_df, right_df, "id"), left_df.join(right_df, "id")
    )


def test_bloom_filter_candidates_include_all_matches_and_hash_collisions(
    shuffling_spark,
):
    df = create_df(
        shuffling_spark, "id bigint", zip([None, -1, 1, 2, 2 + BLOOM_FILTER_BITS])
    )
    unmatched_df, candidates_df = split_by_bloom_filter(
        df,
        create_df(shuffling_spark, "id bigint", zip([None, -1, 2])),
        "id",
        materialize,
    )
    assert_same_rows(unmatched_df, [(1,)])
    assert_same_rows(candidates_df, zip([None, -1, 2, 2 + BLOOM_FILTER_BITS]))
