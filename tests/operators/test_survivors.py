from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from tests.support import assert_same_rows, get_final_plan, create_df
from tillstone.operators.survivors import (
    IS_SURVIVOR,
    SurvivorRule,
    find_hot_keys,
    deduplicate,
    mark_survivors,
    find_duplicate_keys,
)

SCHEMA = "key bigint, time int, name string"
LATEST_RULE = SurvivorRule.latest("key", "time", ("name",))
EARLIEST_RULE = SurvivorRule.earliest("key", "time", ("name",))

VERSIONS = [
    (1, None, "no time"),
    (1, 5, None),
    (1, 5, "a"),
    (1, 5, "Z"),
    (1, 5, "Z"),
    (None, 1, "old"),
    (None, 2, "new"),
    (2, None, None),
]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (LATEST_RULE, [(1, 5, "Z"), (None, 2, "new"), (2, None, None)]),
        (EARLIEST_RULE, [(1, None, "no time"), (None, 1, "old"), (2, None, None)]),
    ],
)
def test_deduplicate_is_independent_of_row_order(spark, rule, expected):
    for versions in (VERSIONS, VERSIONS[::-1]):
        assert_same_rows(
            deduplicate(create_df(spark, SCHEMA, versions), rule), expected
        )


@pytest.mark.parametrize("hot_keys", [None, [1], [None], [None, 1, 2, 99]])
def test_mark_survivors_preserves_all_rows_for_any_hot_keys(shuffling_spark, hot_keys):
    versions = random.Random(0).choices(VERSIONS, k=200)
    df = create_df(shuffling_spark, SCHEMA, versions)
    marked_df = mark_survivors(df, LATEST_RULE, hot_keys)
    assert_same_rows(marked_df.drop(IS_SURVIVOR), versions)
    assert_same_rows(
        marked_df.where(IS_SURVIVOR).drop(IS_SURVIVOR), deduplicate(df, LATEST_RULE)
    )


def test_exact_duplicates_of_hot_key_are_spread_across_tasks(shuffling_spark):
    df = shuffling_spark.range(90_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "1 AS time", "'same' AS name"
    )
    assert find_hot_keys(df, "key") == [None]
    marked_df = mark_survivors(df, LATEST_RULE).withColumn("task", spark_partition_id())
    tasks_df = marked_df.groupBy("task").agg(
        expr("count_if(key IS NULL) AS copies"), count_if(IS_SURVIVOR).alias("kept")
    )
    max_duplicates_per_task, survivor_count = tasks_df.agg(
        F.max("copies"), F.sum("kept")
    ).first()
    assert max_duplicates_per_task < 15_000
    assert survivor_count == 60_001


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = get_final_plan(deduplicate(create_df(spark, SCHEMA, VERSIONS), LATEST_RULE))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_find_duplicate_keys_includes_null(spark):
    assert_same_rows(
        find_duplicate_keys(create_df(spark, SCHEMA, VERSIONS), "key"),
        [(1, 5), (None, 2)],
    )
