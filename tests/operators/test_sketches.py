from __future__ import annotations

import pytest

from tests.support import assert_same_rows, create_df, collect_rows
from tillstone.operators.sketches import (
    estimate_distinct_counts,
    estimate_frequent_values,
)


@pytest.mark.parametrize("partitions", [1, 40])
def test_finds_frequent_values_regardless_of_partitioning(shuffling_spark, partitions):
    df = shuffling_spark.range(90_000, numPartitions=partitions).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 30 = 1 THEN 7 ELSE -id END AS key"
    )
    assert dict(
        collect_rows(estimate_frequent_values(df, "key", 0.01))
    ) == pytest.approx({None: 30_000, 7: 3_000}, abs=180)


def test_distinct_count_deduplicates_across_partitions(shuffling_spark):
    df = shuffling_spark.range(90_000, numPartitions=40).selectExpr("id % 20000 AS key")
    assert collect_rows(estimate_distinct_counts(df)) == [
        ("key", 90_000, pytest.approx(20_000, rel=0.03))
    ]


def test_distinct_count_includes_empty_strings_and_excludes_nulls(spark):
    df = create_df(
        spark,
        "name string, unused int",
        [("", None), (" ", None), ("", None), (None, None)],
    )
    assert_same_rows(estimate_distinct_counts(df), [("name", 3, 2), ("unused", 0, 0)])


def test_empty_input_has_no_frequent_or_distinct_values(shuffling_spark):
    empty_df = shuffling_spark.range(10).where("id < 0")
    assert_same_rows(estimate_frequent_values(empty_df, "id", 0.01), [])
    assert_same_rows(estimate_distinct_counts(empty_df), [("id", 0, 0)])
