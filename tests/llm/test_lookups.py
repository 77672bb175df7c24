from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tillstone.llm import lookups
from tillstone.llm.lookups import join_lookup

ROWS = 9000


def key_of(number: int) -> int | None:
    """Return a skewed join key: 1 for a third of the rows, 2 for a tenth of the rest, otherwise null or a rare key."""
    return (
        1
        if number % 3 == 0
        else 2 if number % 10 == 0 else None if number % 97 == 0 else 3 + number // 2
    )


def join_key_counts(spark, key_type: str):
    df = spark.createDataFrame(
        [(row_id, key_of(row_id)) for row_id in range(ROWS)], "id long, key long"
    )
    df = df.withColumn("key", col("key").cast("string").cast(key_type))
    lookup_df = (
        df.where("key IS NOT NULL")
        .groupBy("key")
        .agg(expr("count(*) AS copies"))
        .where("copies > 1")
    )
    return join_lookup(df, lookup_df, "key", uses="copies", spread_by=["id"])


@pytest.mark.parametrize(
    ("key_type", "hot_rows"), [("long", 2), ("binary", 1000), ("string", ROWS)]
)
def test_join_result_is_independent_of_hot_key_threshold(
    shuffling_spark, monkeypatch, key_type, hot_rows
):
    monkeypatch.setattr(lookups, "_HOT_KEYS", 10)
    monkeypatch.setattr(lookups, "_HOT_ROWS", hot_rows)
    key_counts = {
        key: count
        for key, count in Counter(map(key_of, range(ROWS))).items()
        if key and count > 1
    }
    joined_df = join_key_counts(shuffling_spark, key_type)
    assert joined_df.columns == ["id", "key", "copies"]
    assert sorted(joined_df.select("id", "copies").collect()) == [
        (i, key_counts.get(key_of(i))) for i in range(ROWS)
    ]


def test_skewed_key_is_spread_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 20)
    rows = (
        join_key_counts(session, "binary")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in rows).values()) < ROWS / 14
