"""Approximate table statistics from fixed-size sketches, without shuffling the raw values.

A global aggregate would send the sketch of every input partition to a single task, and a large table has hundreds of
thousands of partitions. To avoid that bottleneck, sketches are merged in two stages.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, spark_partition_id, struct

from tillstone.operators.frames import aggregate_and_unpivot

# A HyperLogLog sketch of 2**14 buckets takes 16 kB and has a standard error of 0.8%.
HLL_BITS = 14

# The sketch's error is about 3.5 * row count / number of counters. With this many counters per potential frequent
# value, the error stays below a fifth of the frequency threshold.
_COUNTERS_PER_VALUE = 20

# Maximum number of sketches merged by the final task.
_MERGE_GROUPS = 1024


def distinct_sketch_sql(column: str) -> str:
    """Build the SQL aggregate for a HyperLogLog sketch. Values are hashed first because it would skip empty strings."""
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_BITS})"


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute the exact `value_count` and the `distinct_estimate` of non-null values per `column_name`, in one scan."""
    sketch_exprs = [
        f"struct(count({name}) AS size, {distinct_sketch_sql(name)} AS sketch) AS {name}"
        for name in df.columns
    ]
    partial_sketches_df = _group_for_merge(df).agg(*map(expr, sketch_exprs))
    metrics = {
        name: struct(
            expr(f"coalesce(sum({name}.size), 0) AS value_count"),
            expr(
                f"hll_sketch_estimate(hll_union_agg({name}.sketch)) AS distinct_estimate"
            ),
        )
        for name in df.columns
    }
    return aggregate_and_unpivot(
        partial_sketches_df, metrics, "column_name", "figures"
    ).select("column_name", "figures.*")


def estimate_frequent_values(
    df: DataFrame, column: str, min_frequency: float
) -> DataFrame:
    """Return `value` and `count_estimate` for values with an estimated relative frequency of at least `min_frequency`.

    Null counts as a value. There are at most 1 / min_frequency such values, regardless of table size.
    """
    top_k = math.ceil(1 / min_frequency)
    num_counters = top_k * _COUNTERS_PER_VALUE
    partial_sketches_df = _group_for_merge(df).agg(
        expr("count(*) AS size"),
        expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"),
    )
    # Spark fails when combining zero sketches. Grouping by a constant makes tasks with empty input skip the combine.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        expr("sum(size) AS total"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    estimates_df = merged_df.selectExpr(
        "total",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, count_estimate)",
    )
    return estimates_df.where(f"count_estimate >= total * {min_frequency}").drop(
        "total"
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_merge_group"
    )
