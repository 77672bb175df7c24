"""Deterministic, skew-aware deduplication that avoids sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from tillstone.operators.frames import id_bucket_sql
from tillstone.operators.joins import Materializer, split_by_bloom_filter

IS_SURVIVOR = "_survives"

# A key is hot if it has roughly HOT_KEY_MIN_ROWS rows or more and is among the MAX_HOT_KEYS most frequent keys.
HOT_KEY_MIN_ROWS = 10_000
MAX_HOT_KEYS = 10_000

# Fraction of rows sampled to detect hot keys.
_SAMPLE_FRACTION = 0.005

# Number of consecutive ids counted in one row. Must be a power of two.
_KEYS_PER_BUCKET = 8


@dataclass(frozen=True)
class SurvivorRule:
    """A survivorship rule: keep the first row per key by `order`, a list of SQL sort expressions. Null counts as a key.

    If `order` covers every other column, only exact duplicates can tie, so the result is independent of input order.
    """

    key: str
    order: tuple[str, ...]

    @classmethod
    def latest(
        cls, key: str, time_column: str, tiebreakers: tuple[str, ...]
    ) -> SurvivorRule:
        """Keep the latest row, treating a null time as the oldest. Break ties by ascending `tiebreakers`."""
        return cls(key, (f"{time_column} DESC NULLS LAST", *smallest(*tiebreakers)))

    @classmethod
    def earliest(
        cls, key: str, time_column: str, tiebreakers: tuple[str, ...]
    ) -> SurvivorRule:
        """Keep the earliest row, treating a null time as the oldest. Break ties by ascending `tiebreakers`."""
        return cls(key, (f"{time_column} ASC NULLS FIRST", *smallest(*tiebreakers)))

    def with_term(self, index: int, sort_expr: str) -> SurvivorRule:
        """Return a copy with `sort_expr` inserted into the sort order at `index`."""
        return replace(
            self, order=(*self.order[:index], sort_expr, *self.order[index:])
        )


def smallest(*columns: str) -> tuple[str, ...]:
    """Build ascending, nulls-last sort expressions."""
    return tuple(f"{column} ASC NULLS LAST" for column in columns)


def position(group_columns: list[str], order_by: tuple[str, ...]) -> Column:
    """Return the 1-based row number within each group."""
    return expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_columns)} ORDER BY {', '.join(order_by)})"
    )


def top_n_per_group(
    df: DataFrame,
    group_columns: list[str],
    order_by: tuple[str, ...],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_column`.

    Spark applies the window group limit within each input partition before the shuffle, so even a very large group
    sends at most `n` rows per partition to its task.
    """
    return df.withColumn(rank_column, position(group_columns, order_by)).where(
        f"{rank_column} <= {n}"
    )


def deduplicate(df: DataFrame, rule: SurvivorRule) -> DataFrame:
    """Return one row per key, selected by `rule`."""
    return top_n_per_group(df, [rule.key], rule.order, 1, "_position").drop("_position")


def find_hot_keys(
    df: DataFrame, key: str, count_column: str | None = None
) -> list[Any]:
    """Estimate the hot keys from a sample. A missed key affects performance, not correctness.

    If `df` is already aggregated by key, with row counts in `count_column`, those exact counts are used instead.
    """
    if count_column:
        hot_keys_df = df.select(key, col(count_column).alias("count")).where(
            col("count") >= HOT_KEY_MIN_ROWS
        )
    else:
        counts_df = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
        hot_keys_df = counts_df.where(
            col("count") >= HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION
        )
    return [row[key] for row in hot_keys_df.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def mark_survivors(
    df: DataFrame,
    rule: SurvivorRule,
    hot_keys: Sequence[Any] | None = None,
    partition_expr: str | None = None,
    store: Materializer | None = None,
) -> DataFrame:
    """Add an `IS_SURVIVOR` column that is true for exactly one row per key.

    Non-survivors are returned too, so they cannot be dropped before the shuffle. Regular keys take one shuffle, and hot
    keys are ranked in two stages. Hot keys are detected unless `hot_keys` is given; the choice only affects performance.

    `partition_expr` is a SQL expression over the key only. Regular keys with the same value are colocated and sorted in
    one task. For integer keys it defaults to a bucket of consecutive ids, which keeps shuffle and output files small.

    With `store`, duplicate integer keys are found first, so rows with a unique key can bypass the shuffle. The duplicate
    counts also identify the hot keys, so this takes only one extra scan.
    """
    if isinstance(df.schema[rule.key].dataType, IntegralType):
        partition_expr = partition_expr or id_bucket_sql(rule.key)
        if store:
            duplicate_keys_df = store(find_duplicate_keys(df, rule.key))
            hot_keys = (
                find_hot_keys(duplicate_keys_df, rule.key, "row_count")
                if hot_keys is None
                else hot_keys
            )
            unique_df, candidates_df = split_by_bloom_filter(
                df, duplicate_keys_df, rule.key, store
            )
            marked_df = (
                _mark_survivors_two_stage(candidates_df, rule)
                if hot_keys
                else _mark_survivors_single_stage(candidates_df, rule, partition_expr)
            )
            return unique_df.withColumn(IS_SURVIVOR, lit(True)).unionByName(marked_df)
    hot_keys = find_hot_keys(df, rule.key) if hot_keys is None else hot_keys
    if not hot_keys:
        return _mark_survivors_single_stage(df, rule, partition_expr)
    key = col(rule.key)
    is_hot = when(key.isNull(), None in hot_keys).otherwise(
        key.isin([k for k in hot_keys if k is not None])
    )
    return _mark_survivors_single_stage(
        df.where(~is_hot), rule, partition_expr
    ).unionByName(_mark_survivors_two_stage(df.where(is_hot), rule))


def _mark_survivors_single_stage(
    df: DataFrame, rule: SurvivorRule, partition_expr: str | None
) -> DataFrame:
    if not partition_expr:
        return df.withColumn(IS_SURVIVOR, position([rule.key], rule.order) == 1)
    repartitioned_df = df.withColumn("_run", expr(partition_expr)).repartition("_run")
    return repartitioned_df.withColumn(
        IS_SURVIVOR, position([rule.key, "_run"], rule.order) == 1
    ).drop("_run")


def _mark_survivors_two_stage(df: DataFrame, rule: SurvivorRule) -> DataFrame:
    """Rank each key per input partition, then rank the top rows globally. This salting spreads even exact duplicates."""
    salted_df = df.withColumn("_heat", spark_partition_id())
    is_first = position([rule.key, "_heat"], rule.order) == 1
    final_stage_salt = -1
    return (
        salted_df.withColumn(
            "_heat", when(is_first, final_stage_salt).otherwise(col("_heat"))
        )
        .withColumn(IS_SURVIVOR, is_first & (col("_heat") == final_stage_salt))
        .drop("_heat")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return `key` and `row_count` for keys that occur more than once, including null.

    Most keys are unique, so grouping by key shuffles a row for each. Consecutive integers are bucketed into one row.
    """
    key_type = df.schema[key].dataType
    if not isinstance(key_type, IntegralType):
        return df.groupBy(key).agg(expr("count(*) AS row_count")).where("row_count > 1")
    offset_mask = _KEYS_PER_BUCKET - 1
    bucketed_df = df.selectExpr(
        f"{key} & {~offset_mask} AS start", f"nvl({key} & {offset_mask}, 0) AS step"
    )
    counts = array(
        *(count_if(col("step") == offset) for offset in range(_KEYS_PER_BUCKET))
    )
    duplicate_buckets_df = (
        bucketed_df.groupBy("start")
        .agg(counts.alias("counts"))
        .where("array_max(counts) > 1")
    )
    duplicates_df = duplicate_buckets_df.selectExpr(
        "start", "posexplode(counts) AS (step, row_count)"
    ).where("row_count > 1")
    return duplicates_df.select(
        expr("start + step").cast(key_type).alias(key), "row_count"
    )
