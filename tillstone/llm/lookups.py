"""Joins against narrow lookup tables: broadcast small tables to avoid a shuffle, and salt hot keys to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, struct, when, xxhash64

from tillstone.operators.joins import join_null_safe
from tillstone.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 32 << 20

# Minimum row count for a hot key, and maximum number of hot keys (most frequent first). Neither affects results.
_HOT_ROWS, _HOT_KEYS = 500, 10_000


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table with a flat schema, adding a broadcast hint if its size is at most `BROADCAST_BYTES`.

    Larger tables fall back to a shuffle join, with the same result.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows, size=f"coalesce(sum({_row_size_sql(rows)}), 0)"
    )
    return (
        broadcast(materialized_df)
        if metrics["size"] <= BROADCAST_BYTES
        else materialized_df
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, uses: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join `rows` to `lookup_df` on `key`, a long, string or binary column. Unmatched rows get nulls.

    `lookup_df` must have a flat schema, unique non-null keys, and each key's row count in the column named by `uses`.
    Hot keys are resolved by a broadcast join capped at `BROADCAST_BYTES`. Their rows then go through the main join with
    a hash of `spread_by` as the join key, which distributes them across all tasks.
    """
    value_struct = struct(*(name for name in lookup_df.columns if name != key))
    frequent_df = lookup_df.where(
        f"{uses} >= {_HOT_ROWS} AND {_row_size_sql(lookup_df)} <= {BROADCAST_BYTES // _HOT_KEYS}"
    )
    hot_keys_df = (
        frequent_df.orderBy(desc(uses), key)
        .limit(_HOT_KEYS)
        .select(key, value_struct.alias("_hot_fact"))
    )
    salt = xxhash64(*spread_by).cast("string").cast(rows.schema[key].dataType)
    join_key = when(col("_hot_fact").isNull(), col(key)).otherwise(salt)
    salted_df = rows.join(broadcast(hot_keys_df), key, "left").withColumn(
        "_probe", join_key
    )
    joined_df = join_null_safe(
        salted_df,
        lookup_df.select(col(key).alias("_probe"), value_struct.alias("_fact")),
        ["_probe"],
        "left",
    )
    return joined_df.withColumn("_fact", coalesce("_hot_fact", "_fact")).select(
        *rows.columns, "_fact.*"
    )


def _row_size_sql(rows: DataFrame) -> str:
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return " + ".join([str(8 + 8 * len(rows.columns)), *length_exprs])
