"""Deterministic simple random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstone.operators.joins import join_null_safe
from tillstone.operators.survivors import top_n_per_group


def sample_per_group(
    df: DataFrame, group_columns: list[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group, or all if there are fewer, adding `sample_no` and the group size `group_rows`.

    Sampling is uniform within each group and depends only on the data and the seed, not on row order or
    partitioning. Each row gets a pseudorandom arrival time derived from its hash, and the earliest are selected.

    Exact duplicates share a hash but must be sampled independently, and may be very numerous, so they are counted
    first. The inter-arrival times of n duplicates are exponential with rates n, n - 1 and so on (Renyi, 1953). Only
    the first `sample_size` arrivals of the `sample_size` earliest distinct rows can be in the sample.
    """
    columns_sql = ", ".join(df.columns)
    counts_df = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    hashed_df = counts_df.selectExpr("*", f"xxhash64({seed}L, {columns_sql}) AS _hash")
    candidates_df = top_n_per_group(
        hashed_df,
        group_columns,
        (_arrival_gap_sql("0"), *df.columns),
        sample_size,
        "_position",
    )
    arrivals_df = candidates_df.selectExpr(
        "*", f"explode(sequence(0, int(least(_copies, {sample_size})) - 1)) AS _copy"
    ).selectExpr(
        *df.columns,
        f"aggregate(sequence(0, _copy), 0D, (time, copy) -> time + {_arrival_gap_sql('copy')}) AS _arrival",
    )
    sampled_df = top_n_per_group(
        arrivals_df, group_columns, ("_arrival", *df.columns), sample_size, "sample_no"
    ).drop("_arrival")
    return join_null_safe(
        sampled_df,
        counts_df.groupBy(*group_columns).agg(expr("sum(_copies) AS group_rows")),
        group_columns,
    )


def _arrival_gap_sql(copy_index: str) -> str:
    """Build SQL for the exponential inter-arrival time of a row's duplicate at zero-based `copy_index`."""
    uniform_sql = (
        f"(shiftrightunsigned(xxhash64(_hash, {copy_index}), 11) + 1) / pow(2, 53)"
    )
    return f"-ln({uniform_sql}) / (_copies - {copy_index})"
