"""Small helpers for shaping and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tillstone.functions.text import normalize_identifier, quote_name


def id_bucket_sql(key: str) -> str:
    """Return a SQL expression that maps an integer column to buckets of 256 consecutive ids.

    Rows with adjacent ids tend to be similar, so shuffling by bucket keeps them together and compresses far better.
    """
    return f"shiftright({key}, 8)"


def select_by_normalized_name(
    df: DataFrame, names: Sequence[str], source_name: str
) -> DataFrame:
    """Select columns by name, ignoring case and punctuation. If several columns match, the first is used."""
    column_lookup = {
        normalize_identifier(column): column for column in reversed(df.columns)
    }
    missing = [
        name for name in names if normalize_identifier(name) not in column_lookup
    ]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {missing}")
    return df.select(
        *(quote_name(column_lookup[normalize_identifier(name)]) for name in names)
    ).toDF(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def aggregate_and_unpivot(
    df: DataFrame, aggs: Mapping[str, Column], label_column: str, value_column: str
) -> DataFrame:
    """Compute global aggregates of the same data type in a single pass, returning one row per aggregate."""
    map_args = [arg for name, agg in aggs.items() for arg in (lit(name), agg)]
    return df.agg(create_map(*map_args).alias("measures")).select(
        explode("measures").alias(label_column, value_column)
    )


def row_counts(
    dfs: Mapping[str, DataFrame],
    alias: str = "row_count",
    known_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return `table_name` and the row count of each DataFrame. Tables in `known_counts` are not scanned."""

    def count_rows(label: str, df: DataFrame) -> DataFrame:
        if known_counts and label in known_counts:
            return df.sparkSession.range(1, numPartitions=1).selectExpr(
                f"bigint({known_counts[label]}) AS {alias}"
            )
        return df.selectExpr(f"count(*) AS {alias}")

    return union_with_label({label: count_rows(label, df) for label, df in dfs.items()})


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike `createDataFrame`, this does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
