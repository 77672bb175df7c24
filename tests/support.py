"""Test helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter, namedtuple
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone import Lake
from tillstone.plain_sql import build_standalone_sql

RUN_DATE = date(2025, 12, 31)
CHANGES_DATE = date(2026, 1, 3)


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_commit(lake: Lake, layer: str, table: str) -> Lake:
    """Return a copy of the lake that raises `Stopped` just before a write to the given table is committed."""

    def inject_failure(*commit_target: str) -> None:
        if commit_target == (layer, table):
            raise Stopped

    return replace(lake, before_publish=inject_failure)


def create_arrow_table(schema: StructType | str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as named tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*map(_to_naive_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order but not duplicates. Floats are compared to nine significant digits."""
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra rows: {extra[:5]}\n{len(missing)} missing rows: {missing[:5]}"
        )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a query in DuckDB and return the result. The query may use the library's plain SQL definitions."""
    with connect_duckdb(folder) as connection:
        return connection.sql(build_standalone_sql(query)).to_arrow_table()


def collect_sql_rows(folder: str, query: str) -> list[tuple]:
    return collect_rows(run_sql(folder, query))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action in a local session and return the number of shuffle bytes its tasks wrote."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return how many rows its tasks read from their sources."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _to_multiset(result) -> Counter:
    return Counter(
        map(
            _normalize_float,
            (
                collect_rows(result)
                if isinstance(result, DataFrame | pa.Table)
                else result
            ),
        )
    )


def _normalize_float(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_float, value))
    # Values with few decimal places are common and can fall on a rounding boundary. Scale them slightly to avoid ties.
    return f"{value * 1.000000123457:.8e}" if isinstance(value, float) else value
