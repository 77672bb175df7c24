"""Replay a folder's extracts through a streaming job, including a restart, and return its output tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstone.operators.rules import REASON
from tillstone.plans.ingest.control import read_settings
from tillstone.settings import run_date
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake
from tillstone.sources.scratch import create_scratch_lake
from tillstone.streaming.file_ingest import compute_ingest_totals
from tillstone.streaming.jobs import Streams
from tillstone.streaming.replay import replay


def stream_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-source file and record counts after streaming files into Bronze with file-level deduplication."""
    lake = create_scratch_lake(spark)
    extracts = Extracts(spark, source_dir)
    replay(
        lake,
        Streams(lake, extracts, run_date(spark)).file_ingest,
        source_files=extracts.source_files(),
    )
    return compute_ingest_totals(lake, read_settings(extracts.ingest_control()))


def stream_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return Silver customers, upserted from versions that arrive out of order."""
    return (
        _replay_into_lake(spark, source_dir, Streams.customers, "customers")
        .table("silver", "customers")
        .read()
    )


def stream_order_details_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return streamed order lines with their outcome: 'Valid' for Silver rows, or the reason for quarantined rows."""
    lake = _replay_into_lake(spark, source_dir, Streams.order_lines, "order_details")
    valid_df = (
        lake.table("silver", "order_details")
        .read()
        .selectExpr("*", "'Valid' AS outcome")
    )
    return valid_df.unionByName(
        lake.table("quarantine", "order_details")
        .read()
        .withColumnRenamed(REASON, "outcome")
    )


def stream_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily sales, maintained incrementally from separate order header and order line streams."""
    lake = _replay_into_lake(
        spark, source_dir, Streams.daily_sales, "orders", "order_details"
    )
    return lake.table("gold", "sales_daily").read()


def stream_unmatched_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return streamed order lines with no matching order header within seven days."""
    lake = _replay_into_lake(
        spark, source_dir, Streams.unmatched_lines, "orders", "order_details"
    )
    return lake.table("alerts", "unmatched_lines").read()


def stream_fault_rate_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order line fault rate over 24-hour windows that slide every six hours."""
    lake = _replay_into_lake(spark, source_dir, Streams.fault_rate, "order_details")
    return lake.table("metrics", "order_line_faults").read()


def _replay_into_lake(
    spark: SparkSession,
    source_dir: str,
    job: Callable[[Streams], DataStreamWriter],
    *tables: str,
) -> Lake:
    lake = create_scratch_lake(spark)
    extracts = Extracts(spark, source_dir)
    streams = Streams(lake, extracts, run_date(spark))
    replay(
        lake,
        partial(job, streams),
        **{table: extracts.bronze(table) for table in tables},
    )
    return lake
