"""Query plan tests for the shuffles, sorts and writes performed by streaming jobs."""

from __future__ import annotations

from tests.support import assert_same_rows
from tillstone.streaming import queries, replay


def test_fault_windows_are_aggregated_before_single_partition_shuffle(
    spark, made_up, writes
):
    queries.stream_fault_rate_windows(spark, made_up["odd"])
    agg_plans = [plan for _, plan in writes if "HashAggregate" in plan]
    assert agg_plans and all(
        "Exchange SinglePartition" in plan.split("HashAggregate")[0]
        for plan in agg_plans
    )


def test_deduplicated_ledger_entries_are_written_without_rebalance(
    spark, made_up, writes
):
    queries.stream_sales_daily(spark, made_up["odd"])
    ledger_plans = [plan for path, plan in writes if "_ledger/" in path]
    assert ledger_plans and all(
        "Window" in plan and "REBALANCE" not in plan for plan in ledger_plans
    )


def test_order_lines_are_deduplicated_within_range_partitions(spark, made_up, writes):
    queries.stream_order_details_routing(spark, made_up["odd"])
    dedup_plans = [plan for _, plan in writes if "Window" in plan]
    assert dedup_plans and all("div 1000000" in plan for plan in dedup_plans)


def test_replay_splits_batches_by_filtering_instead_of_sorting(
    spark, lake, writes, monkeypatch
):
    monkeypatch.setattr(replay, "drain", lambda writer: None)
    df = spark.range(100)
    replay.replay(lake, lambda: None, 3, things=df)
    assert len(writes) == 3 and all("Filter" in plan for _, plan in writes)
    assert_same_rows(
        spark.read.parquet(
            lake.folder("landing", "things").uri, recursiveFileLookup=True
        ),
        df,
    )
