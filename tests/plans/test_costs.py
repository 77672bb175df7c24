"""Tests for the scan, shuffle and materialization costs of batch jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    RUN_DATE,
    assert_same_rows,
    create_df,
    count_rows_read,
    measure_shuffle_bytes,
)
from tillstone import Lake
from tillstone.operators.joins import BLOOM_FILTER_BITS
from tillstone.operators.survivors import IS_SURVIVOR, SurvivorRule, mark_survivors
from tillstone.plans.gold import star
from tillstone.plans.incremental.gold_updates import find_stale_months
from tillstone.plans.refresh.queries import incremental_refresh
from tillstone.plans.reports.sales import build_sales_cube
from tillstone.plans.silver.jobs import run_silver_job
from tillstone.plans.silver.layer import Silver
from tillstone.schemas import BRONZE
from tillstone.sources.scratch import materialize


def test_initial_load_cleans_customers_and_orders_once(spark, made_up, writes):
    incremental_refresh(spark, made_up["odd"])
    for date_column in ("signup_date", "order_date"):
        assert (
            sum(
                f"RLIKE({date_column}#" in plan and "batch_no" not in plan
                for _, plan in writes
            )
            == 1
        )


def test_mark_survivors_keeps_adjacent_ids_in_same_partition(shuffling_spark):
    versions_df = shuffling_spark.range(4096).selectExpr(
        "id DIV 2 - 1024 AS key", "id % 2 AS time"
    )
    marked_df = mark_survivors(versions_df, SurvivorRule.latest("key", "time", ()))
    rows = marked_df.select("key", "time", IS_SURVIVOR, spark_partition_id()).collect()
    assert len(rows) == 4096 and all(
        is_survivor == time for _, time, is_survivor, _ in rows
    )
    assert len({(key // 256, partition_id) for key, *_, partition_id in rows}) == 8


def test_silver_job_shuffles_only_order_lines_with_duplicate_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    line_exprs = [
        "if(id % 1000 = 1, id - 1, id)",
        "hash(id)",
        "pmod(hash(id), 50000)",
        "'1'",
        "'5'",
        "'2025-01-01'",
    ]
    bronze = {
        "order_details": session.range(100_000)
        .selectExpr(*line_exprs)
        .toDF(*BRONZE["order_details"].names),
        "products": session.range(50_000).toDF("product_id"),
    }
    lake = Lake(session, str(tmp_path))
    silver = Silver(bronze.__getitem__, RUN_DATE)
    assert (
        0
        < measure_shuffle_bytes(
            session, lambda: run_silver_job(lake, silver, "order_details")
        )
        < 1_500_000
    )
    assert [
        lake.layer(layer)("order_details").count() for layer in ("silver", "quarantine")
    ] == [99_900, 100]


@pytest.mark.parametrize(
    ("line_id", "valid", "is_hot"),
    [
        ("if(id % 1000 = 1, id - 1, id)", 99_900, False),
        ("if(id % 5 = 0, NULL, id)", 80_001, True),
    ],
)
def test_silver_job_needs_no_extra_scan_for_hot_keys_row_count_or_id_lookup(
    spark, tmp_path, writes, line_id, valid, is_hot
):
    line_exprs = [line_id, "id", "id", "'1'", "'5'", "'2025-01-01'"]
    bronze = {
        "order_details": spark.range(100_000)
        .selectExpr(*line_exprs)
        .toDF(*BRONZE["order_details"].names),
        "products": spark.range(100_000).toDF("product_id"),
    }
    lake = Lake(spark, str(tmp_path), shared_layers=())
    silver = Silver(bronze.__getitem__, RUN_DATE)
    # Three scans of the bronze order lines, one of products, one of the rejected lines and two of the silver output.
    expected = 4 * 100_000 + (100_000 - valid) + 2 * valid
    assert count_rows_read(
        spark, lambda: run_silver_job(lake, silver, "order_details")
    ) == pytest.approx(expected, rel=0.02)
    assert any("_heat" in plan for _, plan in writes) == is_hot
    audit = lake.latest_report("silver_order_details")["stored"]
    assert {check: count for check, count in audit.items() if count} == {"rows": valid}


@pytest.mark.parametrize("hot_keys", [None, [], [5]])
def test_skipping_shuffle_for_unique_keys_does_not_change_survivors(spark, hot_keys):
    survivors = [(5, 2), (5 + BLOOM_FILTER_BITS, 1), (None, 2), (0, 1), (-9, 1), (6, 1)]
    duplicates = [(5, 1), (None, 1), (-9, 1)]
    versions_df = create_df(spark, "key bigint, time int", survivors + duplicates)
    marked_df = mark_survivors(
        versions_df, SurvivorRule.latest("key", "time", ()), hot_keys, store=materialize
    )
    assert_same_rows(
        marked_df,
        [*((*row, True) for row in survivors), *((*row, False) for row in duplicates)],
    )


def test_daily_sales_avoids_shuffling_one_row_per_order(spark):
    sales_exprs = [
        "nullif(id DIV 2 - 99, 7) AS order_id",
        "1 AS quantity",
        "2.50 AS sales_amount",
    ]
    facts_df = spark.range(100_000).selectExpr(
        "date_add('2025-01-01', int(id DIV 9999)) AS order_date", *sales_exprs
    )
    daily_df = star.sales_daily(facts_df)
    expected_df = star.aggregate_sales(facts_df, "order_date")
    assert 0 < measure_shuffle_bytes(spark, daily_df.collect) < 100_000
    assert daily_df.dtypes == expected_df.dtypes
    assert_same_rows(daily_df, expected_df)
