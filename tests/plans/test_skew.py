"""Query plan tests for the production joins on synthetic data where one key has a third of the rows (no broadcasts)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import count, count_if, spark_partition_id

from tests.support import RUN_DATE, get_final_plan
from tillstone.plans.gold import star
from tillstone.plans.silver.rules import build_order_rules

ROWS = 150_000
KEYS = ("order_id", "product_id", "customer_id", "region_id")
HOT_KEY_TEMPLATE = "if(id % 3 = 0, {}, id)"


@pytest.fixture
def session(spark):
    """Return a session with broadcast joins disabled and AQE skew thresholds scaled down to the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "128k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128k")
    return session


def table(session, **columns: str):
    return session.range(ROWS, numPartitions=8).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def build_skewed_fact_sales(session, hot_key: str | None = None):
    ids = {key: HOT_KEY_TEMPLATE.format(1) if key == hot_key else "id" for key in KEYS}
    sales_exprs = {"order_detail_id": "id", "quantity": "1", "unit_price": "2.50"}
    return star.fact_sales(
        table(
            session,
            order_id=ids["order_id"],
            product_id=ids["product_id"],
            **sales_exprs,
        ),
        table(
            session,
            order_id="id",
            customer_id=ids["customer_id"],
            order_date="DATE '2025-01-01'",
            status="'Open'",
        ),
        table(session, product_id="id"),
        table(session, customer_id="id", region_id=ids["region_id"]),
        table(session, region_id="id"),
    )


@pytest.mark.parametrize("key", KEYS)
def test_star_join_splits_skewed_partition(session, key):
    plan = get_final_plan(
        build_skewed_fact_sales(session, key).selectExpr("bit_xor(xxhash64(*))")
    )
    assert re.search(rf"Join\(skew=true\) \[\({key}#", plan)


def test_customer_lookup_spreads_null_join_keys_across_partitions(session):
    session.conf.set("spark.sql.adaptive.enabled", False)
    orders_df = table(
        session,
        order_id="id",
        customer_id=HOT_KEY_TEMPLATE.format("NULL"),
        order_date="date(NULL)",
        _survives="true",
    )
    validated_df = build_order_rules(
        table(session, customer_id="id"), RUN_DATE
    ).assess_marked(orders_df)
    partition_counts = (
        validated_df.groupBy(spark_partition_id())
        .agg(count("*"), count_if("_accepted"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < ROWS / 30
    assert (
        sum(accepted_count for _, _, accepted_count in partition_counts) == ROWS * 2 / 3
    )


def test_customer_360_reuses_aggregate_partitioning(session):
    """The dimension is shuffled once, and the facts twice: by customer and order, and then by customer."""
    dim_exprs = dict.fromkeys(
        (
            "customer_name",
            "email",
            "region_id",
            "region_name",
            "country",
            "signup_date",
        ),
        "''",
    )
    facts_df = table(
        session,
        customer_id="id % 9",
        order_id="id % 99",
        quantity="1",
        sales_amount="2.50",
    )
    profiles_df = star.customer_360(
        table(session, customer_id="id + 1", **dim_exprs), facts_df
    )
    assert (
        get_final_plan(profiles_df.where("total_orders > 0")).count(
            "Exchange hashpartitioning"
        )
        == 3
    )
