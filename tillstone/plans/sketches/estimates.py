"""Approximate distinct counts, quantiles and hot keys. Only sketches are shuffled, never the underlying values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from tillstone.operators.frames import union_with_label
from tillstone.operators.joins import join_on_id
from tillstone.operators.sketches import (
    estimate_distinct_counts,
    distinct_sketch_sql,
    estimate_frequent_values,
)
from tillstone.schemas import SOURCE_TABLES
from tillstone.sources.lake import TableSource

# Order value quantiles and their maximum rank error.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.001

# Columns expected to be skewed by catch-all values.
HOT_KEY_COLUMNS = {
    "customers": "region_id",
    "orders": "customer_id",
    "order_details": "product_id",
}


def estimate_column_cardinality(bronze: TableSource) -> DataFrame:
    """Return the exact value count and approximate distinct count of every Bronze column, in one scan per table."""
    return union_with_label(
        {table: estimate_distinct_counts(bronze(table)) for table in SOURCE_TABLES}
    )


def build_daily_customer_sketches(facts: DataFrame) -> DataFrame:
    """Build an HLL sketch of `customers` per `order_date`. Sketches merge across days without rereading the facts."""
    dated_facts = facts.where("order_date IS NOT NULL")
    return dated_facts.groupBy("order_date").agg(
        expr(distinct_sketch_sql("customer_id")).alias("customers")
    )


def active_customers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct customers for each day with sales and for the trailing `days`-day window ending on it."""
    exploded_sketches = sketches.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    )
    rolling_counts = exploded_sketches.groupBy(
        expr("date_add(order_date, age) AS order_date")
    ).agg(
        expr("max(if(age = 0, hll_sketch_estimate(customers), NULL)) AS customers_1d"),
        expr(f"hll_sketch_estimate(hll_union_agg(customers)) AS customers_{days}d"),
    )
    return rolling_counts.where("customers_1d IS NOT NULL")


def compute_order_values(facts: DataFrame) -> DataFrame:
    """Return `region_id` and `order_value`, one row per order."""
    return (
        facts.groupBy("region_id", "order_id")
        .agg(F.sum("sales_amount").alias("order_value"))
        .drop("order_id")
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return the order count and approximate quantiles per region, given the output of `compute_order_values`.

    Each quantile is an actual order value. Spark's sketch uses doubles, which lose cent precision for very large
    amounts, so a second pass looks up the exact values.
    """
    quantiles = percentile_approx(
        expr("double(order_value)"), list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    estimates = orders.groupBy("region_id").agg(quantiles.alias("estimates"))
    exact_value_exprs = [
        expr(
            f"min(if(double(order_value) = estimates[{index}], order_value, NULL)) AS {name}"
        )
        for index, name in enumerate(QUANTILES)
    ]
    orders_by_region = join_on_id(orders, estimates, "region_id").groupBy("region_id")
    return orders_by_region.agg(expr("count(*) AS order_count"), *exact_value_exprs)


def hot_keys(bronze: TableSource, min_share: float = 0.01) -> DataFrame:
    """Return all keys with at least `min_share` of a monitored column's non-null rows, and none below half that."""
    reports = {}
    for table, column in HOT_KEY_COLUMNS.items():
        frequent_values = estimate_frequent_values(
            bronze(table).dropna(subset=[column]), column, 0.75 * min_share
        )
        reports[table] = frequent_values.selectExpr(
            f"'{column}' AS column_name", "value AS key_id", "count_estimate"
        )
    return union_with_label(reports)
