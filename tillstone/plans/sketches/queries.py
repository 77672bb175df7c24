"""Approximate queries over a lake or an extract directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.layers import Layers, get_results_lake
from tillstone.plans.sketches import estimates
from tillstone.sources.scratch import materialize


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct count of every Bronze column."""
    return estimates.estimate_column_cardinality(Layers.open(spark, source_dir).bronze)


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one customer sketch per day and use them to estimate daily and trailing 28-day active customers."""
    sketch_table = get_results_lake(spark, source_dir).table(
        "summaries", "daily_customers"
    )
    sketch_table.overwrite(
        estimates.build_daily_customer_sketches(
            Layers.open(spark, source_dir).gold("fact_sales")
        )
    )
    return estimates.active_customers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per region."""
    orders = estimates.compute_order_values(
        Layers.open(spark, source_dir).gold("fact_sales")
    )
    return estimates.estimate_order_value_quantiles(materialize(orders))


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the region, customer and product hot keys in the raw extracts, with estimated row counts."""
    return estimates.hot_keys(Layers.open(spark, source_dir).bronze)
