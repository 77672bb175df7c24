"""Build Gold tables from a directory of extracts, write them to a scratch lake and return the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.gold.jobs import compute_control_totals, run_gold_job, write_gold
from tillstone.plans.gold.star import build_gold_layer
from tillstone.plans.layers import Layers
from tillstone.plans.silver.jobs import write_silver_layer
from tillstone.plans.silver.layer import Silver
from tillstone.sources.scratch import create_scratch_lake


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all six Gold tables from stored Silver, and return their row counts and control totals."""
    lake = create_scratch_lake(spark)
    write_silver_layer(lake, Silver.from_extracts(spark, source_dir))
    return compute_control_totals(run_gold_job(lake))


def gold_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact table: valid order lines with their order, customer, region and amount."""
    return _build_from_extracts(spark, source_dir, "fact_sales")


def gold_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension, with full name, region and country."""
    return _build_from_extracts(spark, source_dir, "dim_customer")


def gold_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension for reporting from the stored Silver products table."""
    return _build_from_stored_silver(spark, source_dir, "products", "dim_product")


def gold_dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the region dimension for reporting from the stored Silver regions table."""
    return _build_from_stored_silver(spark, source_dir, "regions", "dim_region")


def gold_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales, orders and quantity by order date."""
    return _build_from_extracts(spark, source_dir, "sales_daily")


def gold_customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each customer's profile with lifetime orders, quantity and sales."""
    return _build_from_extracts(spark, source_dir, "customer_360")


def _build_from_extracts(
    spark: SparkSession, source_dir: str, gold_table: str
) -> DataFrame:
    gold = Layers.derived(Silver.from_extracts(spark, source_dir)).gold
    return write_gold(create_scratch_lake(spark), gold_table, gold(gold_table))


def _build_from_stored_silver(
    spark: SparkSession, source_dir: str, silver_table: str, gold_table: str
) -> DataFrame:
    lake = create_scratch_lake(spark)
    silver = write_silver_layer(
        lake, Silver.from_extracts(spark, source_dir), [silver_table]
    )
    return write_gold(lake, gold_table, build_gold_layer(silver)(gold_table))
