"""Run a report on a lake or a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.incremental.history import customer_states, read_customer_versions
from tillstone.plans.layers import Layers, find_refreshed_lake
from tillstone.plans.reports import customers, products, sales
from tillstone.settings import run_date
from tillstone.sources.extracts import Extracts


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales, orders and units by every combination of month, country and category."""
    gold = Layers.open(spark, source_dir).gold
    return sales.build_sales_cube(
        gold("fact_sales"), gold("dim_region"), gold("dim_product")
    )


def top_products_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by sales for each region and quarter."""
    return sales.rank_top_products(Layers.open(spark, source_dir).gold("fact_sales"))


def region_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily sales per region with rolling, year-to-date and prior-year totals."""
    return sales.compute_regional_trend(
        Layers.open(spark, source_dir).gold("fact_sales")
    )


def order_status_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders and sales by month and status to show how much reported revenue is cancelled or returned."""
    layers = Layers.open(spark, source_dir)
    return sales.aggregate_status_by_month(
        layers.silver("orders"), layers.gold("fact_sales")
    )


def sales_by_region_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by the customer's region at order time and the current region used in Gold.

    Running on a lake requires the customer history table, which the `history` command maintains.
    """
    if lake := find_refreshed_lake(spark, source_dir):
        history = lake.table("history", "customers").read()
    else:
        history = customer_states(read_customer_versions(Extracts(spark, source_dir)))
    return sales.aggregate_by_region_at_order_time(
        Layers.open(spark, source_dir).gold("fact_sales"), history
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every customer with a purchase from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        Layers.open(spark, source_dir).gold("fact_sales"), run_date(spark)
    )


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly purchase retention for each sign-up month cohort."""
    gold = Layers.open(spark, source_dir).gold
    return customers.compute_cohort_retention(gold("dim_customer"), gold("fact_sales"))


def product_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every product as A, B or C by cumulative share of sales."""
    gold = Layers.open(spark, source_dir).gold
    return products.assign_abc_classes(gold("dim_product"), gold("fact_sales"))


def product_price_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the prices paid for each product with its list price."""
    gold = Layers.open(spark, source_dir).gold
    return products.compute_price_variance(gold("dim_product"), gold("fact_sales"))


def line_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid order lines priced far from their product's median price."""
    return products.find_price_outliers(
        Layers.open(spark, source_dir).silver("order_details")
    )
