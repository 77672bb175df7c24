"""Run a single Silver job on an extract directory, write to a scratch lake, and return the output table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.silver.jobs import (
    run_silver_job,
    write_silver_layer,
    write_quarantine,
)
from tillstone.plans.silver.layer import Silver
from tillstone.sources.scratch import create_scratch_lake


def silver_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return regions that have an ID, name and country, with name and country trimmed."""
    return run_silver_job(
        create_scratch_lake(spark), Silver.from_extracts(spark, source_dir), "regions"
    )


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each customer, if its region exists."""
    return run_silver_job(
        create_scratch_lake(spark), Silver.from_extracts(spark, source_dir), "customers"
    )


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products that have a category and a positive price."""
    return run_silver_job(
        create_scratch_lake(spark), Silver.from_extracts(spark, source_dir), "products"
    )


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each order, if its customer is valid and it is not future-dated."""
    lake = create_scratch_lake(spark)
    silver = Silver.from_extracts(spark, source_dir)
    return run_silver_job(
        lake,
        replace(silver, stored=write_silver_layer(lake, silver, ["customers"])),
        "orders",
    )


def silver_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest version of each order line, if its quantity, price and product are valid."""
    return run_silver_job(
        create_scratch_lake(spark),
        Silver.from_extracts(spark, source_dir),
        "order_details",
    )


def quarantine_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return superseded customer versions, and latest versions whose region does not exist."""
    return write_quarantine(
        create_scratch_lake(spark), Silver.from_extracts(spark, source_dir), "customers"
    )


def quarantine_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with a missing category or non-positive price, one row per failed check."""
    return write_quarantine(
        create_scratch_lake(spark), Silver.from_extracts(spark, source_dir), "products"
    )


def quarantine_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with an invalid customer or future date, one row each with the first rejection reason."""
    return write_quarantine(
        create_scratch_lake(spark), Silver.from_extracts(spark, source_dir), "orders"
    )


def quarantine_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate lines and earliest versions with invalid quantity, price or product, once per failed check."""
    return write_quarantine(
        create_scratch_lake(spark),
        Silver.from_extracts(spark, source_dir),
        "order_details",
    )
