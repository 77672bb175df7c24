"""Load a directory's full extracts into a scratch lake, then apply its incremental changes and return the result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstone.concurrency import run_concurrently
from tillstone.plans.gold import star
from tillstone.plans.gold.jobs import write_gold
from tillstone.plans.incremental import gold_updates
from tillstone.plans.incremental.batches import BatchLoader
from tillstone.plans.incremental.history import run_history_job
from tillstone.plans.incremental.replay import replay_orders
from tillstone.plans.incremental.snapshots import diff_catalogues
from tillstone.plans.layers import find_refreshed_lake
from tillstone.plans.silver.jobs import (
    read_silver_at_versions,
    silver_versions,
    write_silver_layer,
    write_quarantine,
)
from tillstone.plans.silver.layer import Silver
from tillstone.schemas import SOURCE_TABLES
from tillstone.settings import get_changes_date, run_date
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake
from tillstone.sources.scratch import create_scratch_lake


def customers_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return Silver customers after upserting each batch. Stale and invalid rows never overwrite valid ones."""
    return _create_batch_loader(spark, source_dir, "customers").apply_each("customers")


def orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return Silver orders after upserting each batch of new orders, late-arriving orders and status changes."""
    loader = _create_batch_loader(spark, source_dir, "customers", "orders")
    loader.catch_up("customers")
    return loader.apply_each("orders")


def order_details_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return Silver order lines after appending each batch's new and late-arriving lines, skipping duplicates."""
    return _create_batch_loader(spark, source_dir, "order_details").apply_each(
        "order_details"
    )


def products_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the catalogue in full, and diff the Silver table against its previous version."""
    lake = create_scratch_lake(spark)
    extracts = Extracts(spark, source_dir)
    for extract in (extracts.bronze, extracts.incoming):
        write_silver_layer(lake, Silver(extract, run_date(spark)), ["products"])
    products = lake.table("silver", "products")
    return diff_catalogues(
        products.read(products.version().number - 1), products.read()
    )


def quarantine_replay_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revalidate quarantined orders after loading late-arriving customers, and release those that now pass."""
    loader = _create_batch_loader(spark, source_dir, "customers")
    lake = loader.lake
    silver = Silver(
        loader.extracts.bronze,
        run_date(spark),
        stored=read_silver_at_versions(lake, silver_versions(lake)),
    )
    run_concurrently(
        spark,
        lambda: write_silver_layer(lake, silver, ["orders"]),
        lambda: write_quarantine(lake, silver, "orders"),
        lambda: loader.catch_up("customers"),
    )
    return replay_orders(lake, get_changes_date(spark))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD2 customer history, built from the full extract and then merged with the incremental changes."""
    return run_history_job(create_scratch_lake(spark), Extracts(spark, source_dir))


def dim_customer_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer dimension after upserting only the customers that changed."""
    loader = _create_batch_loader(spark, source_dir, "regions", "customers")
    lake = loader.lake
    versions = silver_versions(loader.lake)
    initial_dim = star.build_gold_layer(read_silver_at_versions(lake, versions))(
        "dim_customer"
    )
    run_concurrently(
        spark,
        lambda: write_gold(lake, "dim_customer", initial_dim, versions),
        lambda: loader.catch_up("customers"),
    )
    return gold_updates.merge_dim_customer(lake)


def fact_sales_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after merging customer, order and order line changes, without a full rebuild."""
    return gold_updates.merge_fact_sales(
        _create_lake_with_stale_gold(spark, source_dir)
    )


def fact_sales_catalogue_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after a catalogue reload, recomputing only orders with added or removed product rows."""
    loader = _create_batch_loader(spark, source_dir, *SOURCE_TABLES)
    lake = loader.lake
    write_gold(
        lake,
        "fact_sales",
        star.build_gold_layer(lake.layer("silver"))("fact_sales"),
        silver_versions(lake),
    )
    write_silver_layer(
        lake, Silver(loader.extracts.incoming, loader.run_date), ["products"]
    )
    return gold_updates.merge_fact_sales(lake)


def stale_fact_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order months in which the fact table lags behind Silver, with the row count and sales differences.

    `source_dir` may also be the root of a refreshed lake, which is not modified.
    """
    return gold_updates.find_stale_months(
        find_refreshed_lake(spark, source_dir)
        or _create_lake_with_stale_gold(spark, source_dir)
    )


def fact_sales_backfill(
    spark: SparkSession,
    source_dir: str,
    first_month: date = date(2025, 12, 1),
    last_month: date = date(2026, 1, 1),
) -> DataFrame:
    """Backfill a range of order months in the fact table, and return the row count and sales per month."""
    lake = _create_lake_with_stale_gold(spark, source_dir, by_month=True)
    return gold_updates.backfill_fact_sales(lake, first_month, last_month)


def sales_daily_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restate daily sales for late-arriving and updated data, and return the dates whose metrics changed."""
    lake = _create_lake_with_stale_gold(spark, source_dir, summary="sales_daily")
    gold_updates.merge_fact_sales(lake)
    return gold_updates.restate_sales_daily(lake)


def customer_360_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer profiles after recomputing only the customers affected by incremental changes."""
    lake = _create_lake_with_stale_gold(spark, source_dir, summary="customer_360")
    gold_updates.merge_fact_sales(lake)
    return gold_updates.merge_customer_360(lake)


def _create_batch_loader(
    spark: SparkSession, source_dir: str, *tables: str
) -> BatchLoader:
    """Load the given Silver tables from the full extracts into a new scratch lake, and return a loader for it."""
    lake = create_scratch_lake(spark)
    extracts = Extracts(spark, source_dir)
    write_silver_layer(lake, Silver(extracts.bronze, run_date(spark)), tables)
    return BatchLoader(lake, extracts, get_changes_date(spark))


def _create_lake_with_stale_gold(
    spark: SparkSession,
    source_dir: str,
    summary: str | None = None,
    by_month: bool = False,
) -> Lake:
    """Create a lake with all batches applied to Silver, but with facts and an optional summary as of the full load."""
    loader = _create_batch_loader(spark, source_dir, *SOURCE_TABLES)
    lake = loader.lake
    versions = silver_versions(loader.lake)

    def write_initial_gold() -> None:
        gold = star.build_gold_layer(read_silver_at_versions(lake, versions))
        facts = write_gold(lake, "fact_sales", gold("fact_sales"), versions, by_month)
        if summary == "sales_daily":
            write_gold(lake, summary, star.sales_daily(facts), versions)
        elif summary == "customer_360":
            write_gold(
                lake, summary, star.customer_360(gold("dim_customer"), facts), versions
            )

    run_concurrently(spark, write_initial_gold, loader.catch_up_all)
    return lake
