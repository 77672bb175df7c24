"""The job that writes the Gold layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillstone.concurrency import map_concurrently
from tillstone.operators.frames import (
    row_counts,
    select_by_normalized_name,
    union_with_label,
)
from tillstone.plans.gold import star
from tillstone.plans.gold.star import GOLD_TABLES
from tillstone.plans.silver.jobs import (
    BY_ORDER_MONTH,
    read_silver_at_versions,
    silver_versions,
)
from tillstone.schemas import SILVER
from tillstone.settings import is_partitioned_by_month
from tillstone.sources.lake import Lake, TableSource
from tillstone.sources.scratch import materialize, create_scratch_folder

ORDER_MONTH = "order_month"
SILVER_VERSIONS_PROPERTY = "silver_versions"

# Customer tables gain attributes over time, so they allow schema evolution. All other tables reject new columns.
SCHEMA_EVOLUTION_TABLES = frozenset({"dim_customer", "customer_360"})

# The sales amount and quantity columns used for control totals, by table.
_CONTROL_COLUMNS = {
    "fact_sales": ("sales_amount", "quantity"),
    "sales_daily": ("total_sales", "total_quantity"),
    "customer_360": ("total_sales", "total_quantity"),
}


def write_gold(
    lake: Lake,
    name: str,
    df: DataFrame,
    source_versions: Mapping[str, int] | None = None,
    partition_by_month: bool = False,
) -> DataFrame:
    """Overwrite one Gold table and read it back. Daily sales are written in date order.

    source_versions: the Silver table versions that `df` was built from. Incremental updates start from them.
    partition_by_month: partition the fact table by order month, regardless of the session config. Later writes
        preserve the partitioning.
    """
    partition_by_month = name == "fact_sales" and (
        partition_by_month or is_partitioned_by_month(lake.spark)
    )
    table = lake.table("gold", name)
    table.overwrite(
        df.orderBy("order_date") if name == "sales_daily" else df,
        split=BY_ORDER_MONTH if partition_by_month else table.version().split,
        schema="grow" if name in SCHEMA_EVOLUTION_TABLES else "keep",
        properties={SILVER_VERSIONS_PROPERTY: source_versions},
    )
    return table.read()


def write_gold_layer(
    lake: Lake, gold: TableSource, source_versions: Mapping[str, int] | None = None
) -> TableSource:
    """Overwrite all six tables and return the stored layer. The star join runs once: the aggregates read its output."""

    def write_tables(**tables: DataFrame) -> dict[str, DataFrame]:
        return map_concurrently(
            lake.spark,
            tables,
            lambda name: write_gold(lake, name, tables[name], source_versions),
        )

    written_tables = write_tables(
        **{
            name: gold(name)
            for name in ("fact_sales", "dim_customer", "dim_product", "dim_region")
        }
    )
    written_tables |= write_tables(
        sales_daily=star.sales_daily(written_tables["fact_sales"]),
        customer_360=star.customer_360(
            written_tables["dim_customer"], written_tables["fact_sales"]
        ),
    )
    return written_tables.__getitem__


def read_facts_if_current(lake: Lake) -> DataFrame | None:
    """Return the stored fact table if it reflects the current version of every Silver table, otherwise None."""
    table = lake.table("gold", "fact_sales")
    return (
        table.read()
        if table.version().properties.get(SILVER_VERSIONS_PROPERTY)
        == silver_versions(lake)
        else None
    )


def run_gold_job(
    lake: Lake,
    silver_paths: Mapping[str, str] | None = None,
    facts_df: DataFrame | None = None,
) -> TableSource:
    """Rebuild Gold from stored Silver, and report the stored row counts as `gold_build`.

    silver_paths: paths of externally managed Silver tables, by table name. These are plain directories in the lake's
        format, treated as read-only, with columns resolved by name. Gold built from them is fully rebuilt rather
        than updated incrementally.
    facts_df: precomputed fact rows, equivalent to the star join's output. If given, the join is skipped.
    """
    versions, silver_paths = silver_versions(lake), silver_paths or {}

    def read_silver(table: str) -> DataFrame:
        if table not in silver_paths:
            return read_silver_at_versions(lake, versions)(table)
        df = lake.spark.read.load(silver_paths[table], lake.file_format)
        return select_by_normalized_name(
            df, SILVER[table].names, silver_paths[table]
        ).to(SILVER[table])

    with create_scratch_folder(lake.spark, "gold") as scratch_dir:
        derived_gold = star.build_gold_layer(
            read_silver, partial(materialize, within=scratch_dir), facts_df
        )
        gold = write_gold_layer(lake, derived_gold, None if silver_paths else versions)
    counts = dict(row_counts({name: gold(name) for name in GOLD_TABLES}).collect())
    lake.note_counts("gold", counts)
    lake.report("gold_build", counts)
    return gold


def compute_control_totals(gold: TableSource) -> DataFrame:
    """Compute the row count, total sales and total quantity of each table.

    Aggregate tables must reconcile with the fact table. Sales and quantity are null for dimensions.
    """
    totals = {}
    for name in GOLD_TABLES:
        sum_exprs = [
            f"coalesce(sum({column}), 0)" for column in _CONTROL_COLUMNS.get(name, ())
        ]
        sales_expr, quantity_expr = sum_exprs or ("NULL", "NULL")
        totals[name] = gold(name).selectExpr(
            "count(*) AS row_count",
            f"CAST({sales_expr} AS decimal(31,2)) AS total_sales",
            f"CAST({quantity_expr} AS bigint) AS total_quantity",
        )
    return union_with_label(totals)
