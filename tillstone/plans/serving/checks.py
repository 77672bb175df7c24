"""Check Gold against the serving table constraints, and measure how rejected rows affect downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstone.operators.frames import union_with_label
from tillstone.operators.joins import join_on_id
from tillstone.plans.serving.tables import SERVING_TABLES
from tillstone.sources.lake import TableSource

_DIMENSIONS = ("dim_customer", "dim_product", "dim_region")


def check_primary_keys(gold: TableSource) -> DataFrame:
    """Return the null and duplicate primary key values in each table."""
    return union_with_label(
        {
            name: table.key_violations(gold(name))
            for name, table in SERVING_TABLES.items()
        }
    )


def check_required_columns(gold: TableSource) -> DataFrame:
    """Count the nulls in each required column."""
    return union_with_label(
        {name: table.null_counts(gold(name)) for name, table in SERVING_TABLES.items()}
    )


def check_type_limits(gold: TableSource) -> DataFrame:
    """Count the values that exceed the range or length limit of each bounded column."""
    return union_with_label(
        {
            name: table.limit_violations(gold(name))
            for name, table in SERVING_TABLES.items()
        }
    )


def check_referential_integrity(serving: TableSource) -> DataFrame:
    """Return orphan foreign keys in the serving fact table, with the rows and sales that an inner join would drop."""
    orphans = {}
    for name in _DIMENSIONS:
        key = SERVING_TABLES[name].primary_key
        agg_exprs = (
            "count(*) AS fact_rows",
            "CAST(sum(sales_amount) AS decimal(31,2)) AS total_sales",
        )
        totals_by_key = serving("fact_sales").groupBy(key).agg(*map(expr, agg_exprs))
        unmatched = join_on_id(totals_by_key, serving(name), key, "anti")
        orphans[name] = unmatched.selectExpr(
            f"bigint({key}) AS missing_id", "fact_rows", "total_sales"
        )
    return union_with_label(orphans)
