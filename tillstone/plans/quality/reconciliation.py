"""Reconciliation of Bronze rows against the output of the Silver jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, count, count_if, expr, struct

from tillstone.concurrency import map_concurrently
from tillstone.operators.frames import aggregate_and_unpivot, union_with_label
from tillstone.operators.rules import ACCEPTED, REASON, REASONS
from tillstone.operators.survivors import IS_SURVIVOR, SurvivorRule, mark_survivors
from tillstone.plans.silver.layer import Silver
from tillstone.schemas import KEYS, SOURCE_TABLES
from tillstone.sources.lake import TableSource

_DROPPED = f"NOT {ACCEPTED} AND size({REASONS}) = 0"

# Per-table SQL expression for why a row reaches neither Silver nor quarantine. Customer rows are never dropped.
_DROP_CAUSES = {
    "regions": "'incomplete_region'",
    "products": "'null_price'",
    "orders": "'duplicate_order'",
    "order_details": "if(quantity IS NULL, 'null_quantity', 'null_price')",
}


def reconcile_layers(silver: Silver) -> DataFrame:
    """Count the valid, quarantined and dropped Bronze rows per table.

    `quarantine_rows` counts a row once per reject reason, while `rejected_rows` counts it only once.
    """

    def count_outcomes(table: str) -> DataFrame:
        return silver.assessed(table).selectExpr(
            "count(*) AS bronze_rows",
            f"count_if({ACCEPTED}) AS silver_rows",
            f"coalesce(sum(size({REASONS})), 0) AS quarantine_rows",
            f"count_if(size({REASONS}) > 0) AS rejected_rows",
            f"count_if({_DROPPED}) AS dropped_rows",
        )

    return union_with_label(
        map_concurrently(silver.spark, SOURCE_TABLES, count_outcomes)
    )


def count_reject_reasons(silver: Silver) -> DataFrame:
    """Count quarantined rows for every table and possible reject reason, with their share of the Bronze rows."""

    def count_by_reason(table: str) -> DataFrame:
        measures = {
            reason: struct(
                count_if(array_contains(REASONS, reason)).alias("hits"),
                count("*").alias("rows"),
            )
            for reason in silver.rules(table).reasons()
        }
        return aggregate_and_unpivot(
            silver.assessed(table), measures, REASON, "counts"
        ).selectExpr(
            REASON,
            "counts.hits AS row_count",
            "try_divide(counts.hits, counts.rows) AS bronze_share",
        )

    tables = [table for table in SOURCE_TABLES if silver.rules(table).has_quarantine]
    return union_with_label(map_concurrently(silver.spark, tables, count_by_reason))


def dropped_rows(silver: Silver) -> DataFrame:
    """Return the key and drop cause of each Bronze row that reaches neither Silver nor quarantine."""

    def find_dropped_keys(table: str) -> DataFrame:
        key = KEYS[table]
        if table == "orders" and not silver.strict:
            # Only the keys of dropped duplicates are returned, so it does not matter which version is kept.
            df = mark_survivors(
                silver.bronze(table).select(key), SurvivorRule(key, (key,))
            ).where(f"NOT {IS_SURVIVOR}")
        else:
            df = silver.assessed(table).where(_DROPPED)
        return df.selectExpr(f"{key} AS key_id", f"{_DROP_CAUSES[table]} AS cause")

    return union_with_label(
        map_concurrently(silver.spark, _DROP_CAUSES, find_dropped_keys)
    )


def audit_silver(silver: Silver, stored: TableSource) -> DataFrame:
    """Count violations per table and check, in both the typed Bronze rows and the stored Silver rows."""
    layers = {"bronze": silver.typed, "silver": stored}
    audits = {}
    for table in SOURCE_TABLES:
        rules = silver.rules(table)
        audits[table] = union_with_label(
            {layer: rules.audit(read(table)) for layer, read in layers.items()}, "layer"
        )
    totals = [
        expr(f"sum(if(layer = '{layer}', violations, 0)) AS {layer}_violations")
        for layer in layers
    ]
    return union_with_label(audits).groupBy("table_name", "check_name").agg(*totals)
