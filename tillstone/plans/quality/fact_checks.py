"""Find valid order lines that the star join drops or duplicates, without building the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstone.functions.text import matching_labels
from tillstone.operators.joins import flag_parent_exists, join_on_id
from tillstone.schemas import KEYS
from tillstone.sources.lake import TableSource

# Conditions under which an order line has no match in each dimension table. A valid customer always has a region id.
_MISSING_DIMENSION_CONDITIONS = {
    "customers": "region_id IS NULL",
    "regions": "region_id IS NOT NULL AND has_region IS NULL",
    "products": "has_product IS NULL",
}


def find_unmatched_lines(silver: TableSource, delivered_orders: DataFrame) -> DataFrame:
    """Return the Silver order lines with no fact row, with the first missing parent as `cause` and the lost amount."""
    customer_regions = flag_parent_exists(
        silver("customers"), silver("regions"), "region_id", "has_region"
    )
    order_headers = join_on_id(
        silver("orders"),
        customer_regions.select("customer_id", "has_region"),
        "customer_id",
        "left",
    )
    lines = flag_parent_exists(
        silver("order_details"), silver("products"), "product_id", "has_product"
    )
    lines = join_on_id(
        lines,
        order_headers.selectExpr("order_id", "true AS has_order", "has_region"),
        "order_id",
        "left",
    )
    unmatched_lines = lines.where("has_product IS NULL OR has_region IS NULL")
    return flag_parent_exists(
        unmatched_lines, delivered_orders, "order_id", "was_delivered"
    ).selectExpr(
        "order_detail_id",
        "order_id",
        "product_id",
        """CASE WHEN was_delivered IS NULL THEN 'order_missing'
                WHEN has_order IS NULL THEN 'order_rejected'
                WHEN has_product IS NULL THEN 'product_rejected'
                ELSE 'region_rejected' END AS cause""",
        "quantity * unit_price AS lost_amount",
    )


def find_missing_master_data(silver: TableSource, orders: DataFrame) -> DataFrame:
    """Return the customers, regions and products missing from Silver that block valid lines from the fact table.

    `orders` contains the orders that are valid when the customer check is ignored. A line counts as blocked for every
    dimension record it is missing, and as recoverable only if it is missing exactly one. `recoverable_amount` is
    therefore the amount restored by fixing that single record.
    """
    customer_regions = flag_parent_exists(
        silver("customers"), silver("regions"), "region_id", "has_region"
    )
    order_headers = join_on_id(
        orders,
        customer_regions.select("customer_id", "region_id", "has_region"),
        "customer_id",
        "left",
    )
    lines = flag_parent_exists(
        silver("order_details"), silver("products"), "product_id", "has_product"
    )
    lines = join_on_id(
        lines,
        order_headers.select("order_id", "customer_id", "region_id", "has_region"),
        "order_id",
    )
    flagged_lines = lines.withColumn(
        "gaps",
        matching_labels(
            [
                (condition, table)
                for table, condition in _MISSING_DIMENSION_CONDITIONS.items()
            ]
        ),
    )
    blocked_lines = flagged_lines.selectExpr(
        "*", "explode(gaps) AS table_name", "quantity * unit_price AS amount"
    )
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {KEYS[table]}" for table in _MISSING_DIMENSION_CONDITIONS
    )
    return blocked_lines.groupBy(
        "table_name", expr(f"CASE table_name {when_clauses} END AS key_id")
    ).agg(
        expr("count(*) AS blocked_lines"),
        expr("sum(amount) AS blocked_amount"),
        expr("sum(if(size(gaps) = 1, amount, 0)) AS recoverable_amount"),
    )


def find_fanout_lines(silver: TableSource) -> DataFrame:
    """Return the Silver order lines that fan out on duplicate product or region ids, with the overstated sales."""
    product_counts = (
        silver("products").groupBy("product_id").agg(expr("count(*) AS product_copies"))
    )
    region_counts = (
        silver("regions").groupBy("region_id").agg(expr("count(*) AS region_copies"))
    )
    customer_regions = join_on_id(
        silver("customers").select("customer_id", "region_id"),
        region_counts,
        "region_id",
    )
    order_headers = join_on_id(
        silver("orders").select("order_id", "customer_id"),
        customer_regions,
        "customer_id",
    )
    lines = join_on_id(
        join_on_id(silver("order_details"), product_counts, "product_id"),
        order_headers,
        "order_id",
    )
    return lines.where("product_copies * region_copies > 1").selectExpr(
        "order_detail_id",
        "product_id",
        "region_id",
        "product_copies",
        "region_copies",
        "CAST(quantity * unit_price * (product_copies * region_copies - 1) AS decimal(31,2)) AS excess_amount",
    )
