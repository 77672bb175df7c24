"""Product reports: ABC classification, price variance and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillstone.operators.joins import join_on_id
from tillstone.operators.ordered import SortedSlices
from tillstone.operators.survivors import SurvivorRule, deduplicate
from tillstone.sources.scratch import materialize


def assign_abc_classes(
    products: DataFrame, facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by sales and assign ABC classes by the cumulative sales share of higher-ranked products."""
    catalogue = products.select("product_id").dropna().distinct()
    sales = facts.groupBy("product_id").agg(F.sum("sales_amount").alias("sales"))
    catalogue_sales = catalogue.join(sales, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(sales, 0) AS sales",
        "-coalesce(sales, 0) AS shortfall",
        "1L AS products",
    )
    ranked = (
        SortedSlices.of(catalogue_sales, [], ["shortfall", "product_id"])
        .with_sums("products", "sales")
        .rows
    )
    preceding_sql = "CAST(running_sales - sales AS decimal(31,2))"
    total_sql = "CAST(overall_sales AS decimal(31,2))"
    return ranked.selectExpr(
        "product_id",
        "sales AS total_sales",
        "running_products AS sales_rank",
        "CAST(running_sales AS decimal(31,2)) AS cumulative_sales",
        f"""CASE WHEN sales = 0 THEN 'C'
                 WHEN 100 * {preceding_sql} < {a_percent} * {total_sql} THEN 'A'
                 WHEN 100 * {preceding_sql} < {b_percent} * {total_sql} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def compute_price_variance(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the prices paid for each product sold with its latest list price, and compute the net discount."""
    latest = deduplicate(
        products, SurvivorRule.latest("product_id", "modified_date", ("unit_price",))
    )
    with_list_price = join_on_id(
        facts, latest.selectExpr("product_id", "unit_price AS list_price"), "product_id"
    )
    totals = with_list_price.groupBy("product_id", "list_price").agg(
        expr("sum(quantity) AS total_quantity"),
        expr("sum(sales_amount) AS total_sales"),
        expr("count_if(unit_price < list_price) AS lines_below"),
        expr("count_if(unit_price > list_price) AS lines_above"),
    )
    return totals.selectExpr(
        "*",
        "CAST(total_quantity * list_price - total_sales AS decimal(31,2)) AS discount_amount",
    )


def find_price_outliers(order_lines: DataFrame, factor: int = 5) -> DataFrame:
    """Return order lines priced more than `factor` times above or below their product's exact lower median.

    The median is computed from running counts over each product's distinct prices, so no task has to hold all of a
    product's order lines in memory.
    """
    order_lines = materialize(
        order_lines.select("order_detail_id", "product_id", "unit_price")
    )
    histogram = order_lines.groupBy("product_id", "unit_price").count()
    prices = (
        SortedSlices.of(histogram, ["product_id"], ["unit_price"])
        .with_sums("count")
        .rows
    )
    median_rows = prices.where(
        "2 * (running_count - count) < overall_count AND 2 * running_count >= overall_count"
    )
    medians = materialize(
        median_rows.selectExpr("product_id", "unit_price AS median_price")
    )
    with_median = join_on_id(order_lines, medians, "product_id")
    direction_sql = f"""CASE WHEN unit_price > {factor} * median_price THEN 'high'
                         WHEN {factor} * unit_price < median_price THEN 'low' END AS direction"""
    return with_median.selectExpr("*", direction_sql).where("direction IS NOT NULL")
