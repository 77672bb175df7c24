"""Transformations that build the six Gold tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from tillstone.operators.joins import (
    Materializer,
    bitmap_mask_sql,
    join_id_list,
    join_on_id_bucket,
    join_on_id,
    bitmap_word_sql,
)
from tillstone.sources.lake import TableSource

GOLD_TABLES = (
    "fact_sales",
    "dim_customer",
    "dim_product",
    "dim_region",
    "sales_daily",
    "customer_360",
)


def star_join(
    order_details_df: DataFrame,
    orders_df: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
    regions_df: DataFrame,
    store: Materializer | None = None,
) -> DataFrame:
    """Inner join order lines to the other four tables, adding the order columns, `region_id` and `sales_amount`.

    Customers and regions are joined to the order headers first, so the much larger order lines table is shuffled once
    by order, and by product only if the products table is too large to broadcast. `store` enables packing the product ids.
    """
    customer_regions_df = join_on_id(
        customers_df.selectExpr("customer_id", "region_id"),
        regions_df.select("region_id"),
        "region_id",
    )
    matched_details_df = join_id_list(
        order_details_df, products_df, "product_id", store
    )
    joined_df = join_on_id_bucket(
        matched_details_df,
        join_on_id(orders_df, customer_regions_df, "customer_id"),
        "order_id",
    )
    return joined_df.selectExpr("*", "quantity * unit_price AS sales_amount")


def fact_sales(
    order_details_df: DataFrame,
    orders_df: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
    regions_df: DataFrame,
    store: Materializer | None = None,
) -> DataFrame:
    """Return one row per order line with a valid order, product, customer and region, including its sales amount.

    A product or region that appears n times in Silver fans the line out to n rows; `quality.fact_checks` reports this.
    """
    order_headers_df = orders_df.selectExpr(
        "order_id", "customer_id", "order_date", "status"
    )
    return star_join(
        order_details_df, order_headers_df, products_df, customers_df, regions_df, store
    ).selectExpr(
        "order_id",
        "order_detail_id",
        "customer_id",
        "product_id",
        "region_id",
        "order_date",
        "status",
        "quantity",
        "unit_price",
        "sales_amount",
    )


def dim_customer(customers_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Return customers that have a valid region, with their full name, region name and country."""
    return join_on_id(customers_df, regions_df, "region_id").selectExpr(
        "customer_id",
        "concat_ws(' ', first_name, last_name) AS customer_name",
        "email",
        "region_id",
        "region_name",
        "country",
        "signup_date",
        "modified_date",
    )


def dim_product(products_df: DataFrame) -> DataFrame:
    return products_df.selectExpr(
        "product_id", "product_name", "category", "unit_price", "modified_date"
    )


def dim_region(regions_df: DataFrame) -> DataFrame:
    return regions_df.selectExpr("region_id", "region_name", "country")


def aggregate_sales(facts_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute `total_sales`, `total_orders` and `total_quantity` per group.

    Spark counts distinct orders in two stages, first by group and order, so a skewed group is spread across all tasks.
    """
    return facts_df.groupBy(*group_columns).agg(
        expr("sum(sales_amount) AS total_sales"),
        expr("count(DISTINCT order_id) AS total_orders"),
        expr("sum(quantity) AS total_quantity"),
    )


def sales_daily(facts_df: DataFrame) -> DataFrame:
    """Compute the `aggregate_sales` metrics per order date.

    Distinct orders are counted with a bitmap, so consecutive ids share one shuffled row.
    """
    partial_totals_df = facts_df.groupBy(
        "order_date", expr(bitmap_word_sql("order_id"))
    ).agg(
        expr("sum(sales_amount) AS sales"),
        expr(f"bit_count(bit_or({bitmap_mask_sql('order_id')})) AS orders"),
        expr("sum(quantity) AS quantity"),
    )
    return partial_totals_df.groupBy("order_date").agg(
        F.sum("sales")
        .cast(partial_totals_df.schema["sales"].dataType)
        .alias("total_sales"),
        expr("coalesce(sum(orders), 0) AS total_orders"),
        expr("sum(quantity) AS total_quantity"),
    )


def customer_360(dim_customer_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Add lifetime totals to every row of the customer dimension, using zero for customers with no sales."""
    # Neither side has a hot key, so a plain join can reuse their existing partitioning.
    profiles_df = dim_customer_df.join(
        aggregate_sales(facts_df, "customer_id"), "customer_id", "left"
    )
    return profiles_df.selectExpr(
        "customer_id",
        "customer_name",
        "email",
        "region_id",
        "region_name",
        "country",
        "signup_date",
        *(
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("total_orders", "total_quantity", "total_sales")
        ),
    )


def order_month() -> Column:
    """Truncate `order_date` to the first day of the month."""
    return trunc("order_date", "month")


def build_gold_layer(
    silver: TableSource,
    store: Materializer | None = None,
    facts_df: DataFrame | None = None,
) -> TableSource:
    """Build the Gold tables as lazy DataFrames over a stored or derived Silver layer, reusing `facts_df` if given.

    Silver's foreign keys need not be validated beforehand, since the inner joins drop unmatched rows.
    """

    @cache
    def build_table(name: str) -> DataFrame:
        match name:
            case "fact_sales" if facts_df is not None:
                return facts_df
            case "fact_sales":
                return fact_sales(
                    *map(
                        silver,
                        ("order_details", "orders", "products", "customers", "regions"),
                    ),
                    store,
                )
            case "dim_customer":
                return dim_customer(silver("customers"), silver("regions"))
            case "dim_product":
                return dim_product(silver("products"))
            case "dim_region":
                return dim_region(silver("regions"))
            case "sales_daily":
                return sales_daily(build_table("fact_sales"))
            case "customer_360":
                return customer_360(
                    build_table("dim_customer"), build_table("fact_sales")
                )
        raise KeyError(f"Gold has no table {name}")

    return build_table
