"""Sales reports by period, region, category and status. Fact rows are included regardless of order status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, trunc

from tillstone.functions.text import normalize_text
from tillstone.functions.times import to_utc_date
from tillstone.operators.frames import id_bucket_sql
from tillstone.operators.joins import join_on_id
from tillstone.operators.survivors import position, top_n_per_group
from tillstone.plans.gold.star import order_month

_TOTAL_SALES_SQL = "CAST(sum(total_sales) AS decimal(31,2)) AS total_sales"
_TOTAL_QUANTITY_SQL = "sum(total_quantity) AS total_quantity"


def build_sales_cube(
    facts: DataFrame, regions: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales, exact distinct orders and units for every combination of month, country and category.

    `summed_over` is a bitmask of the rolled-up dimensions: 4 for month, 2 for country and 1 for category. Duplicate
    region or product keys resolve to their minimum country or category.

    An order has one month and one country, so order counts are additive over both. To roll up categories, each order
    is counted only in its first category. The facts are therefore pre-aggregated by order and category, and the cube
    is built from a small table. They are rebalanced first so that no task holds both aggregation and join buffers.
    """
    countries = regions.groupBy("region_id").agg(F.min("country").alias("country"))
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    enriched = join_on_id(
        join_on_id(facts, countries, "region_id"), categories, "product_id"
    )
    dimensions = ["order_month", "country", "category"]
    bucketed = enriched.withColumns(
        {"order_month": order_month(), "run": expr(id_bucket_sql("order_id"))}
    )
    order_lines = bucketed.select(
        *dimensions, "order_id", "run", "sales_amount", "quantity"
    ).hint("rebalance", "run")
    orders = order_lines.groupBy(*dimensions, "order_id").agg(
        expr("sum(sales_amount) AS total_sales"),
        expr("sum(quantity) AS total_quantity"),
    )
    orders = orders.withColumn(
        "is_first", position(["order_id", "order_month", "country"], ("category",)) == 1
    )
    base_totals = orders.groupBy(*dimensions).agg(
        expr(_TOTAL_SALES_SQL),
        expr("count(*) AS orders"),
        expr("count_if(is_first) AS firsts"),
        expr(_TOTAL_QUANTITY_SQL),
    )
    group_keys = [*dimensions, "all_categories"]
    cube_input = base_totals.withColumn(
        "all_categories", explode(lit([0, 1]))
    ).withColumns(
        {
            "category": expr("if(all_categories = 1, NULL, category)"),
            "total_orders": expr("if(all_categories = 1, firsts, orders)"),
        }
    )
    grouping_sets = [
        [*keys, "category", "all_categories"]
        for keys in (group_keys[:2], ["order_month"], ["country"], [])
    ]
    totals = cube_input.groupingSets(grouping_sets, *group_keys).agg(
        expr(
            "4 * grouping(order_month) + 2 * grouping(country) + all_categories AS summed_over"
        ),
        expr(_TOTAL_SALES_SQL),
        expr("sum(total_orders) AS total_orders"),
        expr(_TOTAL_QUANTITY_SQL),
    )
    return totals.selectExpr(
        "summed_over", *group_keys[:3], "total_sales", "total_orders", "total_quantity"
    )


def rank_top_products(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by sales for each region and quarter, breaking ties by lowest `product_id`."""
    dated_facts = facts.where("order_date IS NOT NULL").withColumn(
        "quarter_start", trunc("order_date", "quarter")
    )
    totals = dated_facts.groupBy("region_id", "quarter_start", "product_id").agg(
        expr("sum(sales_amount) AS total_sales"),
        expr("sum(quantity) AS total_quantity"),
    )
    order_by = ("total_sales DESC", "product_id")
    ranked = top_n_per_group(
        totals, ["region_id", "quarter_start"], order_by, top_n, "sales_rank"
    )
    return ranked.selectExpr(
        "region_id",
        "quarter_start",
        "sales_rank",
        "product_id",
        "total_sales",
        "total_quantity",
    )


def compute_regional_trend(facts: DataFrame) -> DataFrame:
    """Compute daily sales per region with rolling 7- and 28-day, year-to-date and prior-year (same weekday) totals.

    The windows run over daily totals, with one row per region and day, so they are unaffected by skew in the facts.
    """
    dated_facts = facts.where("order_date IS NOT NULL")
    daily_sales = dated_facts.groupBy("region_id", "order_date").agg(
        expr("sum(sales_amount) AS total_sales")
    )

    def build_window_sum(
        alias: str,
        start: str,
        end: str = "CURRENT ROW",
        partition_by: str = "region_id",
    ) -> str:
        window = f"PARTITION BY {partition_by} ORDER BY unix_date(order_date) RANGE BETWEEN {start} AND {end}"
        return f"CAST(coalesce(sum(total_sales) OVER ({window}), 0) AS decimal(31,2)) AS {alias}"

    return daily_sales.selectExpr(
        "*",
        build_window_sum("sales_7d", "6 PRECEDING"),
        build_window_sum("sales_28d", "27 PRECEDING"),
        build_window_sum(
            "sales_ytd",
            "UNBOUNDED PRECEDING",
            partition_by="region_id, year(order_date)",
        ),
        build_window_sum("sales_year_ago", "364 PRECEDING", "364 PRECEDING"),
    )


def aggregate_status_by_month(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate orders, orders with no fact rows, sales and share of monthly orders by month and normalised status."""
    order_values = facts.groupBy("order_id").agg(
        expr("sum(sales_amount) AS order_value")
    )
    orders_with_value = orders.dropna(subset=["order_id", "order_date"]).join(
        order_values, "order_id", "left"
    )
    status = coalesce(normalize_text("status"), lit("unknown"))
    totals = orders_with_value.groupBy(
        order_month().alias("order_month"), status.alias("status")
    ).agg(
        expr("count(*) AS order_count"),
        expr("count_if(order_value IS NULL) AS empty_orders"),
        expr("CAST(coalesce(sum(order_value), 0) AS decimal(31,2)) AS total_sales"),
    )
    return totals.selectExpr(
        "*",
        "order_count / sum(order_count) OVER (PARTITION BY order_month) AS order_share",
    )


def aggregate_by_region_at_order_time(
    facts: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate orders and sales by the customer's region as of the end of the order date (UTC) and current region.

    `history` must have `customer_id`, `valid_from` and `region_id`. Orders that predate a customer's first version use
    that version. Orders with no customer history or no order date fall back to the current region.

    A range join on validity periods would fan out a catch-all account's orders by its number of versions. Instead,
    both inputs are aggregated by customer and day and unioned into one timeline, and the region is forward-filled.
    """
    daily_orders = facts.groupBy("customer_id", "order_date", "region_id").agg(
        expr("count(DISTINCT order_id) AS total_orders"),
        expr("sum(sales_amount) AS total_sales"),
    )
    # Wrap region_id in a struct to distinguish a version with a null region from a missing version.
    daily_regions = history.groupBy(
        "customer_id", to_utc_date("valid_from").alias("order_date")
    ).agg(
        expr("min_by(struct(region_id), valid_from) AS opening"),
        expr("max_by(struct(region_id), valid_from) AS closing"),
    )
    timeline = daily_orders.unionByName(daily_regions, allowMissingColumns=True)
    window = "PARTITION BY customer_id ORDER BY order_date, total_orders NULLS FIRST"
    as_of_region_sql = f"""coalesce(
        last(closing, true) OVER ({window} ROWS UNBOUNDED PRECEDING),
        first(opening, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""
    orders_with_region = timeline.selectExpr("*", f"{as_of_region_sql} AS home").where(
        "total_orders IS NOT NULL"
    )
    return orders_with_region.groupBy(
        expr(
            "if(home IS NULL OR order_date IS NULL, region_id, home.region_id) AS region_then"
        ),
        expr("region_id AS region_now"),
    ).agg(expr("sum(total_orders) AS total_orders"), expr(_TOTAL_SALES_SQL))
