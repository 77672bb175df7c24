"""Report tests on a synthetic shop dataset small enough to compute the expected rows by hand, without SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.made_up import write_extracts
from tests.support import assert_same_rows, collect_rows
from tillstone.catalog import get_all_queries
from tillstone.plans.reports.sales import rank_top_products

# Region 2 is duplicated, so the join doubles its fact rows. Sales total 100: exactly 80, 15 and 5 for three products.
# Product 1 has a median price of 10, with order lines at and just beyond 5x and 1/5 of the median.
SHOP_EXTRACTS = {
    "bronze_regions": [
        (1, "North", "Aland"),
        (2, "South", "Beland"),
        (2, "South", "Aland"),
        (3, " ", "Aland"),
    ],
    "bronze_customers": [
        (1, "Ann", "Lee", None, 1, "2024-12-15", "2025-01-10"),
        (1, "Ann", "Lee", None, 2, "2024-12-15", "2024-01-01"),
        (2, "Bo", None, None, 2, "2025-01-31", "2025-01-01"),
        (3, "Cy", "Moor", None, 1, "2024-12-01", "soon"),
        (4, "Di", "Ray", None, 3, None, None),
        (5, "Ed", "Fox", None, 9, None, None),
    ],
    "bronze_products": [
        (1, "Kite", "Toys", "10", "2025-01-01"),
        (2, None, "Garden", "5", None),
        (3, "Tea", "Food", "5", None),
        (4, "Mat", "Home", "1", None),
        (5, "Hose", None, "-1", None),
        (6, "Pot", "Home", "free", None),
    ],
    "bronze_orders": [
        (1, 1, "2024-12-31", " OPEN ", "2024-12-31"),
        (2, 1, "2025-12-30", "Shipped", "2025-12-31"),
        (2, 1, "2025-12-30", "Void", "2025-12-31"),
        (3, 2, "2025-12-24", None, "2025-12-24"),
        (4, 1, None, "Open", None),
        (5, 1, "2025-12-24", "shipped", "2025-12-24"),
        (6, 4, "2025-12-01", "Open", None),
        (7, 5, "2025-12-01", "Open", None),
    ],
    "bronze_order_details": [
        *[(1, 1, 1, "2", "10", "2025-01-02")] * 2,
        (2, 2, 1, "5", "8", None),
        (3, 3, 1, "1", "10", None),
        (4, 5, 2, "1", "15", None),
        (5, 4, 3, "1", "5", None),
        (6, 6, 1, "1", "50", None),
        (7, 7, 1, "1", "50.01", None),
        (8, 99, 1, "1", "2", None),
        (9, None, 1, "1", "1.99", None),
        (10, 1, 5, "1", "3", None),
        (11, 1, 1, "0", "-1", None),
        (12, 1, 1, "x", "1", None),
    ],
    "incoming_customers": [
        (1, "Ann", "Lee", None, 2, "2024-12-15", "2026-01-01", 1),
        (5, "Ed", "Fox", None, 1, None, "2026-01-01", 1),
    ],
    "incoming_products": [
        *[(1, "Kite", "Toys", "10", "2026-01-01")] * 2,
        (2, None, "Garden", "6", None),
        (3, "Tea", "Food", "0", None),
        (5, "Hose", "Garden", "3", None),
    ],
    "source_files": [
        (1, "s", date(2025, 12, 31), "id,day,price\n1,2025-01-01,1.5\n2,2025-01-02,2"),
        (2, "s", date(2025, 12, 31), " DAY ,id,price\n2025-01-03 10:00:00,3,"),
        (3, "s", date(2025, 12, 31), "id,day,note\nx"),
        (4, "s", date(2025, 12, 31), ""),
    ],
}

# Filters for large query results that are only partially checked.
RESULT_FILTERS = {
    "bronze_column_profile": lambda df: df.where("table_name = 'regions'"),
    "reject_reason_counts": lambda df: df.where("table_name = 'orders'"),
    "strict_reject_reason_counts": lambda df: df.where("table_name = 'orders'"),
    "dim_customer_merge": lambda df: df.select("customer_id", "region_id"),
    "fact_sales_catalogue_merge": lambda df: df.groupBy("order_detail_id").count(),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield futures of their rows, keyed by query name."""
    extracts_dir = write_extracts(tmp_path_factory.mktemp("shop"), **SHOP_EXTRACTS)

    def run_query(name: str) -> list[tuple]:
        df = get_all_queries()[name](spark, extracts_dir)
        return collect_rows(RESULT_FILTERS[name](df) if name in RESULT_FILTERS else df)

    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case.callspec.id: pool.submit(run_query, case.callspec.id) for case in cases
        }


def test_top_ten_products_break_ties_by_lowest_id(spark):
    facts_df = spark.range(12, 0, -1).selectExpr(
        "id AS product_id",
        "1 AS region_id",
        "DATE '2025-03-31' AS order_date",
        "5.00 AS sales_amount",
        "1 AS quantity",
    )
    assert_same_rows(
        rank_top_products(facts_df).select("sales_rank", "product_id"),
        [(n, n) for n in range(1, 11)],
    )
