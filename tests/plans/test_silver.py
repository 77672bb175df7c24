from __future__ import annotations

from datetime import date

import pytest

from tests.made_up import write_extracts
from tests.support import RUN_DATE, assert_same_rows, collect_rows
from tillstone import Extracts, Lake, settings
from tillstone.plans.quality.reconciliation import dropped_rows, reconcile_layers
from tillstone.plans.silver.jobs import InvalidExtractError, run_silver_job
from tillstone.plans.silver.layer import Silver

# Synthetic rows, each exercising one data quality rule.
ROWS = {
    "bronze_regions": [(1, " North ", "Aland"), (2, " ", "Aland")],
    "bronze_customers": [
        (1, "Ann", "Lee", " ", 1, None, "2025-01-01"),
        (2, "Bo", "Marsh", None, 1, None, "2025-01-01"),
        (2, "Bo", "Marsh", None, 99, None, "2025-02-01"),
        (3, "Cy", "Moor", None, 2, None, None),
    ],
    "bronze_products": [
        (1, "Kite", " Toys", "2", None),
        (2, "Mat", " ", "-1", None),
        (3, "Hose", "Garden", "?", None),
    ],
    "bronze_orders": [
        (1, 1, None, "Open", "2025-01-01"),
        (1, 1, None, "Shipped", "2025-01-02"),
        (2, 2, "2026-01-01", "Open", None),
        (3, 1, "2026-01-01", "Open", None),
        (None, None, "2025-12-31", "Open", None),
    ],
    "bronze_order_details": [
        (1, 404, 2, "1", "0.005", None),
        (1, 1, 1, "1", "5", "2025-01-01"),
        (2, 1, 99, "0", "0.004", None),
        (3, 1, 1, "many", "5", None),
    ],
}


@pytest.fixture
def silver(spark, tmp_path):
    return Silver(Extracts(spark, write_extracts(tmp_path, **ROWS)).bronze, RUN_DATE)


def test_rejected_customer_does_not_fall_back_to_older_version(silver):
    assert_same_rows(
        silver.table("customers").select("customer_id", "email"), [(1, None), (3, None)]
    )
    assert_same_rows(
        silver.quarantine("customers").select("region_id", "rejection_reason"),
        [(1, "Duplicate CustomerID"), (99, "Invalid RegionID")],
    )


def test_orders_are_quarantined_once_and_null_id_order_also_stays_in_silver(silver):
    assert_same_rows(
        silver.table("orders").select("order_id", "status"),
        [(1, "Shipped"), (None, "Open")],
    )
    assert_same_rows(
        silver.quarantine("orders").select("order_id", "rejection_reason"),
        [
            (2, "Invalid CustomerID"),
            (3, "Future OrderDate"),
            (None, "Invalid CustomerID"),
        ],
    )


def test_order_line_is_quarantined_per_failed_rule_and_order_id_is_not_validated(
    silver,
):
    assert_same_rows(
        silver.table("order_details").select(
            "order_detail_id", "order_id", "product_id"
        ),
        [(1, 404, 2)],
    )
    assert_same_rows(
        silver.quarantine("order_details").select(
            "order_detail_id", "rejection_reason"
        ),
        [
            (1, "Duplicate OrderDetailID"),
            (2, "Invalid Quantity"),
            (2, "Invalid UnitPrice"),
            (2, "Invalid ProductID"),
        ],
    )


def test_dropped_rows_are_reported_with_their_reason(silver):
    assert_same_rows(
        dropped_rows(silver),
        [
            ("regions", 2, "incomplete_region"),
            ("products", 3, "null_price"),
            ("orders", 1, "duplicate_order"),
            ("order_details", 3, "null_quantity"),
        ],
    )


def test_strict_mode_routes_every_row_to_either_silver_or_quarantine(spark, folders):
    for counts in collect_rows(
        reconcile_layers(Silver.from_extracts(spark, folders["odd"], strict=True))
    ):
        assert counts.dropped_rows == 0
        assert counts.bronze_rows == counts.silver_rows + counts.rejected_rows


def test_run_date_is_read_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.RUN_DATE, "2026-01-01")
    orders_df = Silver.from_extracts(session, write_extracts(tmp_path, **ROWS)).table(
        "orders"
    )
    assert (3, date(2026, 1, 1)) in collect_rows(
        orders_df.select("order_id", "order_date")
    )


@pytest.mark.parametrize(
    ("broken", "quarantined"),
    [(ROWS["bronze_products"], 2), ([], 0)],
    ids=["faulty", "empty"],
)
def test_extract_with_too_few_valid_rows_leaves_silver_unchanged(
    spark, lake, tmp_path, broken, quarantined
):
    validated_lake = Lake(spark.newSession(), lake.root)
    validated_lake.spark.conf.set(settings.MIN_VALID_SHARE, "0.5")

    def load_products(folder: str, products: list[tuple]) -> None:
        extracts_dir = write_extracts(tmp_path / folder, bronze_products=products)
        run_silver_job(
            validated_lake,
            Silver.from_extracts(validated_lake.spark, extracts_dir),
            "products",
        )

    load_products(
        "sound", [(7, "Ball", "Toys", "2", None), (8, "Bat", None, "2", None)]
    )
    with pytest.raises(InvalidExtractError):
        load_products("broken", broken)
    assert_same_rows(lake.layer("silver")("products").select("product_id"), [(7,)])
    assert lake.layer("quarantine")("products").count() == quarantined


@pytest.mark.parametrize("copies", [0, 2])
def test_audit_total_includes_rows_with_null_or_duplicate_ids(silver, copies):
    orders_df = silver.typed("orders").crossJoin(silver.spark.range(copies)).drop("id")
    rules = silver.rules("orders")
    assert_same_rows(
        rules.audit(orders_df, total="rows"),
        [*collect_rows(rules.audit(orders_df)), ("rows", 5 * copies)],
    )
