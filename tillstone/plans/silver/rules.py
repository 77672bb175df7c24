"""Data quality rules for the five source tables, shared by batch jobs, incremental loads, streams and audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillstone.operators.rules import (
    RuleSet,
    check_foreign_key,
    check_not_after,
    check_not_blank,
    check_positive,
    check_not_null,
)
from tillstone.operators.survivors import SurvivorRule

# Label for each table's business key in rejection reasons.
KEY_LABELS = {
    "regions": "RegionID",
    "customers": "CustomerID",
    "products": "ProductID",
    "orders": "OrderID",
    "order_details": "OrderDetailID",
}

INVALID_CUSTOMER = "Invalid CustomerID"

CUSTOMER_TIEBREAKERS = ("first_name", "last_name", "email", "region_id", "signup_date")

LATEST_CUSTOMER = SurvivorRule.latest(
    "customer_id", "modified_date", CUSTOMER_TIEBREAKERS
)
LATEST_ORDER = SurvivorRule.latest(
    "order_id", "modified_date", ("customer_id", "order_date", "status")
)
EARLIEST_LINE = SurvivorRule.earliest(
    "order_detail_id",
    "modified_date",
    ("order_id", "product_id", "quantity", "unit_price"),
)


def duplicate_reason(table: str) -> str:
    return f"Duplicate {KEY_LABELS[table]}"


def missing_key_reason(table: str) -> str:
    return f"Missing {KEY_LABELS[table]}"


def region_rules() -> RuleSet:
    """Build rules requiring an ID, name and country. Incomplete rows are dropped; duplicate IDs are only reported."""
    return RuleSet(
        key="region_id",
        checks=(
            check_not_null("region_id", missing_key_reason("regions")),
            check_not_blank("region_name", "Missing RegionName", "blank_region_name"),
            check_not_blank("country", "Missing Country", "blank_country"),
        ),
        has_quarantine=False,
    )


def build_customer_rules(bronze_regions: DataFrame) -> RuleSet:
    """Build rules that keep a customer's latest version if its region is in Bronze, even if dropped from Silver."""
    return RuleSet(
        key="customer_id",
        survivor=LATEST_CUSTOMER,
        duplicate_reason=duplicate_reason("customers"),
        checks=(
            check_foreign_key(
                "region_id", bronze_regions, "Invalid RegionID", "invalid_region"
            ),
        ),
    )


def product_rules() -> RuleSet:
    """Build rules requiring a category and a positive price. Duplicate IDs are only reported."""
    return RuleSet(
        key="product_id",
        checks=(
            check_not_blank("category", "Missing Category", "blank_category"),
            check_positive("unit_price", "Invalid UnitPrice", "invalid_price"),
        ),
    )


def build_order_rules(valid_customers: DataFrame, run_date: date) -> RuleSet:
    """Build rules that keep an order's latest version if its customer is valid and it is not dated after `run_date`.

    Older versions are dropped without being quarantined. Rejected orders are removed from Silver by ID, so the
    null-ID order left after deduplication stays in Silver even when it is quarantined.
    """
    return RuleSet(
        key="order_id",
        survivor=LATEST_ORDER,
        checks=(
            check_foreign_key(
                "customer_id", valid_customers, INVALID_CUSTOMER, "invalid_customer"
            ),
            check_not_after("order_date", run_date, "Future OrderDate", "future_date"),
        ),
        first_reason_only=True,
        keeps_null_key=True,
    )


def build_order_detail_rules(bronze_products: DataFrame) -> RuleSet:
    """Build rules that keep a line's earliest version if it has positive quantity and price and a product in Bronze."""
    return RuleSet(
        key="order_detail_id",
        survivor=EARLIEST_LINE,
        duplicate_reason=duplicate_reason("order_details"),
        checks=(
            check_positive("quantity", "Invalid Quantity", "invalid_quantity"),
            check_positive("unit_price", "Invalid UnitPrice", "invalid_price"),
            check_foreign_key(
                "product_id", bronze_products, "Invalid ProductID", "invalid_product"
            ),
        ),
    )
