from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.made_up import write_extracts
from tests.support import CHANGES_DATE, RUN_DATE, assert_same_rows, create_df
from tillstone import Extracts, schemas
from tillstone.plans.gold.star import build_gold_layer
from tillstone.plans.incremental.batches import BatchLoader
from tillstone.plans.incremental.history import merge_history, write_history
from tillstone.plans.refresh.update import update
from tillstone.plans.silver.jobs import run_silver_job
from tillstone.plans.silver.layer import Silver


@pytest.fixture
def extracts(spark, folders):
    return Extracts(spark, folders["odd"])


def create_small_extracts(spark, folder: Path, **changes: list[tuple]) -> Extracts:
    """Create synthetic extracts with two customers and one order each. Region 3 is duplicated."""
    return Extracts(
        spark,
        write_extracts(
            folder,
            bronze_regions=[(region, "Name", "Aland") for region in (1, 2, 3, 3)],
            bronze_customers=[
                (key, "Ann", "Lee", None, 1, None, None) for key in (1, 2)
            ],
            bronze_products=[(1, "Kite", "Toys", "5", None)],
            bronze_orders=[
                (key, key, f"2025-01-0{key}", "Open", None) for key in (1, 2)
            ],
            bronze_order_details=[(key, key, 1, "1", "5", None) for key in (1, 2)],
            **changes,
        ),
    )


def test_batches_restarted_after_reload_quarantine_each_rejected_row_once(
    spark, lake, tmp_path
):
    for valid_id, invalid_id in [(3, 4), (5, 6), (5, 6)]:
        batch = [
            (key, "Bo", "Ray", None, region, None, None, 1)
            for key, region in [(valid_id, 1), (invalid_id, 99)]
        ]
        extracts = create_small_extracts(
            spark, tmp_path / str(valid_id), incoming_customers=batch
        )
        run_silver_job(lake, Silver(extracts.bronze, RUN_DATE), "customers")
        customers_df = BatchLoader(lake, extracts, CHANGES_DATE).catch_up("customers")
        assert_same_rows(customers_df.select("customer_id"), [(1,), (2,), (valid_id,)])
    assert_same_rows(
        lake.table("quarantine", "incoming_customers").read().select("customer_id"),
        [(4,), (6,)],
    )


def test_late_arriving_row_splits_validity_period_and_restores_next_version(
    spark, lake
):
    def create_versions(*region_changes: tuple[int, int]):
        rows = [
            (1, "Ann", None, None, region, None, datetime(2025, 1, day))
            for day, region in region_changes
        ]
        return create_df(spark, schemas.SILVER["customers"], rows)

    write_history(lake, create_versions((1, 10), (9, 10)))
    assert lake.table("history", "customers").read().count() == 1
    for _ in range(2):
        history_df = merge_history(lake, create_versions((5, 20)))
        assert_same_rows(
            history_df.selectExpr(
                "day(valid_from)", "day(valid_to)", "is_current", "region_id"
            ),
            [(1, 5, False, 10), (5, 9, False, 20), (9, None, True, 10)],
        )
        assert lake.table("history", "customer_states").read().count() == 3
