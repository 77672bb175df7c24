"""The daily incremental load, which propagates source changes through every layer between full refreshes."""

from __future__ import annotations

from datetime import date
from functools import partial

from tillstone.concurrency import run_concurrently
from tillstone.plans.incremental.batches import BatchLoader
from tillstone.plans.incremental.gold_updates import update_gold
from tillstone.plans.incremental.replay import replay_orders
from tillstone.plans.refresh.jobs import share_tables
from tillstone.plans.serving.jobs import run_serving_job
from tillstone.plans.silver.jobs import run_silver_job
from tillstone.plans.silver.layer import Silver
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake


def update(
    lake: Lake, extracts: Extracts, run_date: date, *, new_catalogue: bool = False
) -> None:
    """Apply pending batches to Silver, replay quarantined orders that are now valid, update Gold and reload serving.

    If `new_catalogue` is set, the incoming catalogue first overwrites the Silver products. As in a full refresh, fact
    rows are deleted for products that are no longer in the catalogue.

    The update is idempotent because every table tracks the input it has processed. Rerunning completes an interrupted
    update, and no table is written if there is no new data.
    """
    loader = BatchLoader(lake, extracts, run_date)
    if new_catalogue:
        loader.note_catalogue(extracts.incoming("products"))
        run_silver_job(lake, Silver(extracts.incoming, run_date), "products")

    def load_customers_then_orders() -> None:
        loader.catch_up("customers")
        # Replay quarantined orders before applying the batches, so a stale change cannot be inserted in their place.
        replay_orders(lake, run_date)
        loader.catch_up("orders")

    run_concurrently(
        lake.spark,
        load_customers_then_orders,
        partial(loader.catch_up, "order_details"),
    )
    update_gold(lake)
    run_serving_job(lake)
    share_tables(lake)
