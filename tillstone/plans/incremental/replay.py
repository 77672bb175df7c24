"""Reprocess quarantined orders once their customers have arrived or their dates are no longer in the future."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstone.operators.joins import join_on_id
from tillstone.operators.rules import REASON, REASONS
from tillstone.plans.silver.rules import build_order_rules
from tillstone.schemas import SILVER
from tillstone.sources.lake import Lake
from tillstone.sources.scratch import materialize_with_metrics

RELEASED = "Released"

# Table property counting the replays that released orders into Silver. Released orders have no batch number, so Gold
# updates use this counter to detect them.
RELEASES = "releases"


def replay_orders(lake: Lake, run_date: date) -> DataFrame:
    """Revalidate quarantined orders, move those that now pass into Silver, and update the reasons of the rest.

    Returns each order with its `old_reason` and its `outcome`: 'Released' or the current reason. Orders with a null id
    stay in quarantine. Silver is written first and only new ids are inserted, so an interrupted replay is safe to
    retry, and a newer version loaded by a batch in the meantime is not overwritten.
    """
    quarantine = lake.table("quarantine", "orders")
    orders = lake.table("silver", "orders")
    columns = SILVER["orders"].names
    has_id = col("order_id").isNotNull()
    rules = replace(
        build_order_rules(lake.table("silver", "customers").read(), run_date),
        survivor=None,
    )
    is_replayable = has_id & col(REASON).isin(rules.reasons())
    revalidated, metrics = materialize_with_metrics(
        rules.assess(quarantine.read().where(is_replayable)).selectExpr(
            *columns,
            f"{REASON} AS old_reason",
            f"coalesce(get({REASONS}, 0), '{RELEASED}') AS outcome",
        ),
        released=f"count_if(outcome = '{RELEASED}')",
        changed="count_if(outcome != old_reason)",
    )
    if metrics["released"]:
        released = revalidated.where(f"outcome = '{RELEASED}'").selectExpr(*columns)
        existing_ids = join_on_id(
            orders.read().select("order_id"), released, "order_id", "semi"
        )
        orders.append(
            join_on_id(released, existing_ids, "order_id", "anti"),
            properties={RELEASES: orders.version().properties.get(RELEASES, 0) + 1},
        )
    if metrics["changed"]:
        still_invalid = revalidated.where(f"outcome != '{RELEASED}'").selectExpr(
            *columns, f"outcome AS {REASON}"
        )
        quarantine.replace_where(is_replayable, still_invalid)
    return revalidated.selectExpr(
        "order_id", "customer_id", "order_date", "old_reason", "outcome"
    )
