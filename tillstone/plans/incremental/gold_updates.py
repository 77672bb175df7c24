"""Incrementally update the Gold tables from the batches and catalogue reloads applied to Silver.

Every Gold table records its source Silver versions, so tables can be updated independently of each other and rerunning
an update is a no-op.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillstone.concurrency import run_concurrently
from tillstone.operators.frames import id_bucket_sql, union_with_label, union_all
from tillstone.operators.joins import (
    join_on_id,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tillstone.plans.gold import star
from tillstone.plans.gold.jobs import SILVER_VERSIONS_PROPERTY, ORDER_MONTH, write_gold
from tillstone.plans.incremental.batches import after, with_batch_no
from tillstone.plans.incremental.replay import RELEASES
from tillstone.plans.silver.jobs import BY_ORDER_MONTH, silver_versions
from tillstone.schemas import KEYS
from tillstone.sources.lake import Lake
from tillstone.sources.location import Location
from tillstone.sources.scratch import materialize, create_scratch_folder


class RebuildRequiredError(RuntimeError):
    """Raised when a Gold table cannot be updated incrementally and needs a full rebuild."""


@dataclass(frozen=True)
class SilverChanges:
    """The changes between two sets of Silver table versions."""

    lake: Lake
    since: Mapping[str, int]
    until: Mapping[str, int]

    @classmethod
    def unseen_by(
        cls, lake: Lake, gold_table: str, until: Mapping[str, int]
    ) -> SilverChanges:
        """Return a Gold table's pending changes. Reloading any Silver table other than products requires a rebuild."""
        since = _get_source_versions(lake, gold_table)
        for table, since_version in since.items():
            was_reloaded = (
                lake.table("silver", table).version(until[table]).base > since_version
            )
            if (was_reloaded and table != "products") or until[table] < since_version:
                raise RebuildRequiredError(
                    f"Silver {table} was reloaded after Gold {gold_table} was written"
                )
        return cls(lake, since, until)

    def __bool__(self) -> bool:
        return self.since != self.until

    def touch(self, table: str) -> bool:
        """Return whether the table's version changed."""
        return self.since[table] != self.until[table]

    def before(self, table: str) -> DataFrame:
        return self.lake.table("silver", table).read(self.since[table])

    def now(self, table: str) -> DataFrame:
        return self.lake.table("silver", table).read(self.until[table])

    def written(self, table: str) -> DataFrame:
        """Return the rows inserted or updated between the two versions, by a batch or a quarantine replay."""
        silver_table = self.lake.table("silver", table)
        old_version = silver_table.version(self.since[table])
        new_version = silver_table.version(self.until[table])
        df = with_batch_no(self.now(table))
        if old_version.properties.get(RELEASES) == new_version.properties.get(RELEASES):
            return df.where(after(old_version))
        return df.where(after(old_version)).unionByName(
            join_on_id(df, self.before(table), KEYS[table], "anti")
        )

    def relisted_products(self) -> DataFrame:
        """Return each `product_id` whose catalogue row count changed. No other product change affects the facts."""
        products = union_with_label(
            {"before": self.before("products"), "now": self.now("products")}, "side"
        )
        count_deltas = products.groupBy("product_id").agg(
            expr("sum(if(side = 'now', 1, -1)) AS gain")
        )
        return count_deltas.where("gain != 0").select("product_id")

    def affected_orders(self) -> DataFrame:
        """Return the `order_id` of each order whose facts must be recomputed.

        An order is affected if it changed, has new lines, contains a product from `relisted_products`, or its customer
        changed region. `moves_totals` is false if the only cause is a change between two regions with the same number
        of rows in the regions table.
        """
        moved_customer_orders = join_on_id(
            self.now("orders"), self._moved_customers(), "customer_id"
        )
        changed_dfs = [self.written("orders"), self.written("order_details")]
        if self.touch("products"):
            changed_dfs.append(
                join_on_id(
                    self.now("order_details"),
                    self.relisted_products(),
                    "product_id",
                    "semi",
                )
            )
        changed_orders = union_all(
            df.selectExpr("order_id", "true AS moves_totals") for df in changed_dfs
        )
        affected = changed_orders.unionByName(
            moved_customer_orders.select(*changed_orders.columns)
        )
        return affected.groupBy("order_id").agg(
            expr("any(moves_totals) AS moves_totals")
        )

    def values_of(self, orders: DataFrame, column: str) -> DataFrame:
        """Return the old and new values of `column` for the given orders, without deduplicating."""
        headers = union_all(
            read("orders").select("order_id", column)
            for read in (self.before, self.now)
        )
        return join_on_id(headers, orders, "order_id", "semi").select(column)

    def _moved_customers(self) -> DataFrame:
        old_regions = self.before("customers").selectExpr(
            "customer_id", "region_id AS former_region"
        )
        moved = join_on_id(self.written("customers"), old_regions, "customer_id").where(
            "region_id != former_region"
        )
        unpivoted = moved.selectExpr(
            "customer_id",
            "stack(2, region_id, 1, former_region, -1) AS (region_id, sign)",
        )
        joined = join_on_id(
            unpivoted,
            self.now("regions").selectExpr("region_id", "1 AS listings"),
            "region_id",
            "left",
        )
        return joined.groupBy("customer_id").agg(
            expr("sum(sign * nvl(listings, 0)) != 0 AS moves_totals")
        )


class UpdateWorkspace:
    """The scratch folder for one update. Caches affected orders for reuse by tables with the same pending changes."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._known: list[tuple[SilverChanges, DataFrame]] = []

    @classmethod
    @contextmanager
    def open(
        cls, lake: Lake, shared: UpdateWorkspace | None = None
    ) -> Iterator[UpdateWorkspace]:
        """Yield the `shared` workspace if given, otherwise a temporary one that is released on exit."""
        if shared:
            yield shared
        else:
            with create_scratch_folder(lake.spark, "update") as folder:
                yield cls(folder)

    def affected_orders(self, changes: SilverChanges) -> DataFrame:
        for cached_changes, orders in self._known:
            if cached_changes == changes:
                return orders
        orders = materialize(changes.affected_orders(), self.folder)
        self._known.append((changes, orders))
        return orders


def update_gold(lake: Lake) -> None:
    """Apply pending Silver changes to all Gold tables. The aggregates are updated after the fact table."""
    with UpdateWorkspace.open(lake) as space:
        dimension_tasks = (
            partial(merge_dim_customer, lake, space),
            partial(republish_dim_product, lake),
        )
        run_concurrently(
            lake.spark, partial(merge_fact_sales, lake, space), *dimension_tasks
        )
        run_concurrently(
            lake.spark,
            partial(restate_sales_daily, lake, space),
            partial(merge_customer_360, lake, space),
        )


def merge_fact_sales(lake: Lake, space: UpdateWorkspace | None = None) -> DataFrame:
    """Recompute the facts of the affected orders, merge them into the fact table, and return it."""
    table = lake.table("gold", "fact_sales")
    if changes := SilverChanges.unseen_by(lake, "fact_sales", silver_versions(lake)):
        with UpdateWorkspace.open(lake, space) as space:
            affected_ids = space.affected_orders(changes).select("order_id")
            facts = star.fact_sales(
                join_on_id(
                    changes.now("order_details"), affected_ids, "order_id", "semi"
                ),
                join_on_id(changes.now("orders"), affected_ids, "order_id", "semi"),
                *map(changes.now, ("products", "customers", "regions")),
            )
            table.merge(
                facts,
                replacing=affected_ids,
                properties={SILVER_VERSIONS_PROPERTY: changes.until},
            )
    return table.read()


def merge_dim_customer(lake: Lake, space: UpdateWorkspace | None = None) -> DataFrame:
    """Upsert changed customers into the customer dimension, and return the table."""
    table = lake.table("gold", "dim_customer")
    changes = SilverChanges.unseen_by(lake, "dim_customer", silver_versions(lake))
    if changes.touch("customers"):
        with UpdateWorkspace.open(lake, space) as space:
            changed = materialize(changes.written("customers"), space.folder)
            upserts = star.dim_customer(changed, changes.now("regions"))
            table.merge(
                upserts,
                replacing=changed.select("customer_id"),
                properties={SILVER_VERSIONS_PROPERTY: changes.until},
            )
    return table.read()


def republish_dim_product(lake: Lake) -> DataFrame:
    """Overwrite the product dimension if the catalogue was reloaded, and return the table."""
    changes = SilverChanges.unseen_by(lake, "dim_product", silver_versions(lake))
    if changes.touch("products"):
        write_gold(
            lake,
            "dim_product",
            star.dim_product(changes.now("products")),
            changes.until,
        )
    return lake.table("gold", "dim_product").read()


def merge_customer_360(lake: Lake, space: UpdateWorkspace | None = None) -> DataFrame:
    """Update the customer profiles to match the fact table, and return them.

    Only changed customers and the current and previous customers of affected orders are recomputed.
    """
    table = lake.table("gold", "customer_360")
    if changes := SilverChanges.unseen_by(
        lake, "customer_360", _get_source_versions(lake, "fact_sales")
    ):
        with UpdateWorkspace.open(lake, space) as space:
            order_customer_ids = changes.values_of(
                space.affected_orders(changes), "customer_id"
            )
            changed_ids = changes.written("customers").select("customer_id")
            affected_ids = materialize(
                changed_ids.unionByName(order_customer_ids).dropna().distinct(),
                space.folder,
            )
            customers = join_on_id(
                changes.now("customers"), affected_ids, "customer_id", "semi"
            )
            facts = join_on_id(
                lake.table("gold", "fact_sales").read(),
                affected_ids,
                "customer_id",
                "semi",
            )
            profiles = star.customer_360(
                star.dim_customer(customers, changes.now("regions")), facts
            )
            table.merge(
                profiles,
                replacing=affected_ids,
                properties={SILVER_VERSIONS_PROPERTY: changes.until},
            )
    return table.read()


def restate_sales_daily(lake: Lake, space: UpdateWorkspace | None = None) -> DataFrame:
    """Update daily sales to match the fact table, recomputing only the dates whose totals may have changed.

    Returns the old and new metrics for the dates that did change. A date with no remaining facts is deleted and
    reported with zeros. The table stays sorted by date, and the `sales_daily_restatement` report counts the recomputed
    dates.
    """
    table = lake.table("gold", "sales_daily")
    old_daily = table.read()
    if changes := SilverChanges.unseen_by(
        lake, "sales_daily", _get_source_versions(lake, "fact_sales")
    ):
        with UpdateWorkspace.open(lake, space) as space:
            orders = space.affected_orders(changes).where("moves_totals")
            dates = materialize(
                changes.values_of(orders, "order_date").distinct(), space.folder
            )
            restated = star.sales_daily(
                semi_join_null_safe(lake.table("gold", "fact_sales").read(), dates)
            )
            write_gold(
                lake,
                "sales_daily",
                anti_join_null_safe(old_daily, dates).unionByName(restated),
                changes.until,
            )
            lake.report("sales_daily_restatement", {"recomputed_dates": dates.count()})
    metrics = ("sales", "orders", "quantity")
    agg_exprs = [
        f"sum(if(side = '{side}', total_{name}, 0)) AS {side}_{name}"
        for name in metrics
        for side in ("old", "new")
    ]
    compared = (
        union_with_label({"old": old_daily, "new": table.read()}, "side")
        .groupBy("order_date")
        .agg(*map(expr, agg_exprs))
    )
    changed = compared.where(
        " OR ".join(f"old_{name} != new_{name}" for name in metrics)
    )
    return changed.withColumns(
        {name: col(name).cast("decimal(31,2)") for name in ("old_sales", "new_sales")}
    )


def find_stale_months(lake: Lake) -> DataFrame:
    """Return the order months that need a backfill because their facts differ from a rebuild from current Silver.

    A changed fact counts as one outdated row and one missing row. `sales_correction` is what a rebuild would add to the
    month's sales. An empty result confirms that the incremental merges so far match a full rebuild.
    """
    rebuilt = star.build_gold_layer(lake.layer("silver"))("fact_sales")
    stored = lake.table("gold", "fact_sales").read().select(*rebuilt.columns)
    # Skip map-side partial aggregation, since rows only cancel out once both sides are in the same partition. To reduce
    # shuffle size, null out the amount wherever it can be derived from quantity and price.
    is_derivable = "sales_amount <=> quantity * unit_price"
    signed_facts = union_with_label({1: rebuilt, -1: stored}, "sign").withColumns(
        {
            "sales_amount": expr(f"if({is_derivable}, NULL, sales_amount)"),
            "is_usual": expr(is_derivable),
            "run": expr(id_bucket_sql("order_detail_id")),
        }
    )
    count_deltas = (
        signed_facts.repartition("run")
        .groupBy("run", "is_usual", *rebuilt.columns)
        .agg(F.sum("sign").alias("lacking"))
    )
    amount = expr("if(is_usual, quantity * unit_price, sales_amount)")
    differences = count_deltas.where("lacking != 0").withColumn("sales_amount", amount)
    return differences.groupBy(star.order_month().alias(ORDER_MONTH)).agg(
        expr("sum(greatest(lacking, 0)) AS missing_rows"),
        expr("sum(greatest(-lacking, 0)) AS outdated_rows"),
        expr("CAST(sum(lacking * sales_amount) AS decimal(31,2)) AS sales_correction"),
    )


def backfill_fact_sales(lake: Lake, first_month: date, last_month: date) -> DataFrame:
    """Rebuild a range of order months from current Silver.

    If the table is partitioned by month, only those partitions are rewritten. Other months keep their rows even if
    stale, so the table's recorded Silver versions are left unchanged and a later merge still covers every change.
    Returns the row count and sales per month, and whether the month was replaced.
    """
    in_range = star.order_month().between(first_month.replace(day=1), last_month)
    silver = lake.layer("silver")
    table = lake.table("gold", "fact_sales")
    facts = star.fact_sales(
        silver("order_details"),
        silver("orders").where(in_range),
        *map(silver, ("products", "customers", "regions")),
    )
    month_indices = range(
        first_month.year * 12 + first_month.month - 1,
        last_month.year * 12 + last_month.month,
    )
    partitions = {
        BY_ORDER_MONTH.part(date(index // 12, index % 12 + 1, 1))
        for index in month_indices
    }
    table.replace_where(in_range, facts, parts=partitions)
    by_month = table.read().groupBy(
        star.order_month().alias(ORDER_MONTH),
        in_range.eqNullSafe(True).alias("replaced"),
    )
    return by_month.agg(
        expr("count(*) AS row_count"), expr("sum(sales_amount) AS total_sales")
    )


def _get_source_versions(lake: Lake, gold_table: str) -> Mapping[str, int]:
    versions = (
        lake.table("gold", gold_table)
        .version()
        .properties.get(SILVER_VERSIONS_PROPERTY)
    )
    if not versions:
        raise RebuildRequiredError(
            f"Gold {gold_table} was not built from stored Silver"
        )
    return versions
