"""Apply numbered batches of changed customers, orders and order lines to the Silver tables.

Each row records the batch that last wrote it, and each table commits its batch high-water mark in the same version as
that batch's rows. Rerunning or restarting a batch is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from tillstone.concurrency import run_concurrently
from tillstone.operators.frames import union_all
from tillstone.operators.joins import join_on_id, anti_join_null_safe
from tillstone.operators.rules import (
    REASON,
    RuleSet,
    filter_accepted,
    check_not_null,
    quarantined,
)
from tillstone.operators.survivors import (
    IS_SURVIVOR,
    SurvivorRule,
    deduplicate,
    mark_survivors,
)
from tillstone.plans.silver.layer import Silver
from tillstone.plans.silver.rules import duplicate_reason, missing_key_reason
from tillstone.plans.silver.standardize import standardize
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake
from tillstone.sources.location import Location
from tillstone.sources.scratch import materialize, create_scratch_folder
from tillstone.sources.table import Table, Version

BATCH_NO = "batch_no"
LAST_BATCH = "last_batch_no"

# Batch numbers restart after each full load, so batch metadata also records the base Silver version it applies to.
_SILVER_BASE = "silver_base"
_LATE_PRODUCT_IDS_TABLE = ("progress", "later_product_ids")


def after(version: Version) -> Column:
    """Return a predicate for rows whose batch number is above the table version's high-water mark."""
    last_batch = version.properties.get(LAST_BATCH)
    return expr(
        f"{BATCH_NO} IS NOT NULL"
        if last_batch is None
        else f"{BATCH_NO} > {last_batch}"
    )


def with_batch_no(df: DataFrame) -> DataFrame:
    """Add the batch number column if the Silver table does not have it yet. It is null for rows from the full load."""
    return (
        df
        if BATCH_NO in df.columns
        else df.selectExpr("*", f"CAST(NULL AS int) AS {BATCH_NO}")
    )


@dataclass(frozen=True)
class BatchLoader:
    """Applies the incoming batches of `extracts` to the Silver tables of `lake`.

    A row that has a null key or fails validation is not applied. It is appended once to the quarantine table
    `incoming_<table>`, with its first failure reason. Orders are validated against the stored customers and `run_date`,
    so load customers first. Order lines are validated against the full products extract, plus any catalogues registered
    with `note_catalogue` since the last full load of order lines.
    """

    lake: Lake
    extracts: Extracts
    run_date: date

    def apply_each(self, table: str) -> DataFrame:
        """Apply the pending batches in order, committing one version per batch, and return the table."""
        return self._apply(
            table,
            sorted(
                row[0]
                for row in self._pending(table).select(BATCH_NO).distinct().collect()
            ),
        )

    def catch_up(self, table: str) -> DataFrame:
        """Apply all pending batches at once. Produces the same rows as `apply_each`, but rewrites files only once."""
        last_batch = self._pending(table).agg(F.max(BATCH_NO)).first()[0]
        return self._apply(table, [] if last_batch is None else [last_batch])

    def catch_up_all(self) -> None:
        def load_customers_then_orders() -> None:
            self.catch_up("customers")
            self.catch_up("orders")

        run_concurrently(
            self.lake.spark,
            load_customers_then_orders,
            lambda: self.catch_up("order_details"),
        )

    def note_catalogue(self, products: DataFrame) -> None:
        """Persist the product ids of a newer catalogue, so this and future runs accept order lines that use them."""
        product_ids = union_all(
            [products.select("product_id"), *self._later_product_ids()]
        ).distinct()
        self.lake.table(*_LATE_PRODUCT_IDS_TABLE).overwrite(
            product_ids, properties={_SILVER_BASE: self._base_of_lines()}
        )

    def _later_product_ids(self) -> list[DataFrame]:
        ids_table = self.lake.table(*_LATE_PRODUCT_IDS_TABLE)
        return (
            [ids_table.read()]
            if ids_table.version().properties.get(_SILVER_BASE) == self._base_of_lines()
            else []
        )

    def _base_of_lines(self) -> int:
        return self.lake.table("silver", "order_details").version().base

    def _delivered(self, table: str) -> DataFrame:
        """Read a full extract for lookups. For products, return only the ids, including late-arriving ones."""
        df = self.extracts.bronze(table)
        return (
            union_all([df.select("product_id"), *self._later_product_ids()])
            if table == "products"
            else df
        )

    def _pending(self, table: str) -> DataFrame:
        return self.extracts.incoming(table).where(
            after(self.lake.table("silver", table).version())
        )

    def _apply(self, table: str, end_batches: Sequence[int]) -> DataFrame:
        """Commit one version per batch number in `end_batches`. All pending rows are validated in a single pass."""
        target = self.lake.table("silver", table)
        quarantine = self.lake.table("quarantine", f"incoming_{table}")
        if not end_batches:
            return with_batch_no(target.read())
        rules = Silver(
            self._delivered,
            self.run_date,
            strict=True,
            stored=self.lake.layer("silver"),
        ).rules(table)
        checks = (check_not_null(rules.key, missing_key_reason(table)), *rules.checks)
        row_rules = RuleSet(rules.key, checks, first_reason_only=True)
        with create_scratch_folder(self.lake.spark, "batches") as scratch_dir:
            validated = materialize(
                row_rules.assess(standardize(table, self._pending(table))), scratch_dir
            )
            for end_batch in end_batches:
                batch_df = validated.where(after(target.version())).where(
                    f"{BATCH_NO} <= {end_batch}"
                )
                batch = _Batch(target, quarantine, end_batch, scratch_dir)
                if table == "order_details":
                    batch.insert_unseen(
                        batch_df, rules.survivor, duplicate_reason(table)
                    )
                else:
                    batch.upsert_newer(batch_df, rules.survivor)
        return with_batch_no(target.read())


@dataclass(frozen=True)
class _Batch:
    """A single commit that advances a table to batch `last`. Quarantined rows are always committed first."""

    target: Table
    quarantine: Table
    last: int
    work: Location

    def upsert_newer(self, batch_df: DataFrame, rule: SurvivorRule) -> None:
        """Upsert rows with a new key or a strictly later `modified_date`. On a tie, the earlier batch's row is kept."""
        candidates = deduplicate(filter_accepted(batch_df), rule.with_term(1, BATCH_NO))
        newer = self._with_stored(candidates, batch_df, rule.key).where(
            "is_stored IS NULL OR modified_date > stored_time OR (stored_time IS NULL AND modified_date IS NOT NULL)"
        )
        upserts, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(newer, self.work),
            lambda: self._set_aside(quarantined(batch_df)),
        )
        self.target.merge(
            upserts.drop("is_stored", "stored_time"),
            replacing=upserts.where("is_stored").select(rule.key),
            schema="grow",
            properties={LAST_BATCH: self.last},
        )

    def insert_unseen(
        self, batch_df: DataFrame, rule: SurvivorRule, resent_reason: str
    ) -> None:
        """Append one row per new key, taken from its earliest batch. Existing files are not rewritten."""
        marked = mark_survivors(filter_accepted(batch_df), rule.with_term(0, BATCH_NO))
        reason = when(expr(f"NOT {IS_SURVIVOR} OR is_stored"), resent_reason)
        classified = self._with_stored(marked, batch_df, rule.key).withColumn(
            REASON, reason
        )
        classified = materialize(
            classified.drop(IS_SURVIVOR, "is_stored", "stored_time"), self.work
        )
        self._set_aside(
            quarantined(batch_df).unionByName(classified.where(f"{REASON} IS NOT NULL"))
        )
        inserts = classified.where(f"{REASON} IS NULL").drop(REASON)
        self.target.append(inserts, schema="grow", properties={LAST_BATCH: self.last})

    def _with_stored(self, df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
        """Add `is_stored` and `stored_time`. The target is filtered to the batch's keys before the left join."""
        existing = self.target.read().selectExpr(
            key, "true AS is_stored", "modified_date AS stored_time"
        )
        return join_on_id(
            df,
            join_on_id(existing, batch_df.select(key).distinct(), key, "semi"),
            key,
            "left",
        )

    def _set_aside(self, rejects: DataFrame) -> None:
        quarantine_version = self.quarantine.version()
        base_version = self.target.version().base
        if quarantine_version.properties.get(_SILVER_BASE) == base_version:
            if quarantine_version.properties[LAST_BATCH] >= self.last:
                return
            rejects = rejects.where(after(quarantine_version))
        elif quarantine_version.number:
            # Batches reapplied after a full load contain rejects that are already quarantined.
            rejects = anti_join_null_safe(rejects, self.quarantine.read().distinct())
        self.quarantine.append(
            rejects, properties={LAST_BATCH: self.last, _SILVER_BASE: base_version}
        )
