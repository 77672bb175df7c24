"""Sampling of quarantined rows for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone.concurrency import map_concurrently
from tillstone.operators.frames import union_with_label
from tillstone.operators.rules import REASON
from tillstone.operators.sampling import sample_per_group
from tillstone.plans.silver.jobs import QUARANTINED_TABLES
from tillstone.schemas import KEYS
from tillstone.sources.lake import Lake, TableSource


def write_review_sample(
    lake: Lake, quarantine: TableSource, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per table and reason, write the full rows to the `review` layer, and return their keys."""

    def write_table_sample(table: str) -> DataFrame:
        target = lake.table("review", table)
        target.overwrite(sample_per_group(quarantine(table), [REASON], size, seed))
        return target.read().selectExpr(
            REASON, "sample_no", f"{KEYS[table]} AS key_id", "group_rows"
        )

    return union_with_label(
        map_concurrently(lake.spark, QUARANTINED_TABLES, write_table_sample)
    )
