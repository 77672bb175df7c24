"""Input tables for reports and models, read from a lake or derived lazily from extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillstone.plans.gold.star import build_gold_layer
from tillstone.plans.silver.layer import Silver
from tillstone.sources.lake import Lake, TableSource
from tillstone.sources.scratch import create_scratch_lake


def find_refreshed_lake(spark: SparkSession, folder: str) -> Lake | None:
    """Return the lake at `folder` if a refresh has populated it, otherwise None."""
    lake = Lake(spark, folder)
    return lake if lake.table("gold", "fact_sales").exists() else None


def get_results_lake(spark: SparkSession, folder: str) -> Lake:
    """Return the lake for models, summaries and samples: the refreshed lake at `folder`, or else a scratch lake."""
    return find_refreshed_lake(spark, folder) or create_scratch_lake(spark)


@dataclass(frozen=True)
class Layers:
    bronze: TableSource
    silver: TableSource
    quarantine: TableSource
    gold: TableSource

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Layers:
        """Open the stored layers if `folder` is the root of a refreshed lake, or derive them from its extracts."""
        lake = find_refreshed_lake(spark, folder)
        return (
            cls.stored(lake)
            if lake
            else cls.derived(Silver.from_extracts(spark, folder))
        )

    @classmethod
    def stored(cls, lake: Lake) -> Layers:
        return cls(*map(lake.layer, ("bronze", "silver", "quarantine", "gold")))

    @classmethod
    def derived(cls, silver: Silver) -> Layers:
        """Build the layers lazily, so Spark computes only the rows and columns that a query needs."""
        return cls(
            silver.bronze,
            silver.table,
            silver.quarantine,
            build_gold_layer(silver.without_lookups),
        )
