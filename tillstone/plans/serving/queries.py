"""Build Gold in a scratch lake from a directory of extracts, then check it against the serving table constraints.

The checks also accept the root of a refreshed lake, which they do not modify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.gold.jobs import write_gold_layer
from tillstone.plans.layers import Layers, find_refreshed_lake
from tillstone.plans.serving import checks
from tillstone.plans.silver.layer import Silver
from tillstone.sources.lake import Lake, TableSource
from tillstone.sources.scratch import create_scratch_lake


def serving_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the Gold key values that violate the serving tables' primary key constraints."""
    return checks.check_primary_keys(_get_stored_gold(spark, source_dir))


def serving_not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in each Gold column that is NOT NULL in the serving tables."""
    return checks.check_required_columns(_get_stored_gold(spark, source_dir))


def serving_type_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the Gold values per column that do not fit the narrower serving type."""
    return checks.check_type_limits(_get_stored_gold(spark, source_dir))


def _get_stored_gold(spark: SparkSession, source_dir: str) -> TableSource:
    return (
        find_refreshed_lake(spark, source_dir)
        or _create_lake_with_gold(spark, source_dir)
    ).layer("gold")


def _create_lake_with_gold(spark: SparkSession, source_dir: str) -> Lake:
    lake = create_scratch_lake(spark)
    write_gold_layer(lake, Layers.derived(Silver.from_extracts(spark, source_dir)).gold)
    return lake
