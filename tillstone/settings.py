"""Spark configuration keys read by the library. Pass them with `--conf`, or set them on a running session."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

# Directory for intermediate results, shared by all executors.
CHECKPOINT_DIR = "spark.checkpoint.dir"

# JDBC URL of the serving database.
SERVING_URL = "spark.tillstone.serving.url"

# Whether orders and facts are partitioned by month. This adds one shuffle per table to a refresh, but an upsert of
# recent orders or a backfill only rewrites the affected partitions.
STORE_BY_MONTH = "spark.tillstone.storeByMonth"

# Minimum fraction of valid rows an extract needs to overwrite its Silver table. If unset, no threshold applies.
MIN_VALID_SHARE = "spark.tillstone.minValidShare"

# Number of consecutive IDs per range partition in streaming tables. Fixed when a stream first starts.
IDS_PER_RANGE = "spark.tillstone.idsPerRange"

# Business dates for ad hoc queries. They never use the system clock, so reruns are deterministic.
RUN_DATE = "spark.tillstone.runDate"
CHANGES_DATE = "spark.tillstone.changesDate"


def is_partitioned_by_month(spark: SparkSession) -> bool:
    return spark.conf.get(STORE_BY_MONTH, "false").lower() == "true"


def get_ids_per_range(spark: SparkSession) -> int:
    return int(spark.conf.get(IDS_PER_RANGE, "1000000"))


def get_min_valid_share(spark: SparkSession) -> float:
    return float(spark.conf.get(MIN_VALID_SHARE, "0"))


def run_date(spark: SparkSession) -> date:
    """Return the date the full extracts were taken."""
    return date.fromisoformat(spark.conf.get(RUN_DATE, "2025-12-31"))


def get_changes_date(spark: SparkSession) -> date:
    """Return the delivery date of the last change batch."""
    return date.fromisoformat(spark.conf.get(CHANGES_DATE, "2026-01-03"))
