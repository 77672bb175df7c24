"""Run a refresh from a directory of extracts into a scratch lake and return the stored results."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.concurrency import run_concurrently
from tillstone.operators.frames import literal_table, union_with_label
from tillstone.plans.gold.jobs import compute_control_totals, run_gold_job
from tillstone.plans.ingest.bronze import read_ingested_bronze
from tillstone.plans.ingest.control import read_settings
from tillstone.plans.ingest.full_load import load_extracts
from tillstone.plans.refresh.update import update
from tillstone.plans.silver.jobs import run_silver_job, write_silver_layer
from tillstone.plans.silver.layer import Silver
from tillstone.schemas import MASTER_DATA, VERSIONED_TABLES
from tillstone.settings import get_changes_date, run_date
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake
from tillstone.sources.scratch import create_scratch_folder, create_scratch_lake


class RunStoppedError(Exception):
    """Raised when a run is stopped on request."""


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extracts, apply incremental changes to every layer, and return Gold row counts and control totals."""
    lake, silver = create_scratch_lake(spark), Silver.from_extracts(spark, source_dir)
    silver = replace(silver, stored=write_silver_layer(lake, silver, MASTER_DATA))
    run_concurrently(
        spark,
        lambda: run_silver_job(lake, silver, "orders"),
        lambda: write_silver_layer(lake, silver, ["order_details"]),
    )
    run_gold_job(lake)
    update(lake, Extracts(spark, source_dir), get_changes_date(spark))
    return compute_control_totals(lake.layer("gold"))
