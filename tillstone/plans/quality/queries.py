"""Data quality reports on a lake or a directory of extracts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.layers import Layers, get_results_lake, find_refreshed_lake
from tillstone.plans.quality import change_times, fact_checks, profiling, reconciliation
from tillstone.plans.quality.review_sample import write_review_sample
from tillstone.plans.silver.jobs import write_silver_layer
from tillstone.plans.silver.layer import Silver
from tillstone.settings import run_date
from tillstone.sources.scratch import create_scratch_lake


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and string lengths of every Bronze column."""
    return profiling.profile_columns(Layers.open(spark, source_dir).bronze)


def cast_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source strings that become null when cast, and report the most common unparseable value."""
    return profiling.count_cast_failures(Layers.open(spark, source_dir).bronze)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate business keys in Bronze, distinguishing exact duplicates from conflicting versions."""
    return profiling.profile_duplicate_keys(Layers.open(spark, source_dir).bronze)


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report Bronze foreign key values that have no match in the parent table."""
    return profiling.find_orphan_keys(Layers.open(spark, source_dir).bronze)


def survivor_tie_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report keys that need a deduplication tie-breaker because different rows share the same change timestamp."""
    return change_times.find_survivor_ties(_build_silver(spark, source_dir).typed)


def change_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile how many days after the order date orders and lines change, showing when daily sales become final."""
    silver = Layers.open(spark, source_dir).silver
    return change_times.compute_change_lags(silver("orders"), silver("order_details"))


def silver_post_write_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare rule violation counts in the stored Silver tables with the counts before cleaning."""
    lake = find_refreshed_lake(spark, source_dir)
    silver = _build_silver(spark, source_dir)
    stored = (
        lake.layer("silver")
        if lake
        else write_silver_layer(create_scratch_lake(spark), silver)
    )
    return reconciliation.audit_silver(replace(silver, stored=stored), stored)


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile Bronze row counts against valid, quarantined and silently dropped rows."""
    return reconciliation.reconcile_layers(_build_silver(spark, source_dir))


def reject_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count quarantined rows per table and reject reason, with their share of the extract."""
    return reconciliation.count_reject_reasons(_build_silver(spark, source_dir))


def strict_reject_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that would be quarantined in strict mode, which never drops a row silently."""
    return reconciliation.count_reject_reasons(
        _build_silver(spark, source_dir, strict=True)
    )


def silently_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the Bronze rows that reach neither Silver nor quarantine, with the cause."""
    return reconciliation.dropped_rows(_build_silver(spark, source_dir))


def gold_fact_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report valid order lines missing from the fact table, with the cause and sales amount."""
    layers = Layers.open(spark, source_dir)
    return fact_checks.find_unmatched_lines(layers.silver, layers.bronze("orders"))


def master_data_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing or rejected customers, regions and products, with the sales that fixing each would recover."""
    silver = _build_silver(spark, source_dir)
    return fact_checks.find_missing_master_data(
        silver.table, silver.without_lookups("orders")
    )


def gold_fact_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order lines that fan out in the fact table because of duplicate product or region keys."""
    return fact_checks.find_fanout_lines(Layers.open(spark, source_dir).silver)


def quarantine_review_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a reproducible random sample of 50 rejected rows per table and reason for manual review."""
    return write_review_sample(
        get_results_lake(spark, source_dir), Layers.open(spark, source_dir).quarantine
    )


def _build_silver(spark: SparkSession, source_dir: str, strict: bool = False) -> Silver:
    return Silver(Layers.open(spark, source_dir).bronze, run_date(spark), strict)
