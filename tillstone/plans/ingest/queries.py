"""Ingest or inspect the delivered files in an extracts folder, using a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstone.plans.ingest.control import read_settings
from tillstone.plans.ingest.full_load import load_extracts
from tillstone.plans.ingest.incremental_load import run_incremental_load
from tillstone.plans.ingest.inspection import detect_header_drift, infer_column_types
from tillstone.plans.ingest.readers import malformed_records, write_typed_records
from tillstone.sources.extracts import Extracts
from tillstone.sources.scratch import create_scratch_lake


def ingest_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every active full-load source in the control table into Bronze, and return file and record counts."""
    extracts = Extracts(spark, source_dir)
    return load_extracts(
        create_scratch_lake(spark), read_settings(extracts.ingest_control()), extracts
    )


def ingest_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each day's records that are newer than their source's high-water mark, and return the load log."""
    extracts = Extracts(spark, source_dir)
    return run_incremental_load(
        create_scratch_lake(spark),
        read_settings(extracts.ingest_control()),
        extracts.source_files(),
    )


def csv_read_customers(
    spark: SparkSession, source_dir: str, source_object: str = "crm_customers.csv"
) -> DataFrame:
    """Return the well-formed customer records as typed rows, with their file id and line number."""
    files = (
        Extracts(spark, source_dir)
        .source_files()
        .where(col("source_object") == source_object)
    )
    return write_typed_records(create_scratch_lake(spark), "customers", files)


def csv_malformed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine every delivered line that cannot be parsed, and return the quarantine table."""
    quarantine = create_scratch_lake(spark).table("quarantine", "malformed_records")
    quarantine.overwrite(malformed_records(Extracts(spark, source_dir).source_files()))
    return quarantine.read()


def csv_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each source column's type from all delivered values, and count the values matching each type."""
    return infer_column_types(Extracts(spark, source_dir).source_files())


def csv_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the differences between each delivered file's header and its source's most common layout."""
    return detect_header_drift(Extracts(spark, source_dir).source_files())
