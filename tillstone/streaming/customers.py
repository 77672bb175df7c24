"""Silver customers from a stream of customer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tillstone.concurrency import run_concurrently
from tillstone.operators.rules import ACCEPTED
from tillstone.operators.survivors import IS_SURVIVOR, deduplicate
from tillstone.plans.silver.rules import build_customer_rules
from tillstone.plans.silver.standardize import standardize
from tillstone.schemas import SILVER
from tillstone.sources.lake import Lake
from tillstone.streaming.contest import find_rows_with_incoming_versions
from tillstone.streaming.runtime import KeyRanges, MicroBatch, create_lake_stream_writer


def build_silver_customers_stream(
    lake: Lake, regions_df: DataFrame, customers_df: DataFrame
) -> DataStreamWriter:
    """Incrementally maintain Silver customers to match the batch job's output for all raw customers streamed so far.

    If a customer's latest version is rejected, it is stored in a separate state table so that an older version cannot
    reinsert the customer. Each micro-batch reads and rewrites only the affected id-range partitions.
    """
    schema = SILVER["customers"]
    rules = build_customer_rules(regions_df)
    ranges = KeyRanges(lake, rules.key)
    silver = ranges.table("silver", "customers", schema)
    rejected = ranges.table("stream_state", "failed_customers", schema)

    def process_batch(raw_df: DataFrame, batch: MicroBatch) -> None:
        incoming_df = standardize("customers", raw_df)
        partitions = ranges.touched_by(raw_df)
        existing_df = batch.before(silver, partitions).unionByName(
            batch.before(rejected, partitions)
        )
        latest_df = deduplicate(
            find_rows_with_incoming_versions(
                existing_df, incoming_df, rules.survivor
            ).unionByName(incoming_df),
            rules.survivor,
        )
        validated_df = batch.materialize(
            rules.assess_marked(latest_df.withColumn(IS_SURVIVOR, lit(True)))
        )
        keys_df = validated_df.select(rules.key)
        run_concurrently(
            lake.spark,
            lambda: batch.merge(
                silver, validated_df.where(ACCEPTED).select(*schema.names), keys_df
            ),
            lambda: batch.merge(
                rejected,
                validated_df.where(f"NOT {ACCEPTED}").select(*schema.names),
                keys_df,
            ),
        )

    return create_lake_stream_writer(
        customers_df, lake, "silver_customers", process_batch
    )
