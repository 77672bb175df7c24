"""Route a stream of order lines to Silver and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from tillstone.concurrency import run_concurrently
from tillstone.operators.rules import ACCEPTED, REASON, quarantined
from tillstone.plans.silver.rules import build_order_detail_rules
from tillstone.plans.silver.standardize import standardize
from tillstone.schemas import SILVER, TEXT
from tillstone.sources.lake import Lake
from tillstone.streaming.contest import (
    IS_SUPERSEDED,
    IS_NEW_SURVIVOR,
    WAS_SURVIVOR,
    find_rows_with_incoming_versions,
    resolve_survivors,
)
from tillstone.streaming.runtime import KeyRanges, MicroBatch, create_lake_stream_writer


def route_order_lines(
    lake: Lake, products_df: DataFrame, order_details_df: DataFrame
) -> DataStreamWriter:
    """Incrementally maintain Silver and quarantine to match the batch job's output for all raw lines streamed so far.

    A line's earliest version becomes the survivor even if it arrives last. The superseded version is then quarantined
    only as a duplicate, regardless of its previous outcome. Survivors that fail validation are stored in a separate
    state table, because later versions must still be deduplicated against them. Each micro-batch reads the affected
    id-range partitions, appends its new lines, and rewrites only the partitions that contain a superseded line.
    """
    schema = SILVER["order_details"]
    rules = build_order_detail_rules(products_df)
    ranges = KeyRanges(lake, rules.key)
    silver = ranges.table("silver", "order_details", schema)
    rejected = ranges.table("stream_state", "failed_order_details", schema)
    quarantine = ranges.table(
        "quarantine", "order_details", StructType([*schema, StructField(REASON, TEXT)])
    )

    def process_batch(raw_df: DataFrame, batch: MicroBatch) -> None:
        # Cast here rather than upstream, so passes that only need the ids skip parsing the other columns.
        incoming_df = standardize("order_details", raw_df)
        partitions = ranges.touched_by(raw_df)
        existing_df = batch.before(silver, partitions).unionByName(
            batch.before(rejected, partitions)
        )
        survivors_df = find_rows_with_incoming_versions(
            existing_df, incoming_df, rules.survivor
        )
        resolved_df = resolve_survivors(
            survivors_df, incoming_df, rules.survivor, ranges.range_of_id
        )
        validated_df = batch.materialize(rules.assess_marked(resolved_df), dense=True)
        new_survivors_df = validated_df.where(IS_NEW_SURVIVOR)
        superseded_df = batch.materialize(
            validated_df.where(IS_SUPERSEDED).select(rules.key)
        )
        stale_reasons_df = superseded_df.withColumn(
            REASON, explode(lit([check.reason for check in rules.checks]))
        )
        run_concurrently(
            lake.spark,
            lambda: batch.merge(
                silver,
                new_survivors_df.where(ACCEPTED).selectExpr(*schema.names),
                superseded_df,
            ),
            lambda: batch.merge(
                rejected,
                new_survivors_df.where(f"NOT {ACCEPTED}").selectExpr(*schema.names),
                superseded_df,
            ),
            lambda: batch.merge(
                quarantine,
                quarantined(validated_df).drop(WAS_SURVIVOR),
                stale_reasons_df,
            ),
        )

    return create_lake_stream_writer(
        order_details_df, lake, "order_details_routing", process_batch
    )
