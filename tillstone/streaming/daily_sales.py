"""Daily sales from separate streams of order headers and order lines.

A stream-stream join cannot retract a row, which is required whenever a version supersedes a survivor. Each stream
therefore has a changelog that records a version with `sign` 1 when it becomes the survivor and -1 when it is
superseded. The changelogs are append-only, and the entries for each key net out to its current survivor.

Each changelog is partitioned by key range, and a second copy of the valid lines is partitioned by order id range. A
micro-batch thus reads only the history in the partitions that contain its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstone.concurrency import map_concurrently, run_concurrently
from tillstone.operators.frames import union_with_label, union_all
from tillstone.operators.joins import join_on_id
from tillstone.operators.survivors import SurvivorRule
from tillstone.plans.gold.star import star_join
from tillstone.plans.silver.layer import Silver
from tillstone.plans.silver.standardize import standardize
from tillstone.schemas import SALES_DAILY, SILVER
from tillstone.sources.lake import Lake
from tillstone.streaming.contest import (
    IS_SUPERSEDED,
    IS_NEW_SURVIVOR,
    find_rows_with_incoming_versions,
    resolve_survivors,
)
from tillstone.streaming.runtime import KeyRanges, MicroBatch, create_lake_stream_writer

_STREAMED_TABLES = ("orders", "order_details")


def build_daily_sales_stream(
    lake: Lake, master_data: Silver, orders_df: DataFrame, order_details_df: DataFrame
) -> DataStreamWriter:
    """Incrementally maintain Gold daily sales to match the batch output for all raw orders and lines streamed so far.

    Each micro-batch applies the delta between its orders' current and previous contributions. Both streams run in one
    query, so they share a checkpoint. `master_data` provides the customer, product and region dimensions.
    """
    rules = {
        name: master_data.rules(name).without_lookups() for name in _STREAMED_TABLES
    }
    dimensions = [
        master_data.current(name) for name in ("products", "customers", "regions")
    ]
    ranges = {name: KeyRanges(lake, rules[name].key) for name in _STREAMED_TABLES}
    changelogs = {
        name: ranges[name].table(
            "stream_state", f"{name}_ledger", _build_ledger_schema(name)
        )
        for name in _STREAMED_TABLES
    }
    line_schema = StructType(
        [
            column
            for column in _build_ledger_schema("order_details")
            if column.name != "modified_date"
        ]
    )
    lines_by_order = ranges["orders"].table(
        "stream_state", "lines_by_order", line_schema
    )
    sales_daily = lake.table("gold", "sales_daily").create_if_missing(SALES_DAILY)

    def process_batch(incoming_df: DataFrame, batch: MicroBatch) -> None:
        incoming_df = batch.materialize(incoming_df, dense=True)

        def append_to_changelog(name: str) -> DataFrame:
            versions_df = incoming_df.where(col("source") == name).select(
                *SILVER[name].names
            )
            history_df = batch.before(
                changelogs[name], ranges[name].touched_by(versions_df)
            )
            entries_df = _build_changelog_entries(
                history_df, versions_df, rules[name].survivor, ranges[name]
            )
            return rules[name].passing(batch.enter(changelogs[name], entries_df))

        new_entries = map_concurrently(
            lake.spark, _STREAMED_TABLES, append_to_changelog
        )
        new_lines_df = (
            new_entries["order_details"]
            .where("order_id IS NOT NULL")
            .select(*line_schema.names)
        )
        affected_ids_df, _ = run_concurrently(
            lake.spark,
            lambda: batch.materialize(
                union_all(df.select("order_id") for df in new_entries.values())
                .dropna()
                .distinct()
            ),
            lambda: batch.append(lines_by_order, new_lines_df),
        )
        partitions = ranges["orders"].touched_by(affected_ids_df)

        prior_headers_df = rules["orders"].passing(
            batch.before(changelogs["orders"], partitions)
        )
        prior_headers_df = join_on_id(
            prior_headers_df, affected_ids_df, "order_id", "semi"
        )
        states_df = _compute_header_states(
            union_with_label(
                {False: prior_headers_df, True: new_entries["orders"]}, "is_new"
            )
        )
        # Joining to these headers filters out the lines of unaffected orders.
        all_lines_df = union_with_label(
            {
                False: batch.before(lines_by_order, partitions).select(
                    *line_schema.names
                ),
                True: new_lines_df,
            },
            "is_new",
        )
        deltas_df = _compute_order_deltas(
            star_join(all_lines_df, states_df, *dimensions)
        )
        agg_exprs = [
            F.sum(measure.name).cast(measure.dataType).alias(measure.name)
            for measure in SALES_DAILY[1:]
        ]
        daily_totals_df = (
            batch.before(sales_daily)
            .unionByName(deltas_df)
            .groupBy("order_date")
            .agg(*agg_exprs)
        )
        batch.overwrite(sales_daily, daily_totals_df.where("total_orders > 0"))

    headers_df = standardize("orders", orders_df).withColumn("source", lit("orders"))
    lines_df = standardize("order_details", order_details_df).withColumn(
        "source", lit("order_details")
    )
    return create_lake_stream_writer(
        headers_df.unionByName(lines_df, allowMissingColumns=True),
        lake,
        "sales_daily",
        process_batch,
    )


def _build_ledger_schema(name: str) -> StructType:
    return StructType([*SILVER[name], *StructType.fromDDL("sign int")])


def _build_changelog_entries(
    changelog_df: DataFrame,
    versions_df: DataFrame,
    rule: SurvivorRule,
    ranges: KeyRanges,
) -> DataFrame:
    """Return +1 entries for new survivors and -1 entries for the ones they supersede, clustered by key range."""
    balances_df = (
        find_rows_with_incoming_versions(changelog_df, versions_df, rule)
        .groupBy(*versions_df.columns)
        .agg(F.sum("sign").alias("balance"))
    )
    resolved_df = resolve_survivors(
        balances_df.where("balance > 0").drop("balance"),
        versions_df,
        rule,
        ranges.range_of_id,
    )
    sign_expr = (
        f"CASE WHEN {IS_NEW_SURVIVOR} THEN 1 WHEN {IS_SUPERSEDED} THEN -1 END AS sign"
    )
    return resolved_df.selectExpr(*versions_df.columns, sign_expr).where(
        "sign IS NOT NULL"
    )


def _compute_header_states(entries_df: DataFrame) -> DataFrame:
    """Return the headers that are current before (`stood` = 1) or after (`stands` = 1) this micro-batch.

    Each order has at most two, regardless of how often it has changed.
    """
    states_df = entries_df.groupBy("order_id", "customer_id", "order_date").agg(
        expr("sum(if(is_new, 0, sign)) AS stood"), expr("sum(sign) AS stands")
    )
    return states_df.where("stood + stands > 0")


def _compute_order_deltas(sales_df: DataFrame) -> DataFrame:
    """Compute each order's delta to the daily totals. An order has one date, so order counts are additive too."""
    weighted_df = sales_df.selectExpr(
        "*", "int(sign * stands) AS now", "int(if(is_new, 0, sign * stood)) AS before"
    )
    deltas_df = weighted_df.groupBy("order_date", "order_id").agg(
        expr("sum((now - before) * sales_amount) AS total_sales"),
        expr("bigint(sum(now) > 0) - bigint(sum(before) > 0) AS total_orders"),
        expr("sum((now - before) * quantity) AS total_quantity"),
    )
    return deltas_df.drop("order_id")
