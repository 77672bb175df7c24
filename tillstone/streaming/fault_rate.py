"""The order line fault rate over sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tillstone.plans.silver.standardize import standardize
from tillstone.sources.lake import Lake
from tillstone.streaming.runtime import MicroBatch, create_lake_stream_writer

# Broadcast a product table of up to this many rows (about 100 MB of ids). Larger tables use a salted join.
MAX_BROADCAST_ROWS = 5_000_000
SALT_BUCKETS = 32


def monitor_fault_rate(
    lake: Lake,
    products_df: DataFrame,
    order_details_df: DataFrame,
    duration: str = "24 hours",
    slide: str = "6 hours",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataStreamWriter:
    """Maintain the row count, faulty row count and fault rate per `modified_date` window in `metrics/order_line_faults`.

    Every raw line with a timestamp is counted, including duplicates. A line is faulty unless its quantity and price
    are positive and its product is in `products_df`. Each line is counted once, in a tumbling window (pane) of length
    `slide`, and the panes are rolled up into sliding windows, so `duration` must be a multiple of `slide`. The state is
    only two counts per pane, so it can be retained indefinitely and no late data is dropped.
    """
    lines_df = _flag_products(
        standardize("order_details", order_details_df), products_df, max_broadcast_rows
    )
    panes_df = lines_df.groupBy(window("modified_date", slide).alias("pane")).agg(
        expr("count(*) AS row_count"),
        expr(
            "count_if((quantity > 0 AND unit_price > 0 AND is_delivered) IS NOT TRUE) AS faulty_rows"
        ),
    )
    metrics = lake.table("metrics", "order_line_faults").create_if_missing(
        _aggregate_windows(panes_df, duration, slide).schema
    )

    def process_batch(all_panes_df: DataFrame, batch: MicroBatch) -> None:
        # Evaluating the panes commits the state store, so it must happen even if the table already has this micro-batch.
        # There are only a few windows per day regardless of input volume, so a single output file is enough.
        # Use repartition(1), since coalesce(1) would aggregate all partitions in a single task.
        batch.overwrite(
            metrics,
            batch.materialize(
                _aggregate_windows(all_panes_df, duration, slide).repartition(1)
            ),
        )

    return create_lake_stream_writer(
        panes_df, lake, "fault_rate", process_batch, "complete"
    )


def _aggregate_windows(panes_df: DataFrame, duration: str, slide: str) -> DataFrame:
    counts_df = panes_df.groupBy(window("pane.start", duration, slide)).agg(
        F.sum("row_count").alias("row_count"), F.sum("faulty_rows").alias("faulty_rows")
    )
    return counts_df.selectExpr(
        "window.start AS window_start",
        "row_count",
        "faulty_rows",
        "faulty_rows / row_count AS fault_share",
    )


def _flag_products(
    lines_df: DataFrame, products_df: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    """Flag known products with `is_delivered`. Stateful streams run without AQE, so skew is handled by salting."""
    product_ids_df = (
        products_df.select("product_id")
        .distinct()
        .withColumn("is_delivered", lit(True))
    )
    if products_df.count() <= max_broadcast_rows:
        return lines_df.join(broadcast(product_ids_df), "product_id", "left")
    salted_ids_df = product_ids_df.withColumn(
        "salt", explode(lit(list(range(SALT_BUCKETS))))
    )
    salt = pmod(xxhash64("order_detail_id", spark_partition_id()), SALT_BUCKETS)
    return lines_df.withColumn("salt", salt).join(
        salted_ids_df, ["product_id", "salt"], "left"
    )
