"""Streaming alerts for order lines with no matching order header within an event-time tolerance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstone.functions.parsing import parse_timestamp
from tillstone.operators.joins import join_null_safe, join_on_id
from tillstone.sources.lake import Lake
from tillstone.streaming.runtime import KeyRanges, MicroBatch, create_lake_stream_writer

# Time bucket width for the range join, as a multiple of the tolerance. Few intervals span two buckets.
_TOLERANCES_PER_TIME_BUCKET = 16

_INTERVAL_SCHEMA = "order_id bigint, covers_from bigint, covers_to bigint"
_ALERT_SCHEMA = "order_detail_id bigint, order_id bigint, line_time timestamp"


def alert_on_unmatched_lines(
    lake: Lake,
    orders: DataFrame,
    order_details: DataFrame,
    tolerance: timedelta = timedelta(days=7),
) -> DataStreamWriter:
    """Maintain `alerts/unmatched_lines`, the raw order lines with no matching header within `tolerance`.

    Event time is `modified_date`, and rows without one are ignored. An alert is raised as soon as an unmatched line
    arrives and is removed when a matching header arrives, however late.

    Header state is stored only as coverage intervals, and each line is compared with the few nearby intervals. This
    avoids a many-to-many join explosion between an order's headers and lines. Each micro-batch reads only the
    interval and alert partitions for the affected order ID ranges.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    key_ranges = KeyRanges(lake, "order_id")
    intervals_table = key_ranges.table(
        "stream_state", "order_header_stretches", StructType.fromDDL(_INTERVAL_SCHEMA)
    )
    alerts_table = key_ranges.table(
        "alerts", "unmatched_lines", StructType.fromDDL(_ALERT_SCHEMA)
    )

    def update_alerts(batch_df: DataFrame, batch: MicroBatch) -> None:
        events = batch.materialize(batch_df.where("time IS NOT NULL"))
        keyed_events = events.where("order_id IS NOT NULL")
        partitions = key_ranges.touched_by(keyed_events)
        batch.append(
            intervals_table,
            _build_coverage_intervals(
                keyed_events.where("NOT is_line"), tolerance_micros
            ),
        )
        new_lines = events.where("is_line").selectExpr(
            "order_detail_id", "order_id", "time AS line_time"
        )
        pending_lines = batch.before(alerts_table, partitions).unionByName(new_lines)
        batch.replace_parts(
            alerts_table,
            partitions,
            _find_uncovered_lines(
                pending_lines, intervals_table.read(parts=partitions), tolerance_micros
            ),
        )

    event_time = parse_timestamp("modified_date").alias("time")
    line_events = order_details.select(
        "order_detail_id", "order_id", event_time, lit(True).alias("is_line")
    )
    header_events = orders.select("order_id", event_time, lit(False).alias("is_line"))
    return create_lake_stream_writer(
        line_events.unionByName(header_events, allowMissingColumns=True),
        lake,
        "unmatched_lines",
        update_alerts,
    )


def _build_coverage_intervals(headers: DataFrame, tolerance_micros: int) -> DataFrame:
    """Build one coverage interval per order and period, in epoch microseconds.

    Headers in the same period are less than twice the tolerance apart, so their combined coverage has no gaps.
    """
    headers_by_period = headers.groupBy(
        "order_id", expr(f"unix_micros(time) DIV {tolerance_micros} AS period")
    )
    return headers_by_period.agg(
        expr(f"unix_micros(min(time)) - {tolerance_micros} AS covers_from"),
        expr(f"unix_micros(max(time)) + {tolerance_micros} AS covers_to"),
    ).drop("period")


def _find_uncovered_lines(
    lines: DataFrame, intervals: DataFrame, tolerance_micros: int
) -> DataFrame:
    bucket_micros = _TOLERANCES_PER_TIME_BUCKET * tolerance_micros
    candidate_intervals = join_on_id(
        intervals, lines.select("order_id").distinct(), "order_id", "semi"
    )
    return join_null_safe(
        lines.selectExpr("*", f"unix_micros(line_time) DIV {bucket_micros} AS era"),
        candidate_intervals.selectExpr(
            "*",
            f"explode(sequence(covers_from DIV {bucket_micros}, covers_to DIV {bucket_micros})) AS era",
        ),
        ["order_id", "era"],
        "anti",
        also="unix_micros(line_time) BETWEEN covers_from AND covers_to",
    ).drop("era")
