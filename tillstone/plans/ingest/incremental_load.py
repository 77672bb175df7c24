"""Incremental load: append only the records that changed after a source's high-water mark."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    struct,
    timestamp_micros,
    xxhash64,
)

from tillstone.concurrency import map_concurrently
from tillstone.operators.frames import literal_table
from tillstone.plans.ingest.control import (
    IngestSetting,
    group_by_target,
    chosen,
    skipped,
    get_source_objects,
)
from tillstone.plans.ingest.deliveries import Deliveries, with_change_time
from tillstone.sources.lake import Lake
from tillstone.sources.scratch import materialize, create_scratch_folder
from tillstone.sources.table import Table

_LOG_SCHEMA = """
    source_object string, watermark_column string, delivery_date date,
    appended_rows bigint, skipped_rows bigint, high_water_mark bigint
"""


class Feed(NamedTuple):
    """A source and its watermark column. Its high-water mark and load log are stored as Bronze table properties."""

    source: str
    watermark: str

    @property
    def mark(self) -> str:
        return f"high_water_mark {json.dumps(self)}"

    @property
    def log(self) -> str:
        return f"days {json.dumps(self)}"


class DailyLoadLog(NamedTuple):
    """One day's load results. `high_water_mark` is in epoch microseconds, and `files` is a checksum of the file ids."""

    appended_rows: int = 0
    skipped_rows: int = 0
    high_water_mark: int | None = None
    files: int | None = None


def get_incremental_feeds(settings: Sequence[IngestSetting]) -> list[Feed]:
    return sorted(
        {
            Feed(s.source_object, s.watermark_column)
            for s in chosen(settings, "incremental")
        }
    )


def run_incremental_load(
    lake: Lake, settings: Sequence[IngestSetting], files: DataFrame
) -> DataFrame:
    """Load each delivery day of every active CSV source that has a watermark column, oldest day first.

    File contents are read only for days with new files; if there are none, no table is written. Returns the load log,
    with one row per source, watermark column and day. A source with several targets is logged for the first one.
    """
    active_settings = chosen(settings, "incremental")
    targets = group_by_target(active_settings)
    checksums = _compute_daily_checksums(
        files.where(col("source_object").isin(*get_source_objects(active_settings)))
    )

    def load_target(target: str) -> dict[Feed, dict[str, DailyLoadLog]]:
        table = lake.table("bronze", target)
        feeds = get_incremental_feeds(targets[target])
        return {
            feed: _load_pending_days(table, feed, files, checksums.get(feed.source, {}))
            for feed in feeds
        }

    logs = {}
    for target_logs in map_concurrently(lake.spark, targets, load_target).values():
        logs = target_logs | logs
    runs = [
        (*feed, day, *entry) for feed, log in logs.items() for day, entry in log.items()
    ]
    lake.report(
        "ingest_incremental_load",
        {"runs": len(runs), "skipped": skipped(settings, "incremental")},
    )
    log = literal_table(lake.spark, runs, _LOG_SCHEMA)
    return log.withColumn("high_water_mark", timestamp_micros("high_water_mark"))


def _load_pending_days(
    table: Table, feed: Feed, files: DataFrame, checksums: Mapping[str, int]
) -> dict[str, DailyLoadLog]:
    """Load the days whose file checksum differs from the logged one, and return the updated log.

    Each day appends only records newer than the high-water mark of the preceding days. The rows, high-water mark and
    log are committed atomically as one table version, so an interrupted run leaves no partial state and reruns are
    idempotent.
    """
    properties = table.version().properties
    watermark = properties.get(feed.mark)
    log = {
        day: DailyLoadLog(*entry) for day, entry in properties.get(feed.log, {}).items()
    }
    pending_days = sorted(
        day for day in checksums if log.get(day, DailyLoadLog()).files != checksums[day]
    )
    if not pending_days:
        return log
    is_pending = col("delivery_date").isin(*map(date.fromisoformat, pending_days))
    deliveries = Deliveries.of([feed.source], files.where(is_pending))
    timestamped_df = with_change_time(
        deliveries.records([feed.source]).where("problem IS NULL"),
        feed.watermark,
        "changed_at",
    )
    bronze_row = struct(*deliveries.bronze_columns([feed.source])).alias("row")
    with create_scratch_folder(files.sparkSession, "increment") as scratch_dir:
        records = materialize(
            timestamped_df.select(
                expr("string(delivery_date) AS day"), "changed_at", bronze_row
            ),
            scratch_dir,
        )
        daily_stats = records.groupBy("day").agg(
            struct(count("*"), F.max("changed_at"))
        )
        daily_stats, watermarks = {day: (0, None) for day in pending_days} | dict(
            daily_stats.collect()
        ), [watermark]
        for day in pending_days:
            watermarks.append(
                max(
                    (
                        ts
                        for ts in (watermarks[-1], daily_stats[day][1])
                        if ts is not None
                    ),
                    default=None,
                )
            )

        # Small enough to broadcast: one row per calendar day.
        previous_watermarks = literal_table(
            files.sparkSession, zip(pending_days, watermarks), "day string, mark bigint"
        )
        new_records = records.join(broadcast(previous_watermarks), "day").where(
            "changed_at > coalesce(mark, changed_at - 1)"
        )
        appended_counts = dict(new_records.groupBy("day").count().collect())
        for day, watermark in zip(pending_days, watermarks[1:]):
            appended_rows = log.get(
                day, DailyLoadLog()
            ).appended_rows + appended_counts.get(day, 0)
            log[day] = DailyLoadLog(
                appended_rows,
                max(daily_stats[day][0] - appended_rows, 0),
                watermark,
                checksums[day],
            )
        table.append(
            new_records.select("row.*"),
            schema="grow",
            properties={feed.mark: watermarks[-1], feed.log: log},
        )
    return log


def _compute_daily_checksums(files: DataFrame) -> dict[str, dict[str, int]]:
    """Return a checksum of the file ids for each configured source and calendar day, without reading file contents."""
    checksums_df = files.groupBy("source_object", "delivery_date").agg(
        bit_xor(xxhash64("file_id"))
    )
    checksums: dict[str, dict[str, int]] = {}
    for source, day, checksum in checksums_df.collect():
        checksums.setdefault(source, {})[day.isoformat()] = checksum
    return checksums
