"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstone.concurrency import run_concurrently
from tillstone.operators.frames import union_all
from tillstone.operators.joins import join_null_safe, join_on_id, semi_join_null_safe
from tillstone.plans.ingest.control import (
    IngestSetting,
    group_by_target,
    chosen,
    get_source_objects,
)
from tillstone.plans.ingest.deliveries import Deliveries
from tillstone.plans.ingest.readers import malformed_records
from tillstone.sources.lake import Lake
from tillstone.streaming.runtime import MicroBatch, create_lake_stream_writer

_CONTENT_KEY = ["source_object", "digest"]
_LEDGER_TABLE = ("stream_state", "delivered_files")
_MALFORMED_TABLE = ("quarantine", "malformed_records")


def ingest_arriving_files(
    lake: Lake, settings: Sequence[IngestSetting], files_df: DataFrame
) -> DataStreamWriter:
    """Append records from the active CSV sources to their Bronze targets, deduplicating re-sent files.

    Files with the same source and content are duplicates, regardless of when they arrive. A ledger of SHA-256 digests
    tracks loaded files, so file content is never compared or stored as state. Malformed records are quarantined.
    """
    active_settings = chosen(settings, "stream")
    sources = get_source_objects(active_settings)
    settings_by_target = group_by_target(active_settings)
    ledger = lake.table(*_LEDGER_TABLE).create_if_missing(
        StructType.fromDDL(
            "source_object string, digest string, file_id bigint, copies bigint, is_loaded boolean"
        )
    )
    quarantine = lake.table(*_MALFORMED_TABLE).create_if_missing(
        malformed_records(files_df).schema
    )

    def process_batch(incoming_df: DataFrame, batch: MicroBatch) -> None:
        entries_df = batch.materialize(
            _build_ledger_entries(incoming_df, batch.before(ledger))
        )
        new_files_df = join_on_id(
            incoming_df,
            entries_df.where("is_loaded").select("file_id"),
            "file_id",
            "semi",
        )
        new_files_df = batch.materialize(new_files_df)
        deliveries = Deliveries.of(sources, new_files_df)

        def load_target(target: str) -> None:
            target_sources = get_source_objects(settings_by_target[target])
            valid_df = (
                deliveries.records(target_sources)
                .where("problem IS NULL")
                .select(*deliveries.bronze_columns(target_sources))
            )
            batch.append(lake.table("bronze", target), valid_df, schema="grow")

        run_concurrently(
            lake.spark,
            *(partial(load_target, target) for target in settings_by_target),
            lambda: batch.append(quarantine, malformed_records(new_files_df)),
            lambda: batch.append(ledger, entries_df),
        )

    return create_lake_stream_writer(
        files_df.where(col("source_object").isin(sources)),
        lake,
        "file_ingest",
        process_batch,
    )


def compute_ingest_totals(lake: Lake, settings: Sequence[IngestSetting]) -> DataFrame:
    """Count loaded files, re-sent files, Bronze records and quarantined records for each source that has sent files."""
    ledger_df = lake.table(*_LEDGER_TABLE).read()
    metric_dfs = [
        ledger_df.selectExpr(
            "source_object", "'loaded_files' AS figure", "bigint(is_loaded) AS amount"
        ),
        ledger_df.selectExpr(
            "source_object",
            "'resent_files' AS figure",
            "copies - bigint(is_loaded) AS amount",
        ),
        lake.table(*_MALFORMED_TABLE)
        .read()
        .selectExpr("source_object", "'malformed_rows' AS figure", "1L AS amount"),
    ]
    seen_sources: set[str] = set()
    for target, target_settings in group_by_target(chosen(settings, "stream")).items():
        # A source that feeds several targets is counted only in the first.
        table = lake.table("bronze", target)
        new_sources = sorted(set(get_source_objects(target_settings)) - seen_sources)
        seen_sources.update(new_sources)
        if table.exists():
            bronze_df = table.read().where(col("_source_object").isin(new_sources))
            metric_dfs.append(
                bronze_df.selectExpr("_source_object", "'loaded_rows'", "1L").toDF(
                    *metric_dfs[0].columns
                )
            )
    metric_names = ("loaded_files", "resent_files", "loaded_rows", "malformed_rows")
    agg_exprs = [
        expr(f"sum(if(figure = '{metric}', amount, 0)) AS {metric}")
        for metric in metric_names
    ]
    return union_all(metric_dfs).groupBy("source_object").agg(*agg_exprs)


def _build_ledger_entries(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return one entry per source and content digest, marked for loading unless it is already in the ledger."""
    digests_df = incoming_df.groupBy(
        "source_object", sha2("csv_text", 256).alias("digest")
    ).agg(expr("min(file_id) AS file_id"), expr("count(*) AS copies"))
    loaded_df = semi_join_null_safe(
        ledger_df.where("is_loaded"), digests_df.select(*_CONTENT_KEY)
    ).selectExpr(*_CONTENT_KEY, "true AS is_known")
    joined_df = join_null_safe(digests_df, loaded_df, _CONTENT_KEY, "left")
    return joined_df.selectExpr(*digests_df.columns, "is_known IS NULL AS is_loaded")
