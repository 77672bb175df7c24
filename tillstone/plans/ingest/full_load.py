"""Full load: overwrite each active source's Bronze table with all of its delivered records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillstone.concurrency import map_concurrently
from tillstone.operators.frames import literal_table, union_all
from tillstone.plans.ingest.control import (
    IngestSetting,
    group_by_target,
    chosen,
    skipped,
    get_source_objects,
)
from tillstone.plans.ingest.deliveries import (
    MALFORMED_RECORD_COLUMNS,
    LINEAGE_COLUMNS,
    Deliveries,
    with_change_time,
)
from tillstone.plans.ingest.incremental_load import Feed, get_incremental_feeds
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake
from tillstone.sources.large_csv import LargeCsv

_METRIC_COLUMNS = ("file_count", "loaded_rows", "malformed_rows")


def run_full_load(
    lake: Lake,
    settings: Sequence[IngestSetting],
    files: DataFrame,
    large: LargeCsv | None = None,
) -> DataFrame:
    """Overwrite the target table of every active CSV source whose load type is 'Full'. Values remain strings.

    A source may consist of small `files`, `large` files split across tasks, or both. Malformed records are written to
    the same path in the `malformed` layer, and skipped settings are listed in the `ingest_full_load` report. Returns
    one row per `source_object` and `target_path`, with its `file_count` and the `loaded_rows` and `malformed_rows`
    counted from the stored tables.
    """
    active_settings = chosen(settings, "full")
    targets = group_by_target(active_settings)
    feeds = get_incremental_feeds(settings)
    deliveries = Deliveries.of(get_source_objects(active_settings), files, large)
    map_concurrently(
        lake.spark,
        targets,
        lambda path: _load_target(
            lake, path, get_source_objects(targets[path]), deliveries, feeds
        ),
    )
    lake.report(
        "ingest_full_load",
        {"targets": list(targets), "skipped": skipped(settings, "full")},
    )
    return _read_stored_counts(lake, targets, deliveries.layouts)


def load_extracts(
    lake: Lake, settings: Sequence[IngestSetting], extracts: Extracts
) -> DataFrame:
    """Run a full load of the configured sources from the small and large files in an extracts folder."""
    large_files = extracts.large_files(get_source_objects(chosen(settings, "full")))
    return run_full_load(lake, settings, extracts.source_files(), large_files)


def _load_target(
    lake: Lake,
    target: str,
    sources: Sequence[str],
    deliveries: Deliveries,
    feeds: list[Feed],
) -> None:
    """Overwrite one target, committing the high-water marks with the rows so incremental loads can resume from them."""
    feeds_by_column = {
        f"changed_at_{index}": feed
        for index, feed in enumerate(feeds)
        if feed.source in sources
    }
    records = deliveries.records(sources)
    observation = Observation()
    metrics = [expr("count(*) AS records")]
    for name, feed in feeds_by_column.items():
        records = with_change_time(records, feed.watermark, name)
        is_valid_feed_row = col("problem").isNull() & (
            col("source_object") == feed.source
        )
        metrics.append(F.max(when(is_valid_feed_row, col(name))).alias(name))
    error_columns = [
        expr("if(problem IS NULL, NULL, raw_line) AS _raw_line"),
        expr("problem AS _problem"),
    ]
    output_df = records.observe(observation, *metrics).select(
        *deliveries.bronze_columns(sources), *error_columns
    )
    lake.table("bronze", target).overwrite_routed(
        output_df,
        lake.table("malformed", target),
        "_problem",
        columns=output_df.columns[: -len(error_columns)],
        reject_columns=[
            f"_{column}" for column in (*LINEAGE_COLUMNS, *MALFORMED_RECORD_COLUMNS)
        ],
        schema="replace",
        properties=lambda: {
            feed.mark: observation.get[name] for name, feed in feeds_by_column.items()
        },
    )


def _read_stored_counts(
    lake: Lake, targets: dict[str, list[IngestSetting]], files: DataFrame
) -> DataFrame:
    mappings = {
        (s.source_object, s.target_path, target)
        for target, settings in targets.items()
        for s in settings
    }
    mappings_df = literal_table(
        lake.spark,
        sorted(mappings),
        "source_object string, target_path string, target string",
    )
    metric_dfs = [
        files.selectExpr(
            "source_object",
            "CAST(NULL AS string) AS found_in",
            "'file_count' AS figure",
        )
    ]
    for target in targets:
        for layer, metric in (
            ("bronze", "loaded_rows"),
            ("malformed", "malformed_rows"),
        ):
            stored_df = lake.table(layer, target).read()
            metric_dfs.append(
                stored_df.select("_source_object", lit(target), lit(metric)).toDF(
                    *metric_dfs[0].columns
                )
            )
    counts = (
        union_all(metric_dfs).groupBy("source_object", "found_in", "figure").count()
    )
    matches_target = "coalesce(found_in, target) = target"
    return (
        mappings_df.join(counts, "source_object", "left")
        .groupBy("source_object", "target_path")
        .agg(
            *(
                expr(
                    f"sum(if(figure = '{metric}' AND {matches_target}, count, 0)) AS {metric}"
                )
                for metric in _METRIC_COLUMNS
            )
        )
    )
