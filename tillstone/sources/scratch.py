"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillstone.settings import CHECKPOINT_DIR
from tillstone.sources.lake import Lake
from tillstone.sources.location import Location, ManagedFolder


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks share this machine's files and memory."""
    return spark.sparkContext.master.split("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create an empty directory that is accessible to all executors and deleted on application exit."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return ManagedFolder.create(Location(spark, shared_dir), f"tillstone-{purpose}")


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake for an ad hoc run. It has no external readers, so no layers are shared."""
    return Lake(spark, create_scratch_folder(spark, "lake").uri, shared_layers=())


def materialize(
    rows: DataFrame, within: Location | None = None, *, dense: bool = False
) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage and give later joins accurate size statistics.

    Long-running jobs pass their own scratch directory as `within`, so the files are cleaned up with it. `dense` uses
    zstd for higher compression. Avoid it for ID lists, which Spark would then misjudge as small enough to broadcast.
    """
    output_dir = (
        within or create_scratch_folder(rows.sparkSession, "rows")
    ) / uuid4().hex
    rows.write.parquet(output_dir.uri, compression="zstd" if dense else None)
    return output_dir.spark.read.schema(rows.schema).parquet(output_dir.uri)


def create_caching_materializer(within: Location) -> Callable[[DataFrame], DataFrame]:
    """Return a memoized `materialize` for one job, so results from earlier steps are not recomputed."""
    cache: list[tuple[DataFrame, DataFrame]] = []

    def materialize_cached(rows: DataFrame) -> DataFrame:
        for source_df, materialized_df in cache:
            if source_df.columns == rows.columns and source_df.sameSemantics(rows):
                return materialized_df
        materialized_df = materialize(rows, within)
        cache.append((rows, materialized_df))
        return materialized_df

    return materialize_cached


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return table-level SQL aggregates collected in the same pass."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        )
    )
    return result_df, observation.get
