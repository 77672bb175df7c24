"""Replay stored extracts through a streaming job to backfill or rebuild its tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillstone.concurrency import map_concurrently
from tillstone.functions.text import quote_name
from tillstone.sources.lake import Lake
from tillstone.streaming.runtime import drain


def replay(
    lake: Lake,
    job: Callable[[], DataStreamWriter],
    num_batches: int = 2,
    **extracts: DataFrame,
) -> None:
    """Write the extracts to a new lake's landing folders in batches, running the job after each batch.

    Each keyword in `extracts` names a landing folder. The job is stopped and rebuilt after every batch, so it resumes
    from checkpointed state only. Rows are assigned to batches by hash, which mixes old and new versions.

    Each batch is filtered in a separate scan. Writing all batches at once would make every task sort its entire input.
    """

    def land_batch(batch_index: int, name: str) -> None:
        df = extracts[name]
        staging = lake.folder("outbox", name) / str(batch_index)
        batch_df = df.where(
            pmod(xxhash64(*map(quote_name, df.columns)), num_batches) == batch_index
        )
        batch_df.write.parquet(staging.uri, compression="zstd")
        if not lake.spark.read.schema(df.schema).parquet(staging.uri).isEmpty():
            staging.move_to(lake.folder("landing", name) / str(batch_index))

    for batch_index in range(num_batches):
        map_concurrently(lake.spark, extracts, partial(land_batch, batch_index))
        drain(job())
