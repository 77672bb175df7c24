"""Utilities for streaming from a landing folder and writing micro-batches to lake tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstone.settings import get_ids_per_range
from tillstone.sources.lake import Lake
from tillstone.sources.location import Location
from tillstone.sources.scratch import materialize, create_scratch_folder
from tillstone.sources.splits import PartitionSpec
from tillstone.sources.table import SchemaChange, Table

# Table properties that record the last committed micro-batch ID and the table version before that commit.
_MICRO_BATCH_PROPERTY = "micro_batch"
_PREVIOUS_VERSION_PROPERTY = "version_before_micro_batch"


class KeyRanges:
    """Co-partitions tables by ID range so that a micro-batch reads only the affected partitions.

    IDs increase over time, so recent IDs fall into a few partitions regardless of how much history is stored.
    """

    def __init__(self, lake: Lake, column: str) -> None:
        # A full export to the table's plain folder would negate partition pruning, so leave it to the `share` command.
        self._lake = replace(lake, shared_layers=())
        self._split = PartitionSpec.by_range(column, get_ids_per_range(lake.spark))

    def table(self, layer: str, name: str, schema: StructType) -> Table:
        """Get or create a table. An existing table's partition spec takes precedence over the session config."""
        table = self._lake.table(layer, name).create_if_missing(schema, self._split)
        self._split = table.version().split or self._split
        return table

    @property
    def range_of_id(self) -> str:
        """SQL expression for a row's partition value."""
        return self._split.value

    def touched_by(self, df: DataFrame) -> set[str]:
        return self._split.parts_of(df)


@dataclass(frozen=True)
class MicroBatch:
    """Provides idempotent writes for one micro-batch, committing to each table at most once.

    On restart, Spark replays the unfinished micro-batch with the same batch ID and rows. Each commit records the batch
    ID in the table properties, so committed writes are skipped and `before` still returns the snapshot seen by the
    first attempt. A micro-batch that writes to several tables can therefore recover from a failure between commits.
    """

    number: int
    work: Location

    def materialize(self, df: DataFrame, *, dense: bool = False) -> DataFrame:
        """Materialize a DataFrame in scratch storage for the duration of this micro-batch.

        Caching instead would preserve all shuffle partitions, and each would become a small file in the target table.
        """
        return materialize(df, self.work, dense=dense)

    def before(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table snapshot from before this micro-batch, optionally limited to `partitions`."""
        return table.read(
            (
                table.version().properties[_PREVIOUS_VERSION_PROPERTY]
                if self._has_changed(table)
                else None
            ),
            partitions,
        )

    def append(
        self, table: Table, df: DataFrame, schema: SchemaChange = "keep"
    ) -> None:
        if not self._has_changed(table):
            table.append(df, schema=schema, properties=self._notes(table))

    def enter(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows already clustered by the table's partitions and return them as stored."""
        if not self._has_changed(table):
            table.append(df, properties=self._notes(table), gathered=True)
        return table.added_by(
            table.version().properties[_PREVIOUS_VERSION_PROPERTY] + 1
        )

    def merge(self, table: Table, df: DataFrame, replacing: DataFrame) -> None:
        if not self._has_changed(table):
            table.merge(df, replacing=replacing, properties=self._notes(table))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        if not self._has_changed(table):
            table.overwrite(df, properties=self._notes(table))

    def replace_parts(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> None:
        if not self._has_changed(table):
            table.replace_where(
                lit(True), df, parts=partitions, properties=self._notes(table)
            )

    def _notes(self, table: Table) -> dict[str, int]:
        return {
            _MICRO_BATCH_PROPERTY: self.number,
            _PREVIOUS_VERSION_PROPERTY: table.version().number,
        }

    def _has_changed(self, table: Table) -> bool:
        last_batch_id = table.version().properties.get(_MICRO_BATCH_PROPERTY, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.folder.uri} is ahead of the stream's checkpoint, which must have been lost"
            )
        return last_batch_id == self.number


BatchHandler = Callable[[DataFrame, MicroBatch], None]


def read_landing(
    spark: SparkSession, path: str, schema: StructType, max_files: int = 10_000
) -> DataFrame:
    """Stream Parquet files from `path`, reading at most `max_files` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files)
        .parquet(path)
    )


def create_lake_stream_writer(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to `handler` and checkpoints in the lake under `job_name`."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with create_scratch_folder(lake.spark, job_name) as scratch_folder:
            handler(batch_df, MicroBatch(batch_id, scratch_folder))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return writer.option("checkpointLocation", lake.folder("checkpoints", job_name).uri)


def drain(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
