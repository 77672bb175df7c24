"""Versioned lake tables: ordinary Spark output folders, committed through a manifest file.

Spark's own overwrite empties the target first, so an interrupted job leaves a partial table and a job cannot read the
table it replaces. Here each write goes to a new folder under `data/`, and then a small manifest under `versions/` lists
the folders that make up the table. Folders are immutable and never deleted, so earlier versions stay readable.
A table supports one writer at a time.

A shared table also keeps an unversioned copy in `current/`, for tools that can only read a fixed path.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, regexp_extract
from pyspark.sql.types import StructType

from tillstone.functions.text import quote_name
from tillstone.operators.frames import union_all
from tillstone.operators.joins import (
    join_id_bitmap,
    semi_join_null_safe,
    anti_join_id_bitmaps,
    anti_join_null_safe,
)
from tillstone.sources.lossless_csv import LOSSLESS_READ_OPTIONS, LOSSLESS_WRITE_OPTIONS
from tillstone.sources.location import Journal, Location
from tillstone.sources.splits import NULL_PARTITION, PartitionSpec

# Schema evolution mode for a write: enforce the stored schema, allow new columns, or replace the schema.
SchemaChange = Literal["keep", "grow", "replace"]

# Table properties committed together with the data. A callable is evaluated after the data is written, and can abort
# the commit by raising.
Properties = Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None

_WRITE_FOLDER_PREFIX = "write_id="

# Earlier versions are retained and shared tables are written twice, so stronger compression is worth the cost.
_WRITE_OPTIONS = {"csv": LOSSLESS_WRITE_OPTIONS, "parquet": {"compression": "zstd"}}

# Compaction merges folders smaller than this threshold.
SMALL_FOLDER_BYTES = 128 * 2**20


class SchemaMismatchError(ValueError):
    """The incoming schema is incompatible with the table schema. The table is left unchanged."""


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 precedes the first write; `base` is the version of the last overwrite."""

    number: int
    base: int
    file_format: str
    schema: StructType = field(default_factory=StructType)
    split: PartitionSpec | None = None
    folders: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    def folders_in(self, parts: Collection[str] | None) -> list[str]:
        """Return the given partitions' folders, or all folders if the table is unpartitioned or `parts` is None."""
        return [
            folder
            for folder in self.folders
            if parts is None or not self.split or self.part_of(folder) in parts
        ]

    def part_of(self, folder: str) -> str | None:
        return folder.rpartition("/")[2] if self.split else None


class Table:
    """A versioned table with atomic commits. A change of `file_format` takes effect at the next overwrite."""

    def __init__(
        self,
        folder: Location,
        file_format: str,
        before_publish: Callable[[], None] | None = None,
        shared: bool = False,
    ):
        self.folder = folder
        self.plain_folder = folder / "current"
        self._format = file_format
        self._before_publish = before_publish
        self._is_shared = shared
        self._data = folder / "data"
        self._versions = Journal(folder / "versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        number = self._versions.last_number() if number is None else number
        if number == 0:
            return Version(0, 0, self._format)
        manifest = self._versions.read(number)
        split = manifest["split"] and PartitionSpec(*manifest["split"])
        return Version(
            **{
                **manifest,
                "schema": StructType.fromJson(manifest["schema"]),
                "split": split,
            }
        )

    def exists(self) -> bool:
        return self._versions.last_number() > 0

    def read(
        self, version: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (default: current), optionally pruned to partitions `parts`. Later writes are not visible."""
        snapshot = self._published(version)
        return self._rows(snapshot, snapshot.folders_in(parts))

    def added_by(self, version: int) -> DataFrame:
        """Return the rows added by the append that committed `version`."""
        snapshot = self._published(version)
        previous_folders = set(self.version(version - 1).folders)
        return self._rows(
            snapshot,
            [folder for folder in snapshot.folders if folder not in previous_folders],
        )

    def create_if_missing(
        self, schema: StructType, split: PartitionSpec | None = None
    ) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._fresh_version(schema, "replace", split), [], None)
        return self

    def overwrite(
        self,
        df: DataFrame,
        *,
        split: PartitionSpec | None = None,
        schema: SchemaChange = "keep",
        properties: Properties = None,
    ) -> None:
        """Replace all rows and properties. Columns missing from `df` are null-filled unless the schema is replaced."""
        new_version = self._fresh_version(df.schema, schema, split)
        self._publish(
            new_version,
            self._folders_under(self._write(df, new_version), new_version),
            properties,
        )

    def overwrite_routed(
        self,
        df: DataFrame,
        reject_table: Table,
        reason_col: str,
        *,
        columns: Sequence[str],
        reject_columns: Sequence[str],
        split: PartitionSpec | None = None,
        schema: SchemaChange = "keep",
        properties: Properties = None,
    ) -> None:
        """Overwrite this table and its reject table in a single pass over `df`.

        The write is partitioned by `reason_col`, so that string column is not stored in the data files. Rows with a
        null reason stay in this table, and the few others are copied to `reject_table`. The rejects are committed
        first, so accepted rows are never visible without them.
        """
        snapshot = self._fresh_version(
            StructType([df.schema[name] for name in columns]), schema, split
        )
        folder = self._write(df, snapshot, reason_col)
        routed_df = self._rows(replace(snapshot, schema=df.schema), [folder])
        rejected_df = routed_df.where(col(reason_col).isNotNull()).select(
            *map(quote_name, reject_columns)
        )
        reject_table.overwrite(rejected_df, schema="replace")
        self._publish(
            snapshot,
            self._folders_under(f"{folder}/{reason_col}={NULL_PARTITION}", snapshot),
            properties,
        )

    def append(
        self,
        df: DataFrame,
        *,
        schema: SchemaChange = "keep",
        properties: Properties = None,
        gathered: bool = False,
    ) -> None:
        """Append rows, creating the table if needed. Existing data files are not read or rewritten.

        Set `gathered` if `df` is already clustered by table partition, to avoid a shuffle on a partitioned table.
        """
        self._replace_folders(self.version(), [], df, schema, properties, gathered)

    def merge(
        self,
        df: DataFrame,
        *,
        replacing: DataFrame,
        schema: SchemaChange = "keep",
        properties: Properties = None,
    ) -> None:
        """Upsert by deleting existing rows that match `replacing` on all of its columns and inserting `df`.

        Matching is null-safe. The table is created if needed. Materialize or cache `replacing` first, so Spark knows
        its size and can broadcast it when small instead of shuffling the table.
        """
        current = self.version()
        if affected := self._folders_with(current, replacing):
            df = df.unionByName(
                anti_join_null_safe(self._rows(current, affected), replacing),
                allowMissingColumns=True,
            )
        self._replace_folders(current, affected, df, schema, properties)

    def drop_ids(self, bitmaps: Mapping[str, DataFrame]) -> None:
        """Delete the rows that `anti_join_id_bitmaps` filters out, rewriting only folders that may contain them.

        Materialize the id bitmaps first, so Spark knows their size and can broadcast them when small instead of
        shuffling the table.
        """
        current = self._published(None)
        bitmaps = {
            key: bitmap_df
            for key, bitmap_df in bitmaps.items()
            if not bitmap_df.isEmpty()
        }
        affected = current.folders if bitmaps else []
        if len(affected) > 1:
            with_path_df = self._located(current)
            affected = _collect_folder_names(
                union_all(
                    join_id_bitmap(with_path_df, bitmaps[key], key, "semi")
                    for key in bitmaps
                )
            )
        if affected:
            self._replace_folders(
                current,
                affected,
                anti_join_id_bitmaps(self._rows(current, affected), bitmaps),
                "keep",
                None,
            )
        elif self._is_shared:
            self.share()  # An interrupted run may have left the deleted rows in the unversioned copy.

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        *,
        parts: Collection[str] | None = None,
        properties: Properties = None,
    ) -> None:
        """Replace rows matching `condition` with the matching rows of `df`, rewriting only partitions in `parts`."""
        current = self._published(None)
        affected = current.folders_in(parts)
        retained_df = self._rows(current, affected).where(~condition.eqNullSafe(True))
        df = df.where(condition).unionByName(retained_df, allowMissingColumns=True)
        self._replace_folders(current, affected, df, "keep", properties)

    def compact(self, small_folder_bytes: int = SMALL_FOLDER_BYTES) -> int:
        """Compact the small folders left by appends and merges, and return the number of folders compacted.

        Rows and properties are unchanged, so streams and incremental updates resume where they left off.
        """
        current = self._published(None)
        small_folders = [
            folder
            for folder in current.folders
            if (self._data / folder).size() < small_folder_bytes
        ]
        counts_by_partition = Counter(map(current.part_of, small_folders))
        if to_compact := [
            folder
            for folder in small_folders
            if counts_by_partition[current.part_of(folder)] > 1
        ]:
            self._replace_folders(
                current,
                to_compact,
                self._rows(current, to_compact).hint("rebalance"),
                "keep",
                None,
            )
        return len(to_compact)

    def expired_folders(self, keep_versions: int = 2) -> list[str]:
        """List data folders not referenced by the latest versions, for the storage retention policy to remove.

        The result includes uncommitted output, such as that of interrupted jobs, so call this only while no job is
        writing to the table.
        """
        last_number = self._versions.last_number()
        retained_versions = [
            self.version(last_number - offset)
            for offset in range(min(keep_versions, last_number))
        ]
        referenced = {
            f"/{folder}" for version in retained_versions for folder in version.folders
        }

        def find_unreferenced(path: str, marker: str) -> list[str]:
            unreferenced = []
            for child in (
                f"{path}/{name}"
                for name in (self._data / path[1:]).names()
                if marker in name
            ):
                if child not in referenced:
                    is_partly_referenced = any(
                        folder.startswith(f"{child}/") for folder in referenced
                    )
                    unreferenced += (
                        find_unreferenced(child, "=")
                        if is_partly_referenced
                        else [self._data.uri + child]
                    )
            return unreferenced

        return find_unreferenced("", _WRITE_FOLDER_PREFIX)

    def share(self) -> None:
        """Sync `plain_folder` with the current version. After an append, only the new rows are copied.

        Otherwise a full copy replaces it, and the previous copy becomes an expired folder.
        """
        current = self._published(None)
        sync_log = Journal(self.folder / "copies")
        synced = self.version(sync_log.latest() or 0)
        if synced.number == current.number:
            return
        sync_log.add(
            0
        )  # If the job is interrupted after this point, the next call makes a full copy.
        is_compatible = (synced.base, synced.schema) == (current.base, current.schema)
        if is_compatible and set(synced.folders) <= set(current.folders):
            appended_df = self._rows(
                current,
                [folder for folder in current.folders if folder not in synced.folders],
            )
            _create_writer(appended_df, current).save(
                self.plain_folder.uri, mode="append"
            )
        else:
            staging = self._data / self._write(
                self._rows(current, current.folders), replace(current, split=None)
            )
            if self.plain_folder.exists():
                self.plain_folder.move_to(self._data / _generate_folder_name())
            staging.move_to(self.plain_folder)
        sync_log.add(current.number)

    def _folders_with(self, version: Version, keys_df: DataFrame) -> list[str]:
        """Return the folders that may contain the keys, scanning key columns only if metadata cannot prune them."""
        if (
            version.folders
            and version.split
            and version.split.column in keys_df.columns
        ):
            return version.folders_in(version.split.parts_of(keys_df))
        if len(version.folders) <= 1:
            return [folder for folder in version.folders if not keys_df.isEmpty()]
        return _collect_folder_names(
            semi_join_null_safe(self._located(version), keys_df)
        )

    def _located(self, version: Version) -> DataFrame:
        return self._rows(version, version.folders).withColumn(
            "_file", col("_metadata.file_path")
        )

    def _replace_folders(
        self,
        current: Version,
        removed_folders: Collection[str],
        df: DataFrame,
        schema: SchemaChange,
        properties: Properties,
        gathered: bool = False,
    ) -> None:
        new_columns = self._new_columns(current, df.schema, schema)
        new_version = replace(
            current,
            number=current.number + 1,
            schema=StructType([*current.schema, *new_columns]),
        )
        retained_folders = [
            folder for folder in current.folders if folder not in removed_folders
        ]
        write_folder = self._write(df, new_version, gathered=gathered)
        self._publish(
            new_version,
            retained_folders + self._folders_under(write_folder, new_version),
            properties,
        )

    def _fresh_version(
        self, schema: StructType, mode: SchemaChange, split: PartitionSpec | None
    ) -> Version:
        current = self.version()
        if mode != "replace":
            self._new_columns(current, schema, mode)
            schema = StructType(
                [
                    *schema,
                    *(
                        column
                        for column in current.schema
                        if column.name not in schema.names
                    ),
                ]
            )
        return Version(
            current.number + 1, current.number + 1, self._format, schema, split
        )

    def _new_columns(
        self, current: Version, schema: StructType, mode: SchemaChange
    ) -> StructType:
        """Return the columns of `schema` missing from the table. Raise on a type mismatch or disallowed new column."""
        dtypes = {
            column.name: column.dataType.simpleString() for column in current.schema
        }
        for column in schema:
            new_type = column.dataType.simpleString()
            if dtypes.get(column.name, new_type) != new_type:
                raise SchemaMismatchError(
                    f"{self.folder.uri}: {column.name} is {dtypes[column.name]}, not {new_type}"
                )
        new_columns = StructType(
            [column for column in schema if column.name not in dtypes]
        )
        if current.number and new_columns.names and mode == "keep":
            raise SchemaMismatchError(
                f"{self.folder.uri} does not have the columns {new_columns.names}"
            )
        return new_columns

    def _write(
        self,
        df: DataFrame,
        version: Version,
        *partition_cols: str,
        gathered: bool = False,
    ) -> str:
        """Write a new data folder. For a partitioned table, rebalance first for even file sizes unless `gathered`."""
        if split := version.split:
            df = df.withColumn(split.name, expr(split.value))
            df = df if gathered else df.hint("rebalance", split.name)
            partition_cols += (split.name,)
        folder = _generate_folder_name()
        _create_writer(df, version).save(
            (self._data / folder).uri, partitionBy=list(partition_cols) or None
        )
        return folder

    def _folders_under(self, write_folder: str, version: Version) -> list[str]:
        if version.split:
            return [
                f"{write_folder}/{name}"
                for name in (self._data / write_folder).names()
                if "=" in name
            ]
        return [write_folder] if (self._data / write_folder).exists() else []

    def _publish(
        self, version: Version, folders: Sequence[str], properties: Properties
    ) -> None:
        new_properties = properties() if callable(properties) else properties or {}
        if self._before_publish:
            self._before_publish()
        manifest = {
            **vars(version),
            "schema": version.schema.jsonValue(),
            "folders": folders,
            "properties": {**version.properties, **new_properties},
        }
        self._versions.add(manifest, version.number)
        if self._is_shared:
            self.share()

    def _published(self, number: int | None) -> Version:
        version = self.version(number)
        if version.number == 0:
            raise FileNotFoundError(f"no table has been published at {self.folder.uri}")
        return version

    def _rows(self, version: Version, folders: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(version.schema)
        if version.file_format == "csv":
            reader = reader.options(**LOSSLESS_READ_OPTIONS)
        df = reader.load(
            [(self._data / folder).uri for folder in folders], version.file_format
        )
        # The optimizer does not treat a scan of zero files as empty. limit(0) lets it eliminate downstream joins.
        return df if folders else df.limit(0)


def _generate_folder_name() -> str:
    return _WRITE_FOLDER_PREFIX + uuid4().hex


def _collect_folder_names(with_path_df: DataFrame) -> list[str]:
    folder = regexp_extract("_file", f".*/({_WRITE_FOLDER_PREFIX}.*)/", 1)
    return [name for (name,) in with_path_df.select(folder).distinct().collect()]


def _create_writer(df: DataFrame, version: Version) -> DataFrameWriter:
    return df.write.format(version.file_format).options(
        **_WRITE_OPTIONS.get(version.file_format, {})
    )
