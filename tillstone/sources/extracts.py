"""Read source system extracts from the landing directory."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstone import schemas
from tillstone.functions.text import normalize_identifier
from tillstone.sources.delivered_files import read_drop_folder
from tillstone.sources.lake import Lake
from tillstone.sources.large_csv import LargeCsv
from tillstone.sources.location import Location
from tillstone.sources.scratch import create_scratch_lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extracts:
    """Reads each input with its declared schema from `<name>.parquet`, falling back to `<name>.csv` with a header.

    Either may be a single file or a directory. CSV extracts are also matched by normalized table name, so order lines
    may arrive as `bronze_order_details.csv`, `OrderDetails.csv` or `orderdetails/`.

    Malformed CSV records never reach a job. They are written to the `malformed/extracts/<name>` table in `lake` (or
    a scratch lake if unset), and their count is recorded in the `extract_<name>` report.
    """

    spark: SparkSession
    source_dir: str
    lake: Lake | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _locks: dict[str, Lock] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def bronze(self, table: str) -> DataFrame:
        """Read the full raw extract of regions, customers, products, orders or order_details."""
        return self._read(f"bronze_{table}", schemas.BRONZE[table])

    def incoming(self, table: str) -> DataFrame:
        """Read the raw incremental changes delivered after the full extract."""
        return self._read(f"incoming_{table}", schemas.INCOMING[table])

    def ingest_control(self) -> DataFrame:
        """Read the ingestion control table, which defines sources, load types and targets."""
        return self._read("ingest_control", schemas.INGEST_CONTROL)

    def source_files(self) -> DataFrame:
        """Read the shops' small CSV files, one per row, from the `source_files` directory or table; empty if absent."""
        landing_dir = self._folder / "source_files"
        if landing_dir.exists():
            return read_drop_folder(self.spark, landing_dir.uri)
        if (
            self._folder / "source_files.parquet"
        ).exists() or not self._folder.exists():
            return self._read("source_files", schemas.SOURCE_FILES)
        return self.spark.read.schema(schemas.SOURCE_FILES).parquet()

    def large_files(self, sources: Iterable[str]) -> LargeCsv | None:
        """Open the sources that have a same-named CSV file or directory, of any size. Return None if none do."""
        available = set(sources) & set(self._folder.names())
        return (
            LargeCsv.open(
                self.spark, {name: (self._folder / name).uri for name in available}
            )
            if available
            else None
        )

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.source_dir)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        parquet_path = self._folder / f"{name}.parquet"
        if parquet_path.exists():
            return self.spark.read.schema(schema).parquet(parquet_path.uri)
        with self._locks.setdefault(name, Lock()):
            if name not in self._opened:
                self._opened[name] = self._read_csv(name, schema)
        return self._opened[name]

    def _read_csv(self, name: str, schema: StructType) -> DataFrame:
        entries = {
            normalize_identifier(entry.lower().removesuffix(".csv")): entry
            for entry in self._folder.names()
        }
        entry = entries.get(normalize_identifier(name)) or entries.get(
            normalize_identifier(name.removeprefix("bronze_"))
        )
        if entry is None:
            raise FileNotFoundError(f"{self.source_dir} has no extract called {name}")
        extract = self.large_files([entry])
        typed_df = extract.typed(schema)
        lake = self.lake or create_scratch_lake(self.spark)
        malformed_table = lake.table("malformed", f"extracts/{name}")
        malformed_table.overwrite(extract.damaged())
        count = malformed_table.read().count()
        lake.report(f"extract_{name}", {"malformed_rows": count})
        if count:
            log.warning(
                "%d damaged records of %s were set aside in %s",
                count,
                entry,
                malformed_table.folder.uri,
            )
        return typed_df
