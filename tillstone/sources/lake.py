"""A data lake: a root directory with one subdirectory per layer, each containing tables or reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillstone.sources.location import Journal, Location
from tillstone.sources.table import Table, Version

log = logging.getLogger(__name__)

# Resolves a table name within a layer to a DataFrame, whether persisted or computed on the fly.
TableSource = Callable[[str], DataFrame]


def folder_name(name: str) -> str:
    """Return a table's path relative to its layer. Names can come from config, so path traversal is rejected."""
    parts = [part for part in name.split("/") if part not in ("", ".")]
    if not parts or ".." in parts:
        raise ValueError(f"{name!r} does not name a folder inside the layer")
    return "/".join(quote(part, safe="") for part in parts)


@dataclass(frozen=True)
class Lake:
    """The tables under `root`, which may be any URI accessible through the cluster's Hadoop configuration.

    The `before_publish` hook is called with a table's layer and name just before a change is committed. It can raise
    to abort a run while every table is in a consistent state.

    Tables in `shared_layers` are also mirrored as plain directories at `<root>/<layer>/<name>/current`, at the cost
    of writing their changes twice.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    before_publish: Callable[[str, str], None] | None = None
    shared_layers: tuple[str, ...] = ("silver", "quarantine", "gold")
    _counts: dict[tuple[str, str], tuple[Version, int]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def folder(self, layer: str, name: str) -> Location:
        return Location(self.spark, self.root) / layer / folder_name(name)

    def table(self, layer: str, name: str, file_format: str | None = None) -> Table:
        hook = (
            partial(self.before_publish, layer, name) if self.before_publish else None
        )
        return Table(
            self.folder(layer, name),
            file_format or self.file_format,
            hook,
            layer in self.shared_layers,
        )

    def layer(self, layer: str) -> TableSource:
        """Return a function that reads the layer's current tables by name."""
        return lambda name: self.table(layer, name).read()

    def create_views(self, layer: str, names: Iterable[str]) -> None:
        """Register the current version of each table as the temporary view `<layer>_<name>`."""
        for name in names:
            self.table(layer, name).read().createOrReplaceTempView(f"{layer}_{name}")

    def note_counts(self, layer: str, row_counts: Mapping[str, int]) -> None:
        """Cache freshly computed row counts of persisted tables for later steps in the same run."""
        for name, count in row_counts.items():
            self._counts[layer, name] = self.table(layer, name).version(), count

    def known_counts(self, layer: str, names: Iterable[str]) -> dict[str, int]:
        """Return cached row counts for tables that have not changed since they were counted."""
        cached = {
            name: self._counts[layer, name]
            for name in names
            if (layer, name) in self._counts
        }
        return {
            name: count
            for name, (version, count) in cached.items()
            if version == self.table(layer, name).version()
        }

    def report(self, job: str, metrics: Mapping[str, Any]) -> None:
        """Log a job's metrics and append them to its run history."""
        log.info("%s: %s", job, metrics)
        Journal(self.folder("reports", job)).add(metrics)

    def latest_report(self, job: str) -> dict[str, Any] | None:
        return Journal(self.folder("reports", job)).latest()
