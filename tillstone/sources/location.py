"""Paths on any Hadoop-compatible file system: HDFS, an object store, or the local disk in tests."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str
    _parent: Location | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}", self)

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self) -> Any:
        if self._parent:
            return self._parent._system
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def full_uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._path)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def write_joined(self, parts: Iterable[Location]) -> None:
        """Create this file by concatenating `parts`, streaming them through a small buffer."""
        sink = self._system.create(self._path, False)
        try:
            for part in parts:
                source = part._system.open(part._path)
                try:
                    source.transferTo(sink)
                finally:
                    source.close()
        finally:
            sink.close()

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Atomically create a small JSON file. Dates and decimals are serialized as strings."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(document, indent=1, default=str).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedFolder(Location):
    """A uniquely named temporary directory owned by this run. The library never deletes any other kind of path."""

    @classmethod
    def create(cls, parent: Location, prefix: str) -> ManagedFolder:
        """Create the directory. It is deleted on application exit, or earlier if used as a context manager."""
        temp_dir = cls(parent.spark, (parent / f"{prefix}-{uuid4().hex}").uri)
        temp_dir.create_folder()
        temp_dir._system.deleteOnExit(temp_dir._path)
        return temp_dir

    def remove_inside(self, uri: str) -> None:
        """Recursively delete a path that this run created inside the directory."""
        if not uri.startswith(f"{self.uri}/") or ".." in uri.removeprefix(
            self.uri
        ).split("/"):
            raise ValueError(f"{uri} is not inside {self.uri}")
        self._system.delete(Location(self.spark, uri)._path, True)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


@dataclass(frozen=True)
class Journal:
    """An append-only directory of JSON documents, numbered sequentially from 1."""

    folder: Location

    def last_number(self) -> int:
        """Return the sequence number of the latest document, or 0 if the journal is empty.

        A stream can append for years, so this binary searches the contiguous numbers instead of listing the directory.
        """
        upper = 1
        while self._file(upper).exists():
            upper *= 2
        first_missing = bisect_left(
            range(upper), True, upper // 2 + 1, key=lambda n: not self._file(n).exists()
        )
        return first_missing - 1

    def read(self, sequence_number: int) -> Any:
        return self._file(sequence_number).read_json()

    def latest(self) -> Any:
        """Return the latest document, or None if the journal is empty."""
        sequence_number = self.last_number()
        return self.read(sequence_number) if sequence_number else None

    def add(self, document: Any, sequence_number: int | None = None) -> int:
        """Append a document and return its sequence number. Fail if `sequence_number` already exists."""
        sequence_number = sequence_number or self.last_number() + 1
        self._file(sequence_number).write_json(document)
        return sequence_number

    def _file(self, sequence_number: int) -> Location:
        return self.folder / f"{sequence_number:08d}.json"
