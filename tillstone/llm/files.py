"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import re
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillstone.sources.location import Location


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI, which is not percent-encoded."""
    if "://" in uri and not uri.startswith("file:"):
        return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
    return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)


def open_input(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def open_output(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def read_bytes(uri: str) -> bytes:
    with open_input(uri) as file:
        return file.read()


def write_bytes(uri: str, content: bytes) -> None:
    with open_output(uri) as file:
        file.write(content)


def create_output_folder(spark: SparkSession, uri: str) -> str:
    """Create an output folder and return its full URI. Existing content is never overwritten."""
    folder = Location(spark, uri)
    if folder.names():
        raise FileExistsError(f"{uri} is not empty")
    folder.create_folder()
    return folder.full_uri


class RollingWriter:
    """Appends to a series of files, rolling over at about `file_bytes`. Each file starts with `preamble`.

    Each task attempt generates unique file names. Readers get the names from the rows returned by the successful
    attempt, so orphaned files from a lost executor are never read.
    """

    def __init__(
        self, folder: str, suffix: str, file_bytes: int, preamble: bytes = b""
    ) -> None:
        self._folder = folder
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._preamble = preamble
        self._file: pa.NativeFile | None = None
        self._name = ""

    def append(self, content: bytes) -> tuple[str, int]:
        """Write `content` without splitting it across files, and return the file name and offset."""
        if self._file is None or self._file.tell() >= self._file_bytes:
            self.close()
            self._name = uuid4().hex + self._suffix
            self._file = open_output(f"{self._folder}/{self._name}")
            self._file.write(self._preamble)
        offset = self._file.tell()
        self._file.write(content)
        return self._name, offset

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
