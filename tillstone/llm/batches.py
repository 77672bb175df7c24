"""Run NumPy code over Arrow batches, a few megabytes at a time."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, wraps
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.functions.text import quote_name
from tillstone.llm.files import write_bytes
from tillstone.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]
Loaded = TypeVar("Loaded")

# Intermediate arrays are tens of times larger than the input text, so batches are sliced to this length.
SLICE_LENGTH = 1 << 20

# Spark keeps several off-heap copies of each batch, so its 64 MB default costs hundreds of MB per task.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Resources cached by this Python worker, and the cache keys accessed by the current task.
_resource_cache: dict[tuple, Any] = {}
_keys_in_use: set[tuple] = set()


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable by the Python workers, whether or not it is installed on their machines."""
    _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that --py-files has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    uri = f"{create_scratch_folder(SparkSession.active(), 'code').full_uri}/{package_dir.name}-{uuid4().hex}.zip"
    write_bytes(uri, buffer.getvalue())
    context.addPyFile(uri)


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(quote_name(column)), lit("")).cast("binary")


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow` with low memory usage. Sets a small Arrow batch size on the session if none is configured."""
    spark = df.sparkSession
    distribute_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(partial(run_task, function), schema)


def kept_while_used(load: Callable[[str], Loaded]) -> Callable[[str], Loaded]:
    """Cache the result of `load` by path across tasks, until the worker runs a task that does not use it."""

    @wraps(load)
    def cached_load(path: str) -> Loaded:
        _keys_in_use.add((load, path))
        if (load, path) not in _resource_cache:
            _resource_cache[load, path] = load(path)
        return _resource_cache[load, path]

    return cached_load


def run_task(function: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Apply `function`, then evict unused resources and release memory, since later stages reuse the worker."""
    _keys_in_use.clear()
    yield from function(batches)
    for unused_key in _resource_cache.keys() - _keys_in_use:
        del _resource_cache[unused_key]
    # The system pool is the C allocator, which also retains memory freed by NumPy and the tokenizers.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_values(
    df: DataFrame,
    values: Column,
    compute: Callable[[pa.Array], Sequence],
    fields: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per input row, with the `keep` columns and the `fields` that `compute` derives from `values`.

    `values` must be a binary or array column without nulls. A computed field replaces a `keep` column of the same name.
    """
    computed_schema = StructType.fromDDL(fields)
    keep_cols = [
        quote_name(name) for name in keep if name.lower() not in computed_schema.names
    ]
    schema = StructType([*df.select(*keep_cols).schema, *computed_schema])

    def run(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            *passthrough_arrays, input_array = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *compute(input_array)], names=schema.names
            )

    return map_batches(
        df.select(*keep_cols, values).toDF(
            *(f"c{n}" for n in range(len(keep_cols) + 1))
        ),
        run,
        schema,
    )


def map_rows(
    df: DataFrame,
    function: Callable[[Iterable[dict[str, Any]]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows, as dictionaries, through a function that yields tuples. Useful for file I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        buffered_rows, buffered_size = [], 0
        for row in function(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        ):
            buffered_rows.append(row)
            buffered_size += sum(
                len(value) if isinstance(value, (bytes, str)) else 8 for value in row
            )
            if buffered_size >= SLICE_LENGTH:
                yield pa.record_batch(list(zip(*buffered_rows)), schema=arrow_schema)
                buffered_rows, buffered_size = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=arrow_schema)

    return map_batches(df, run, schema)


def slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries so that the last column of each slice holds about `SLICE_LENGTH` items."""
    for batch in batches:
        values = batch.columns[-1]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = np.cumsum(lengths.to_numpy(), dtype=np.int64) // SLICE_LENGTH
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def flatten(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten byte strings into one array of items and their offsets: each start, followed by the final end."""
    values = values.cast(pa.large_binary())
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def unflatten(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from items and offsets. The inverse of `flatten`."""
    byte_offsets = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(items)]
    )


def to_list_array(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def enumerate_items(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the lengths of flattened lists, return each item's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
