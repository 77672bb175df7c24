"""A two-level index that maps URLs to record locations in a web archive.

* `*.cdx.gz` files hold one line per capture: URL key, page id, archive file, offset and length. The lines are sorted
  across all files, and compressed in independently readable blocks.
* Each has a `.blocks` sidecar file with its sparse index: the first line, offset and length of every block.
* `shards`, a Parquet manifest that is written last, lists the committed index files and the first line of each.

A lookup runs a binary search over the shards, then over one block index, and then within one block.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from string import punctuation
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from tillstone.llm.batches import map_rows
from tillstone.llm.files import open_input, open_output, read_bytes, write_bytes
from tillstone.sources.location import Location

CAPTURE_SCHEMA = "url_key string, page_id long, file string, offset long, length long"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_NO_ID = "-"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


def url_key(url: str | None) -> str:
    """The sort key of a URL, in ASCII: 'https://www.Example.org/a?y=1&x=2#top' gives 'org,example)/a?x=2&y=1'.

    With the host reversed, all pages of a site and of its subdomains are neighbours. Any text has a key.
    """
    host, port, path, query = _URL_PATTERN.fullmatch(
        quote(url or "", safe=punctuation).lower()
    ).groups("")
    reversed_host = ",".join(reversed(host.removeprefix("www.").split(".")))
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{'' if port in (':', ':80', ':443') else port}){path or '/'}{sorted_query}"


def write_index(captures_df: DataFrame, folder: str, block_lines: int = 3000) -> None:
    """Index rows that match `CAPTURE_SCHEMA`. The sort key is the full line, so one URL's captures can span shards."""
    page_id = coalesce(col("page_id").cast("string"), lit(_NO_ID))
    lines_df = captures_df.select(
        concat_ws(" ", "url_key", page_id, "file", "offset", "length").alias("line")
    )

    def write_shard(rows: Iterable[dict[str, Any]]) -> Iterator[tuple]:
        lines = (row["line"] for row in rows)
        blocks = iter(lambda: list(islice(lines, block_lines)), [])
        if first_block := next(blocks, None):
            shard, sparse_index = f"{uuid4().hex}.cdx.gz", []
            with open_output(f"{folder}/{shard}") as file:
                for block in chain([first_block], blocks):
                    gzip_member = zlib.compress(
                        "".join(f"{line}\n" for line in block).encode(),
                        wbits=_GZIP_WBITS,
                    )
                    sparse_index.append((block[0], file.tell(), len(gzip_member)))
                    file.write(gzip_member)
            write_bytes(f"{folder}/{shard}.blocks", json.dumps(sparse_index).encode())
            yield first_block[0], shard

    shards_df = map_rows(
        lines_df.orderBy("line"), write_shard, "first_line string, shard string"
    )
    shards_df.repartition(1).write.parquet(f"{folder}/shards")


def find_captures(
    urls_df: DataFrame, folder: str, whole_sites: bool = False
) -> DataFrame:
    """Look up the captures for the distinct `url` keys in `urls_df`, also matching on `page_id` if that column exists.

    With `whole_sites`, return all captures of the URLs' hosts and their subdomains. URLs without captures produce no
    rows. Only the shard manifest is broadcast, which has one row per task that wrote the index.
    """
    spark = urls_df.sparkSession
    folder = Location(spark, folder).full_uri
    shards = spark.sparkContext.broadcast(
        sorted(map(tuple, spark.read.parquet(f"{folder}/shards").collect()))
    )

    def route_to_shards(rows: Iterable[dict[str, Any]]) -> Iterator[tuple]:
        first_lines = [first_line for first_line, _ in shards.value]
        for prefix in (
            prefix for row in rows for prefix in _line_prefixes(row, whole_sites)
        ):
            yield from (
                (shards.value[i][1], prefix)
                for i in _find_parts_for_prefix(first_lines, prefix)
            )

    def search_shards(probes: Iterable[dict[str, Any]]) -> Iterator[tuple]:
        for shard, shard_probes in groupby(probes, lambda probe: probe["shard"]):
            sparse_index = json.loads(read_bytes(f"{folder}/{shard}.blocks"))
            first_lines = [first_line for first_line, _, _ in sparse_index]
            with open_input(f"{folder}/{shard}") as file:
                read_block = lru_cache(maxsize=2)(partial(_read_block, file))
                for prefix in (probe["prefix"] for probe in shard_probes):
                    for i in _find_parts_for_prefix(first_lines, prefix):
                        block = read_block(*sparse_index[i][1:])
                        yield from map(
                            _parse_line,
                            block[slice(*_find_prefix_range(block, prefix))],
                        )

    keys_df = urls_df.select(
        *(name for name in ("url", "page_id") if name in urls_df.columns)
    )
    probes_df = map_rows(
        keys_df, route_to_shards, "shard string, prefix string"
    ).distinct()
    partitioned_df = probes_df.repartitionByRange(
        get_read_parallelism(spark), "shard", "prefix"
    )
    captures_df = map_rows(
        partitioned_df.sortWithinPartitions("shard", "prefix"),
        search_shards,
        CAPTURE_SCHEMA,
    )
    return captures_df.distinct() if whole_sites else captures_df


def get_read_parallelism(spark: SparkSession) -> int:
    """Return the number of read tasks. By default, Spark would derive it from the size of the tiny lookup rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _line_prefixes(row: dict[str, Any], whole_site: bool) -> list[str]:
    key = url_key(row["url"])
    if whole_site:
        return [key.partition(")")[0] + separator for separator in "),"]
    if "page_id" in row:
        return [f"{key} {_NO_ID if row['page_id'] is None else row['page_id']} "]
    return [f"{key} "]


def _find_prefix_range(lines: Sequence[str], prefix: str) -> tuple[int, int]:
    """Return the half-open index range of the sorted lines that start with `prefix`."""
    return bisect_left(lines, prefix), bisect_left(lines, prefix + "\x7f")


def _find_parts_for_prefix(first_lines: Sequence[str], prefix: str) -> range:
    start, stop = _find_prefix_range(first_lines, prefix)
    return range(max(start - 1, 0), stop)


def _read_block(file: pa.NativeFile, offset: int, length: int) -> list[str]:
    return (
        zlib.decompress(file.read_at(length, offset), _GZIP_WBITS).decode().splitlines()
    )


def _parse_line(line: str) -> tuple:
    key, page_id, file, offset, length = line.split(" ")
    return (
        key,
        None if page_id == _NO_ID else int(page_id),
        file,
        int(offset),
        int(length),
    )
