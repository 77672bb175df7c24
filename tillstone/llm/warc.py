"""Web archives (WARC 1.1) with one gzip member per record, so that a single range read fetches any capture.

An archive folder contains the `*.warc.gz` files and the index described in `capture_index`. Payloads are deduplicated:
each is stored once in a response record, and other pages with the same payload are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import groupby
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    shiftright,
    struct,
    unhex,
)

from tillstone.llm.batches import map_rows, to_utf8_bytes
from tillstone.llm.capture_index import (
    CAPTURE_SCHEMA,
    find_captures,
    get_read_parallelism,
    url_key,
    write_index,
)
from tillstone.llm.files import RollingWriter, create_output_folder, open_input
from tillstone.llm.lookups import materialize_lookup, join_lookup
from tillstone.sources.location import Location
from tillstone.sources.scratch import materialize, create_scratch_folder

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, refers_to_url string,"
    " payload_digest string, payload_bytes long, payload binary"
)

_GZIP_WBITS = zlib.MAX_WBITS | 16
_DOUBLE_CRLF = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to an empty folder, and index the records.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id is the response and
    the rest are revisits. Grouping uses digests instead of payloads, and pages with a hot digest are spread over tasks.

    Null HTML and null URLs are treated as empty. Whitespace and control characters in URLs are percent-encoded.
    Null ids sort lowest, and rows that tie for the largest id are all written as responses.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("")).alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("sha1", unhex(F.sha1("payload")))
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "sha1",
            "copies",
            "original.page_id AS original_id",
            "original.url AS original_url",
        )
    )

    def write_partition(rows: Iterable[dict[str, Any]]) -> Iterator[tuple]:
        with closing(RollingWriter(folder, ".warc.gz", file_bytes)) as writer:
            for row in rows:
                member = zlib.compress(_format_record(date=date, **row), 4, _GZIP_WBITS)
                yield url_key(row["url"]), row["page_id"], *writer.append(member), len(
                    member
                )

    records = join_lookup(
        payloads,
        materialize_lookup(originals),
        "sha1",
        uses="copies",
        spread_by=["page_id", "url"],
    )
    captures = map_rows(records.drop("copies"), write_partition, CAPTURE_SCHEMA)
    with create_scratch_folder(pages.sparkSession, "captures") as scratch:
        write_index(materialize(captures, scratch), folder)


def read_records(
    targets: DataFrame, folder: str, whole_sites: bool = False
) -> DataFrame:
    """Read the records that `find_captures` matches for `targets` into a DataFrame with `RECORD_SCHEMA`.

    `payload_digest` and `payload_bytes` always describe the full payload. For a revisit, `payload` is null, and
    `refers_to_url` and `refers_to` identify the response that stores it. A response's digest mismatch fails the read.
    """
    folder = Location(targets.sparkSession, folder).full_uri

    def read_partition(captures: Iterable[dict[str, Any]]) -> Iterator[tuple]:
        for file_name, file_captures in groupby(
            captures, lambda capture: capture["file"]
        ):
            with open_input(f"{folder}/{file_name}") as file:
                yield from (
                    _parse_record(_read_member(file, capture))
                    for capture in file_captures
                )

    captures = find_captures(targets, folder, whole_sites).select(
        "file", "offset", "length"
    )
    clustered = captures.repartition(
        get_read_parallelism(targets.sparkSession), "file", shiftright("offset", 14)
    )
    return map_rows(
        clustered.sortWithinPartitions("file", "offset"), read_partition, RECORD_SCHEMA
    )


def _read_member(file: pa.NativeFile, capture: dict[str, Any]) -> bytes:
    return zlib.decompress(
        file.read_at(capture["length"], capture["offset"]), _GZIP_WBITS
    )


def _format_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: bytes,
    original_id: int | None,
    original_url: str,
    date: str,
) -> bytes:
    digest = base64.b32encode(sha1).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original_id not in (None, page_id):
        payload = b""
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(date, original_id, original_url, digest),
            "WARC-Refers-To-Target-URI": _escape_url(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    block = http_header.encode() + _DOUBLE_CRLF + payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _parse_record(record: bytes) -> tuple:
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if (
        not is_revisit
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        fields.get("WARC-Refers-To-Target-URI"),
        digest,
        int(http_fields["Content-Length"]) if is_revisit else len(payload),
        None if is_revisit else payload,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_DOUBLE_CRLF)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(*parts: object) -> str:
    """Build a deterministic record id, so a revisit can reference its response regardless of which task writes it."""
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
