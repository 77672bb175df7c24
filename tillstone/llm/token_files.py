"""Read and write token ids, ranked by frequency and encoded with Stream VByte (Lemire et al., 2018).

Directory layout:

* `ids_by_rank.u32`: token ids in descending frequency order. Data files store ranks, so common ids take one byte.
* `*.svb`: a magic number followed by blocks of whole documents. Each block has a header (document count, token count,
  body size and body CRC-32) and a body (document ids, null flags and lengths, then control bytes and data bytes).
  Each control byte encodes the byte lengths of four ranks. All numbers are little-endian.
* `manifest`: a Parquet table of the committed files and their starting token offsets. It is written last.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillstone.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    unflatten,
    to_utf8_bytes,
)
from tillstone.llm.files import (
    RollingWriter,
    create_output_folder,
    open_input,
    read_bytes,
    write_bytes,
)
from tillstone.llm.tokenizing import TOKEN_DTYPE, batch_tokenizer
from tillstone.sources.location import Location

MAGIC = b"SVB1"
_RANK_FILE = "ids_by_rank.u32"
_HEADER = struct.Struct("<IQQI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])

# Maps each control byte to a mask of the bytes that are stored, out of the 16 in its four 32-bit values.
_STORED_BYTE_MASKS = (
    np.arange(256)[:, None] >> np.arange(16) // 4 * 2 & 3
) >= np.arange(16) % 4


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control and data bytes, zero-padding the input to a multiple of 4."""
    values = np.pad(values.astype(TOKEN_DTYPE, copy=False), (0, -len(values) % 4))
    extra_bytes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        extra_bytes[::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return control, values.view(np.uint8).take(_stored_byte_indices(control))


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[_stored_byte_indices(control)] = data
    return decoded.view(TOKEN_DTYPE)[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    text_column: str = "text",
    file_bytes: int = 1 << 28,
) -> None:
    """Tokenize each document, append `end_id`, and write the ids to an empty folder in ascending `doc_id` order.

    A first pass ranks token ids by frequency, breaking ties by id. The texts are then sorted and tokenized again,
    which is cheaper than storing and shuffling their token ids. A null or empty text yields only `end_id`.
    Every row is written: null `doc_id`s sort first, and rows with the same `doc_id` are ordered by text hash.
    """
    folder = create_output_folder(docs.sparkSession, folder)
    texts = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes(text_column).alias("text")
    )
    ids_by_rank = _ids_by_frequency(texts, tokenizer_path, end_id)
    write_bytes(f"{folder}/{_RANK_FILE}", ids_by_rank.tobytes())

    def write_partition(batches: Batches) -> Batches:
        ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, TOKEN_DTYPE)
        ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
        tokens_by_file = Counter()
        with closing(RollingWriter(folder, ".svb", file_bytes, MAGIC)) as writer:
            for batch in slice_batches(batches):
                ids, offsets = batch_tokenizer(tokenizer_path).encode(
                    batch["text"], end_id
                )
                file, _ = writer.append(
                    _encode_block(
                        batch["doc_id"], np.diff(offsets), ranks_by_id.take(ids)
                    )
                )
                tokens_by_file[file] += len(ids)
        for file_idx, (file, n_tokens) in enumerate(tokens_by_file.items()):
            position = [TaskContext.get().partitionId(), file_idx]
            yield pa.record_batch(
                {"file": [file], "position": [position], "n_tokens": [n_tokens]}
            )

    sorted_texts = texts.orderBy("doc_id", xxhash64("text"))
    files = map_batches(
        sorted_texts,
        write_partition,
        "file string, position array<long>, n_tokens long",
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("position")) - col("n_tokens")
    files.select("file", start.alias("start"), "n_tokens").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Token ids are little-endian uint32. The read fails if a file is corrupt or truncated.
    """
    folder = Location(spark, folder).full_uri
    column_names = ["doc_id", "start", "n_tokens", "token_ids"]

    def read_partition(batches: Batches) -> Batches:
        ids_by_rank = np.frombuffer(read_bytes(f"{folder}/{_RANK_FILE}"), TOKEN_DTYPE)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            for documents, ranks in _read_blocks(
                f"{folder}/{entry['file']}", entry["n_tokens"]
            ):
                offsets = lengths_to_offsets(documents["n_tokens"])
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                )
                ids = unflatten(ids_by_rank.take(ranks), offsets)
                yield pa.record_batch(
                    [doc_ids, start + offsets[:-1], np.diff(offsets), ids], column_names
                )
                start += len(ranks)

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _ids_by_frequency(texts: DataFrame, tokenizer_path: str, end_id: int) -> np.ndarray:
    """Return token ids in descending frequency order.

    Each task pre-aggregates its counts, so its shuffle output and the collected result are bounded by vocabulary size.
    """

    def count_tokens(batches: Batches) -> Batches:
        tokenizer = batch_tokenizer(tokenizer_path)
        counts = np.zeros(max(tokenizer.vocabulary_size, end_id + 1), np.int64)
        for batch in slice_batches(batches):
            counts[: tokenizer.vocabulary_size] += tokenizer.count(batch["text"])
            counts[end_id] += len(batch)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        map_batches(texts.select("text"), count_tokens, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .collect()
    )
    ids, counts = np.array(totals, np.int64).reshape(-1, 2).T
    return ids[np.lexsort((ids, -counts))].astype(TOKEN_DTYPE)


def _encode_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        lengths,
    ]
    body = b"".join(
        part.tobytes()
        for part in (np.rec.fromarrays(columns, _DOCUMENT_DTYPE), *encode_values(ranks))
    )
    return _HEADER.pack(len(lengths), len(ranks), len(body), zlib.crc32(body)) + body


def _read_blocks(
    uri: str, expected_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document metadata and token ranks of each block in a file."""
    with open_input(uri) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        while expected_tokens:
            header = file.read(_HEADER.size)
            if len(header) < _HEADER.size:
                raise ValueError(f"{uri} is cut short")
            n_documents, n_tokens, n_bytes, checksum = _HEADER.unpack(header)
            body = np.frombuffer(file.read(n_bytes), np.uint8)
            if zlib.crc32(body) != checksum:
                raise ValueError(f"{uri} is damaged")
            documents, control, data = np.split(
                body,
                np.cumsum([n_documents * _DOCUMENT_DTYPE.itemsize, -(-n_tokens // 4)]),
            )
            yield documents.view(_DOCUMENT_DTYPE), decode_values(
                control, data, n_tokens
            )
            expected_tokens -= n_tokens
